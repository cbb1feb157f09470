SELECT CAST(isodow(d.sale_date) AS INTEGER) AS weekday, CAST(substr(d."timestamp", 1, 2) AS INTEGER) AS hour,
  count(*) AS order_lines, CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_dates_timed d ON p.date_uuid = d.date_uuid
WHERE d.sale_date IS NOT NULL AND d."timestamp" IS NOT NULL
GROUP BY ALL
