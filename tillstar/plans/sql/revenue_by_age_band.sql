, aged AS (
  SELECT p.revenue,
    year(d.sale_date) - year(u.date_of_birth)
      - CASE WHEN month(d.sale_date) * 100 + day(d.sale_date) < month(u.date_of_birth) * 100 + day(u.date_of_birth) THEN 1 ELSE 0 END AS age
  FROM priced_orders p JOIN dim_users u ON p.user_uuid = u.user_uuid
    JOIN dim_dates_timed d ON p.date_uuid = d.date_uuid
  WHERE d.sale_date IS NOT NULL AND u.date_of_birth IS NOT NULL
)
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, count(*) AS order_lines,
  CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM aged GROUP BY ALL
