SELECT p.user_uuid, count(*) AS order_lines, CAST(sum(p.product_quantity) AS BIGINT) AS units,
  CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales,
  min(d.sale_date) AS first_purchase, max(d.sale_date) AS last_purchase
FROM priced_orders p LEFT JOIN dim_dates_timed d ON p.date_uuid = d.date_uuid
WHERE p.user_uuid IS NOT NULL GROUP BY p.user_uuid
