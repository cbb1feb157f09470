SELECT p.store_code, any_value(s.store_type) AS store_type, any_value(s.country_code) AS country_code,
  count(*) AS order_lines, CAST(sum(p.product_quantity) AS BIGINT) AS units,
  CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
GROUP BY p.store_code
