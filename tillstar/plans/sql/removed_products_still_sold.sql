SELECT product_code, count(*) AS order_lines, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders WHERE removed = 'Removed' GROUP BY product_code
