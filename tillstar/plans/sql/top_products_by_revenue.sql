, per_product AS (
  SELECT product_code, any_value(product_name) AS product_name, any_value(category) AS category,
    CAST(sum(product_quantity) AS BIGINT) AS units, sum(revenue) AS revenue
  FROM priced_orders GROUP BY product_code
)
SELECT product_code, product_name, category, units, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales
FROM per_product ORDER BY revenue DESC, product_code ASC LIMIT 10
