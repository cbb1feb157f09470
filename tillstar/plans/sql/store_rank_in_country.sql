, per_store AS (
  SELECT p.store_code, any_value(s.country_code) AS country_code, sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
  GROUP BY p.store_code
)
SELECT store_code, country_code, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(dense_rank() OVER (PARTITION BY country_code ORDER BY revenue DESC) AS INTEGER) AS sales_rank
FROM per_store WHERE country_code IS NOT NULL
