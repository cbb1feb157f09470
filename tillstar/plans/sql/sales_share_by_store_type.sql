, by_type AS (
  SELECT s.store_type, sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
  GROUP BY s.store_type
)
SELECT store_type, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(round(CAST(revenue * 100 AS DECIMAL(38,6)) / nullif(sum(revenue) OVER (), 0), 2) AS DECIMAL(38,2)) AS percentage_total
FROM by_type
ORDER BY total_sales DESC
