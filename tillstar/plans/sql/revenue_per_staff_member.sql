, per_store AS (
  SELECT p.store_code, max(s.staff_numbers) AS staff_numbers, sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
  WHERE s.staff_numbers > 0 AND s.store_code <> 'WEB-1388012W'
  GROUP BY p.store_code
)
SELECT store_code, staff_numbers, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(round(CAST(revenue AS DECIMAL(38,6)) / staff_numbers, 2) AS DECIMAL(38,2)) AS sales_per_staff
FROM per_store
