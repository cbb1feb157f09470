SELECT count(*) AS number_of_sales, CAST(sum(product_quantity) AS BIGINT) AS total_product_quantity,
  CASE WHEN store_code = 'WEB-1388012W' THEN 'Web' ELSE 'Offline' END AS location
FROM fact_orders
GROUP BY location
ORDER BY number_of_sales ASC
