SELECT CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales, s.store_type, 'DE' AS country_code
FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type
ORDER BY total_sales DESC
