SELECT s.continent, count(*) AS order_lines, CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
GROUP BY s.continent
