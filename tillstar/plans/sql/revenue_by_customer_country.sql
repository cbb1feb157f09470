SELECT u.country_code, count(DISTINCT p.user_uuid) AS customers, count(*) AS order_lines,
  CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_users u ON p.user_uuid = u.user_uuid GROUP BY u.country_code
