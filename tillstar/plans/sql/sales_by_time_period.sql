SELECT d.time_period, count(*) AS order_lines, CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid GROUP BY d.time_period
