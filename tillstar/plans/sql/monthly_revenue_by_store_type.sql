SELECT d."year", d."month", s.store_type, CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
  JOIN dim_dates d ON p.date_uuid = d.date_uuid
GROUP BY d."year", d."month", s.store_type
