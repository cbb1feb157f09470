SELECT s.country_code, s.store_type,
  grouping(s.store_type) = 1 AND grouping(s.country_code) = 0 AS is_country_total,
  grouping(s.country_code) = 1 AS is_grand_total,
  CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
GROUP BY ROLLUP (s.country_code, s.store_type)
