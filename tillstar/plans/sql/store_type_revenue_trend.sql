, monthly AS (
  SELECT s.store_type, CAST(d."year" * 12 + d."month" AS DOUBLE) AS x, CAST(sum(p.revenue) AS DOUBLE) AS y
  FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code
    JOIN dim_dates d ON p.date_uuid = d.date_uuid
  GROUP BY s.store_type, d."year", d."month"
)
SELECT store_type, count(*) AS months, avg(y) AS mean_monthly_sales, regr_slope(y, x) AS slope_per_month
FROM monthly GROUP BY store_type HAVING count(*) >= 2
