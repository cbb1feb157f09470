, monthly AS (
  SELECT d."year", d."month", sum(p.revenue) AS total
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid
  GROUP BY d."year", d."month"
)
SELECT CAST(round(total, 2) AS DECIMAL(38,2)) AS total_sales, "year", "month"
FROM monthly
ORDER BY total_sales DESC, "year" ASC NULLS LAST, "month" ASC NULLS LAST
LIMIT 10
