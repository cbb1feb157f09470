, monthly AS (
  SELECT d."month", sum(p.revenue) AS total
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid
  GROUP BY d."month"
)
SELECT CAST(round(total, 2) AS DECIMAL(38,2)) AS average_sales, "month"
FROM monthly
ORDER BY average_sales DESC, "month" ASC NULLS LAST
LIMIT 6
