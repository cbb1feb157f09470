, monthly AS (
  SELECT d."year", d."month", sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid GROUP BY d."year", d."month"
)
SELECT "year", "month", CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(round(sum(revenue) OVER (PARTITION BY "year" ORDER BY "month" ROWS UNBOUNDED PRECEDING), 2) AS DECIMAL(38,2)) AS cumulative_sales
FROM monthly
