, monthly AS (
  SELECT d."year", d."month", sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid GROUP BY d."year", d."month"
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "year" ORDER BY revenue DESC, "month" ASC) AS rn FROM monthly
)
SELECT "year", "month", CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales FROM ranked WHERE rn = 1
