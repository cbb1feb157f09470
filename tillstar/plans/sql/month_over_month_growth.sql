, monthly AS (
  SELECT d."year", d."month", d."year" * 12 + d."month" - 1 AS m_index, sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid GROUP BY d."year", d."month"
)
SELECT m."year", m."month", CAST(round(m.revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(round(pr.revenue, 2) AS DECIMAL(38,2)) AS previous_sales,
  CAST(round(CAST((m.revenue - pr.revenue) * 100 AS DECIMAL(38,6)) / nullif(pr.revenue, 0), 2) AS DECIMAL(38,2)) AS growth_pct
FROM monthly m LEFT JOIN monthly pr ON pr.m_index = m.m_index - 1
