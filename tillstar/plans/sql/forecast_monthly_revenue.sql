, monthly AS (
  SELECT s.store_type, d."year" * 12 + d."month" - 1 AS month_no, sum(p.revenue) AS revenue
  FROM priced_orders p JOIN dim_stores s ON p.store_code = s.store_code JOIN dim_dates d ON p.date_uuid = d.date_uuid
  GROUP BY ALL
), last AS (SELECT max(month_no) AS last FROM monthly)
, months AS (SELECT store_type, last, unnest(range(last - 11, last + 13)) AS month_no FROM (SELECT DISTINCT store_type FROM monthly), last)
SELECT m.store_type, CAST(m.month_no // 12 AS INTEGER) AS "year", CAST(m.month_no % 12 + 1 AS INTEGER) AS "month",
  CASE WHEN m.month_no <= last THEN CAST(coalesce(now.revenue, 0) AS DECIMAL(38,2)) END AS actual_sales,
  CAST(coalesce(ago.revenue, 0) AS DOUBLE) AS forecast_sales
FROM months m LEFT JOIN monthly now ON now.store_type IS NOT DISTINCT FROM m.store_type AND now.month_no = m.month_no
  LEFT JOIN monthly ago ON ago.store_type IS NOT DISTINCT FROM m.store_type AND ago.month_no = m.month_no - 12
