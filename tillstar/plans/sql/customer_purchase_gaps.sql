, days AS (
  SELECT DISTINCT o.user_uuid, d.sale_date
  FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE o.user_uuid IS NOT NULL AND d.sale_date IS NOT NULL
), gaps AS (
  SELECT user_uuid, sale_date - lag(sale_date) OVER (PARTITION BY user_uuid ORDER BY sale_date) AS gap FROM days
)
SELECT user_uuid, count(*) AS purchase_days, avg(gap) AS mean_gap_days
FROM gaps GROUP BY user_uuid HAVING count(*) >= 2
