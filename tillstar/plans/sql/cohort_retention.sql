, user_years AS (
  SELECT DISTINCT o.user_uuid, year(d.sale_date) AS yr
  FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE o.user_uuid IS NOT NULL AND d.sale_date IS NOT NULL
), cohorts AS (
  SELECT user_uuid, min(yr) AS cohort_year FROM user_years GROUP BY user_uuid
), sizes AS (
  SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year
)
SELECT c.cohort_year, CAST(y.yr - c.cohort_year AS INTEGER) AS years_after, any_value(s.cohort_size) AS cohort_size,
  count(*) AS active_customers, count(*) / any_value(s.cohort_size) AS retention
FROM user_years y JOIN cohorts c ON y.user_uuid = c.user_uuid JOIN sizes s ON s.cohort_year = c.cohort_year
GROUP BY c.cohort_year, y.yr
