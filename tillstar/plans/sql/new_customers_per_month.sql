, firsts AS (
  SELECT o.user_uuid, min(d.sale_date) AS first
  FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE o.user_uuid IS NOT NULL AND d.sale_date IS NOT NULL GROUP BY o.user_uuid
)
SELECT CAST(year(first) AS INTEGER) AS "year", CAST(month(first) AS INTEGER) AS "month", count(*) AS new_customers
FROM firsts GROUP BY ALL
