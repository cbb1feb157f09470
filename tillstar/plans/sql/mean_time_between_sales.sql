, timed AS (
  SELECT d."year", epoch_us(d.sale_time) AS t
  FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE d.sale_time IS NOT NULL
), gaps AS (
  SELECT "year", lead(t) OVER (PARTITION BY "year" ORDER BY t) - t AS gap
  FROM timed
)
SELECT "year", to_microseconds(CAST(round(avg(CAST(gap AS HUGEINT))) AS BIGINT)) AS actual_time_taken
FROM gaps
WHERE gap IS NOT NULL
GROUP BY "year"
ORDER BY actual_time_taken DESC, "year" ASC
LIMIT 5
