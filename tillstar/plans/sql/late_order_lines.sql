, timed AS (
  SELECT o."index", d.sale_time FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE d.sale_time IS NOT NULL
), hw AS (
  SELECT "index", sale_time,
    max(sale_time) OVER (ORDER BY "index" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM timed
)
SELECT "index", sale_time, high_water, CAST(floor((epoch_us(high_water) - epoch_us(sale_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM hw WHERE epoch_us(high_water) - epoch_us(sale_time) > 30 * 86400000000
