, timed AS (
  SELECT d."year", d.sale_time FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE d.sale_time IS NOT NULL
), nxt AS (
  SELECT "year", sale_time, lead(sale_time) OVER (PARTITION BY "year" ORDER BY sale_time) AS next_sale_time FROM timed
)
SELECT "year", sale_time, next_sale_time, (epoch_us(next_sale_time) - epoch_us(sale_time)) / 1000000.0 AS gap_seconds FROM nxt
