, times AS (
  SELECT DISTINCT o.store_code, d.sale_time FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
  WHERE o.store_code IS NOT NULL AND d.sale_time IS NOT NULL
), neighbours AS (
  SELECT store_code, sale_time AS silent_from, lead(sale_time) OVER (PARTITION BY store_code ORDER BY sale_time) AS silent_until FROM times
)
SELECT * FROM neighbours WHERE epoch_us(silent_until) - epoch_us(silent_from) > 30 * 86400000000
