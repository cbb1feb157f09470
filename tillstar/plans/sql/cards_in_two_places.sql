, uses AS (
  SELECT DISTINCT o.card_number, d.sale_time, s.store_id, s.store_code, s.latitude, s.longitude
  FROM fact_orders o JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid JOIN dim_stores s ON o.store_code = s.store_code
  WHERE o.card_number IS NOT NULL AND d.sale_time IS NOT NULL
    AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.card_number, a.sale_time AS first_time, a.store_id AS first_store_id, b.sale_time AS second_time, b.store_id AS second_store_id,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
    (epoch_us(b.sale_time) - epoch_us(a.sale_time)) / 3600000000.0 AS hours_apart
  FROM uses a JOIN uses b ON a.card_number = b.card_number AND a.store_code <> b.store_code
    AND (a.sale_time < b.sale_time OR (a.sale_time = b.sale_time AND a.store_id < b.store_id))
)
SELECT * FROM pairs WHERE distance_km > 900 * hours_apart
