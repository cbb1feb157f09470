, pts AS (
  SELECT store_id, store_code, latitude, longitude FROM dim_stores
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.store_id AS store_id_a, b.store_id AS store_id_b, a.store_code AS store_code_a, b.store_code AS store_code_b,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM pts a JOIN pts b ON a.store_id < b.store_id
)
SELECT * FROM pairs WHERE distance_km <= 10.0
