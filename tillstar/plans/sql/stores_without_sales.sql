SELECT store_id, store_code, store_type, country_code FROM dim_stores s
WHERE store_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.store_code = s.store_code)
