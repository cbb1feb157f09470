SELECT * FROM fact_orders o
WHERE (user_uuid IS NULL OR user_uuid IN (SELECT user_uuid FROM dim_users WHERE user_uuid IS NOT NULL))
  AND (card_number IS NULL OR card_number IN (SELECT card_number FROM dim_cards WHERE card_number IS NOT NULL))
  AND (store_code IS NULL OR store_code IN (SELECT store_code FROM dim_stores WHERE store_code IS NOT NULL))
  AND (product_code IS NULL OR product_code IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL))
  AND (date_uuid IS NULL OR date_uuid IN (SELECT date_uuid FROM dim_dates WHERE date_uuid IS NOT NULL))
