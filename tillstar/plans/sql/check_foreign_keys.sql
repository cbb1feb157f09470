, links AS (
  SELECT 'user_uuid' AS fact_column, user_uuid AS key_value FROM fact_orders
    WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM dim_users WHERE user_uuid IS NOT NULL)
  UNION ALL SELECT 'card_number', card_number FROM fact_orders
    WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM dim_cards WHERE card_number IS NOT NULL)
  UNION ALL SELECT 'store_code', store_code FROM fact_orders
    WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_stores WHERE store_code IS NOT NULL)
  UNION ALL SELECT 'product_code', product_code FROM fact_orders
    WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
  UNION ALL SELECT 'date_uuid', date_uuid FROM fact_orders
    WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dim_dates WHERE date_uuid IS NOT NULL)
)
SELECT fact_column, key_value, count(*) AS orphan_rows FROM links GROUP BY ALL
