, keyed AS (
  SELECT 'dim_users_table' AS table_name, user_uuid AS key_value FROM dim_users
  UNION ALL SELECT 'dim_card_details', card_number FROM dim_cards
  UNION ALL SELECT 'dim_store_details', store_code FROM dim_stores
  UNION ALL SELECT 'dim_products', product_code FROM dim_products
  UNION ALL SELECT 'dim_date_times', date_uuid FROM dim_dates
)
SELECT table_name, key_value, count(*) AS row_count FROM keyed GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
