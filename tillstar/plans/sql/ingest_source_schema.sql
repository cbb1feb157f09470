SELECT 'legacy_users' AS table_name, 12 AS column_count, count(*) AS row_count FROM legacy_users
UNION ALL SELECT 'orders_table', 11, count(*) FROM orders_table
