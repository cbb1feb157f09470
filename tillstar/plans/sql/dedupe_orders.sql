SELECT DISTINCT * FROM fact_orders
