SELECT * FROM fact_orders
