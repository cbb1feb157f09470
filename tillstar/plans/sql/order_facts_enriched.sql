SELECT o."index", o.store_code, o.product_code, o.product_quantity, p.product_price,
  CAST(o.product_quantity AS DECIMAL(10,0)) * p.product_price AS revenue,
  s.store_type, s.country_code, d."year", d."month", d."day", d."timestamp"
FROM fact_orders o
  LEFT JOIN dim_products p ON o.product_code = p.product_code
  LEFT JOIN dim_stores s ON o.store_code = s.store_code
  LEFT JOIN dim_dates d ON o.date_uuid = d.date_uuid
