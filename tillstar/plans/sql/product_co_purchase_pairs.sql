, baskets AS (
  SELECT DISTINCT user_uuid, product_code FROM fact_orders WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS customers
FROM baskets a JOIN baskets b ON a.user_uuid = b.user_uuid AND a.product_code < b.product_code
GROUP BY ALL HAVING count(*) >= 2
ORDER BY customers DESC, product_a, product_b LIMIT 100
