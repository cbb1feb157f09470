, joined AS (
  SELECT d."year", p."index", p.product_price, p.revenue FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid
), once AS (SELECT "year", sum(revenue) AS revenue FROM (SELECT DISTINCT * FROM joined) GROUP BY "year")
, every AS (SELECT "year", sum(revenue) AS revenue FROM joined GROUP BY "year")
SELECT e."year", CAST(round(e.revenue, 2) AS DECIMAL(38,2)) AS reported_sales,
  CAST(round(o.revenue, 2) AS DECIMAL(38,2)) AS single_sales,
  CAST(round(CAST((e.revenue - o.revenue) * 100 AS DECIMAL(38,6)) / nullif(o.revenue, 0), 2) AS DECIMAL(38,2)) AS overstated_pct
FROM every e JOIN once o ON e."year" = o."year"
