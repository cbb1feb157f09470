, by_cat AS (SELECT category, sum(revenue) AS revenue FROM priced_orders GROUP BY category)
SELECT category, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(round(CAST(revenue * 100 AS DECIMAL(38,6)) / nullif(sum(revenue) OVER (), 0), 2) AS DECIMAL(38,2)) AS percentage_total
FROM by_cat
