, per_year AS (
  SELECT d."year",
    coalesce(sum(CASE WHEN p.store_code = 'WEB-1388012W' THEN p.revenue END), 0) AS web,
    coalesce(sum(CASE WHEN p.store_code = 'WEB-1388012W' THEN NULL ELSE p.revenue END), 0) AS offline
  FROM priced_orders p JOIN dim_dates d ON p.date_uuid = d.date_uuid GROUP BY d."year"
)
SELECT "year", CAST(round(web, 2) AS DECIMAL(38,2)) AS web_sales, CAST(round(offline, 2) AS DECIMAL(38,2)) AS offline_sales,
  CAST(round(CAST(web * 100 AS DECIMAL(38,6)) / nullif(web + offline, 0), 2) AS DECIMAL(38,2)) AS web_share_pct
FROM per_year
