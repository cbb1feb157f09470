, per_year AS (
  SELECT CAST(year(opening_date) AS INTEGER) AS opening_year, country_code, count(*) AS stores_opened
  FROM dim_stores WHERE opening_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(stores_opened) OVER (PARTITION BY country_code ORDER BY opening_year) AS BIGINT) AS cumulative_stores
FROM per_year
