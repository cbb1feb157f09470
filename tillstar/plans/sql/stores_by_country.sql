SELECT country_code, count(*) AS total_no_stores
FROM dim_stores
GROUP BY country_code
ORDER BY total_no_stores DESC, country_code ASC NULLS LAST
