SELECT locality, count(*) AS total_no_stores
FROM dim_stores
GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST
LIMIT 8
