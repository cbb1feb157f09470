SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM dim_stores
GROUP BY country_code
ORDER BY total_staff_numbers DESC NULLS FIRST
