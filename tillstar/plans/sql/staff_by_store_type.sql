SELECT store_type, country_code, count(*) AS stores, CAST(sum(staff_numbers) AS BIGINT) AS total_staff,
  avg(staff_numbers) AS mean_staff
FROM dim_stores GROUP BY store_type, country_code
