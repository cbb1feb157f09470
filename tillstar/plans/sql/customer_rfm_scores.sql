, dated AS (
  SELECT p.user_uuid, d.sale_date, p.revenue
  FROM priced_orders p JOIN dim_dates_timed d ON p.date_uuid = d.date_uuid
  WHERE d.sale_date IS NOT NULL AND p.user_uuid IS NOT NULL
), per_user AS (
  SELECT user_uuid, max(sale_date) AS last, count(DISTINCT sale_date) AS frequency, sum(revenue) AS monetary_raw
  FROM dated GROUP BY user_uuid
), scored AS (
  SELECT *, CAST((SELECT max(last) FROM per_user) - last AS INTEGER) AS recency_days,
    count(*) OVER () AS n FROM per_user
)
SELECT user_uuid, recency_days, frequency, CAST(round(monetary_raw, 2) AS DECIMAL(38,2)) AS monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary_raw ASC) - 1) / n) AS INTEGER) AS m_score
FROM scored
