-- Typed warehouse tables cleaned from the raw landed tables (DuckDB dialect).
-- Junk token: ten ASCII letters or digits, the first not lower case, plus at
-- most one trailing newline. Dates: drop a trailing time, then one of six layouts.
WITH
dim_users AS (
  SELECT "index", first_name, last_name,
    CAST(coalesce(
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%m-%d'),
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y/%m/%d'),
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y %B %d'),
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%B %Y %d'),
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%B-%d'),
      try_strptime(regexp_replace(date_of_birth, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%d-%B')) AS DATE) AS date_of_birth,
    company, email_address,
    replace(address, chr(10), ' ') AS address,
    country, country_code,
    replace(regexp_replace(phone_number, 'x[^\n]*', '', 'g'), '.', '-') AS phone_number,
    CAST(coalesce(
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%m-%d'),
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y/%m/%d'),
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y %B %d'),
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%B %Y %d'),
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%B-%d'),
      try_strptime(regexp_replace(join_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%d-%B')) AS DATE) AS join_date,
    user_uuid
  FROM legacy_users
  WHERE user_uuid IS NOT NULL AND user_uuid <> 'NULL'
    AND NOT coalesce(regexp_matches(user_uuid, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
cards_scrubbed AS (
  SELECT card_number, CASE WHEN expiry_date = 'NULL' THEN NULL ELSE expiry_date END AS expiry_date,
    card_provider, date_payment_confirmed, source_file, page_number
  FROM card_details
),
dim_cards AS (
  SELECT replace(card_number, ',', '') AS card_number, expiry_date, card_provider,
    CAST(coalesce(
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%m-%d'),
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y/%m/%d'),
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y %B %d'),
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%B %Y %d'),
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%B-%d'),
      try_strptime(regexp_replace(date_payment_confirmed, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%d-%B')) AS DATE) AS date_payment_confirmed,
    source_file, page_number
  FROM cards_scrubbed
  WHERE card_number IS NOT NULL AND expiry_date IS NOT NULL AND card_provider IS NOT NULL
    AND date_payment_confirmed IS NOT NULL AND source_file IS NOT NULL AND page_number IS NOT NULL
    AND NOT coalesce(regexp_matches(expiry_date, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
store_latest AS (
  SELECT store_id, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
  FROM store_responses
  WHERE status = 200 AND body IS NOT NULL
  GROUP BY store_id
),
store_records AS (
  SELECT store_id, fetched_at,
    TRY_CAST(json_extract(body, '$.index') AS BIGINT) AS "index",
    json_extract_string(body, '$.address') AS address,
    json_extract_string(body, '$.longitude') AS longitude,
    json_extract_string(body, '$.lat') AS lat,
    json_extract_string(body, '$.locality') AS locality,
    json_extract_string(body, '$.store_code') AS store_code,
    json_extract_string(body, '$.staff_numbers') AS staff_numbers,
    json_extract_string(body, '$.opening_date') AS opening_date,
    json_extract_string(body, '$.store_type') AS store_type,
    json_extract_string(body, '$.latitude') AS latitude,
    json_extract_string(body, '$.country_code') AS country_code,
    json_extract_string(body, '$.continent') AS continent
  FROM store_latest
),
dim_stores AS (
  SELECT store_id, "index", replace(address, chr(10), ' ') AS address,
    TRY_CAST(longitude AS DOUBLE) AS longitude, TRY_CAST(latitude AS DOUBLE) AS latitude,
    locality, store_code,
    CASE WHEN regexp_replace(staff_numbers, '[^0-9]', '', 'g') <> ''
         THEN TRY_CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS INTEGER) END AS staff_numbers,
    CAST(coalesce(
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%m-%d'),
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y/%m/%d'),
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y %B %d'),
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%B %Y %d'),
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%B-%d'),
      try_strptime(regexp_replace(opening_date, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%d-%B')) AS DATE) AS opening_date,
    store_type, country_code, replace(continent, 'ee', '') AS continent
  FROM store_records
  WHERE NOT coalesce(regexp_matches(country_code, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
products_scrubbed AS (
  SELECT _c0 AS "index",
    CASE WHEN product_name IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN product_price IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE product_price END AS product_price,
    CASE WHEN regexp_matches(weight, '^([0-9.]+)\s*(\w+)') THEN
      CAST(round(CASE WHEN regexp_extract(weight, '^([0-9.]+)\s*(\w+)', 2) IN ('g', 'ml')
                      THEN TRY_CAST(regexp_extract(weight, '^([0-9.]+)\s*(\w+)', 1) AS DECIMAL(30,12)) * CAST(0.001 AS DECIMAL(4,3))
                      ELSE TRY_CAST(regexp_extract(weight, '^([0-9.]+)\s*(\w+)', 1) AS DECIMAL(30,12)) END, 4) AS DOUBLE)
    END AS weight,
    CASE WHEN category IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE category END AS category,
    CASE WHEN "EAN" IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE "EAN" END AS "EAN",
    CASE WHEN date_added IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE date_added END AS date_added,
    CASE WHEN uuid IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE uuid END AS uuid,
    CASE WHEN removed IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE removed END AS removed,
    CASE WHEN product_code IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN NULL ELSE product_code END AS product_code
  FROM product_catalog
),
dim_products AS (
  SELECT "index", product_name,
    TRY_CAST(regexp_replace(product_price, '[£,]', '', 'g') AS DECIMAL(12,2)) AS product_price,
    weight, category, "EAN",
    CAST(coalesce(
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%m-%d'),
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y/%m/%d'),
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y %B %d'),
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%B %Y %d'),
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%B-%d'),
      try_strptime(regexp_replace(date_added, '[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?$', ''), '%Y-%d-%B')) AS DATE) AS date_added,
    uuid, removed, product_code
  FROM products_scrubbed
  WHERE "index" IS NOT NULL AND product_name IS NOT NULL AND product_price IS NOT NULL
    AND weight IS NOT NULL AND NOT isnan(weight) AND category IS NOT NULL AND "EAN" IS NOT NULL
    AND date_added IS NOT NULL AND uuid IS NOT NULL AND removed IS NOT NULL AND product_code IS NOT NULL
    AND NOT coalesce(regexp_matches(uuid, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
fact_orders AS (
  SELECT level_0, "index", date_uuid, user_uuid, replace(card_number, ',', '') AS card_number,
    store_code, product_code, product_quantity
  FROM orders_table
  WHERE NOT coalesce(regexp_matches(date_uuid, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
dates_scrubbed AS (
  SELECT
    CASE WHEN "timestamp" = 'NULL' THEN NULL ELSE "timestamp" END AS ts,
    CASE WHEN "month" = 'NULL' THEN NULL ELSE "month" END AS mo,
    CASE WHEN "year" = 'NULL' THEN NULL ELSE "year" END AS yr,
    CASE WHEN "day" = 'NULL' THEN NULL ELSE "day" END AS dy,
    CASE WHEN time_period = 'NULL' THEN NULL ELSE time_period END AS time_period,
    CASE WHEN date_uuid = 'NULL' THEN NULL ELSE date_uuid END AS date_uuid
  FROM date_times
),
dates_valid AS (
  SELECT *, regexp_replace(mo, '^\s+|\s+$', '', 'g') AS mo_trim
  FROM dates_scrubbed
  WHERE ts IS NOT NULL AND mo IS NOT NULL AND yr IS NOT NULL AND dy IS NOT NULL
    AND time_period IS NOT NULL AND date_uuid IS NOT NULL
    AND NOT coalesce(regexp_matches(ts, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
    AND NOT coalesce(regexp_matches(mo, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
    AND NOT coalesce(regexp_matches(yr, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
    AND NOT coalesce(regexp_matches(dy, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
    AND NOT coalesce(regexp_matches(time_period, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
    AND NOT coalesce(regexp_matches(date_uuid, '^[A-Z0-9][A-Za-z0-9]{9}\n?$'), false)
),
dim_dates AS (
  SELECT
    CASE WHEN regexp_matches(ts, '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
          AND CAST(split_part(ts, ':', 1) AS INTEGER) < 24
          AND CAST(split_part(ts, ':', 2) AS INTEGER) < 60
          AND CAST(split_part(ts, ':', 3) AS INTEGER) < 60
         THEN printf('%02d:%02d:%02d', CAST(split_part(ts, ':', 1) AS INTEGER),
                     CAST(split_part(ts, ':', 2) AS INTEGER), CAST(split_part(ts, ':', 3) AS INTEGER))
    END AS "timestamp",
    CAST(mo_trim AS INTEGER) AS "month",
    CAST(yr AS INTEGER) AS "year",
    CAST(dy AS INTEGER) AS "day",
    time_period, date_uuid
  FROM dates_valid
  WHERE regexp_matches(mo_trim, '^[+-]?[0-9]+$') AND TRY_CAST(mo_trim AS INTEGER) BETWEEN 1 AND 12
    AND regexp_matches(yr, '^[0-9]+$') AND regexp_matches(dy, '^[0-9]+$')
    AND TRY_CAST(dy AS INTEGER) BETWEEN 1 AND 31
    AND TRY_CAST(yr AS INTEGER) BETWEEN 1900 AND year(current_date)
),
dim_dates_timed AS (
  SELECT *,
    try_strptime(printf('%04d-%02d-%02d ', "year", "month", "day") || "timestamp", '%Y-%m-%d %H:%M:%S') AS sale_time,
    CAST(try_strptime(printf('%04d-%02d-%02d', "year", "month", "day"), '%Y-%m-%d') AS DATE) AS sale_date
  FROM dim_dates
),
priced_orders AS (
  SELECT o.*, p.product_price, p.product_name, p.category, p.removed,
    CAST(o.product_quantity AS DECIMAL(10,0)) * p.product_price AS revenue
  FROM fact_orders o JOIN dim_products p ON o.product_code = p.product_code
)
