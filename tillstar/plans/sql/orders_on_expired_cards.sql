SELECT o."index", o.card_number, c.expiry_date, d.sale_date
FROM fact_orders o JOIN dim_cards c ON o.card_number = c.card_number
  JOIN dim_dates_timed d ON o.date_uuid = d.date_uuid
WHERE regexp_matches(c.expiry_date, '^(0[1-9]|1[0-2])/[0-9]{2}$')
  AND d.sale_date > last_day(make_date(2000 + CAST(substr(c.expiry_date, 4, 2) AS INTEGER), CAST(substr(c.expiry_date, 1, 2) AS INTEGER), 1))
