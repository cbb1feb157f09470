SELECT store_id, fetched_at, "index", address, longitude, lat, locality, store_code, staff_numbers,
  opening_date, store_type, latitude, country_code, continent
FROM store_records
