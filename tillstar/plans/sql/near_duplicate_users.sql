, ident AS (
  SELECT DISTINCT replace(lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')), 'ß', 'ss') AS fn,
    replace(lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')), 'ß', 'ss') AS ln, date_of_birth,
    replace(lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')), 'ß', 'ss') AS em, user_uuid
  FROM dim_users
  WHERE date_of_birth IS NOT NULL AND email_address IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT DISTINCT a.user_uuid AS user_uuid_a, b.user_uuid AS user_uuid_b
FROM ident a JOIN ident b ON a.fn = b.fn AND a.ln = b.ln AND a.date_of_birth = b.date_of_birth AND a.em = b.em
WHERE a.user_uuid < b.user_uuid
