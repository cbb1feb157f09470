, parsed AS (
  SELECT _c0, product_code, weight,
    regexp_extract(weight, '(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9.]+)\s*(kg|g|ml|l|oz)[\s.]*$', 1) AS cnt,
    regexp_extract(weight, '(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9.]+)\s*(kg|g|ml|l|oz)[\s.]*$', 2) AS num,
    lower(regexp_extract(weight, '(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9.]+)\s*(kg|g|ml|l|oz)[\s.]*$', 3)) AS unit,
    regexp_matches(weight, '(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9.]+)\s*(kg|g|ml|l|oz)[\s.]*$') AS ok
  FROM product_catalog
)
SELECT _c0, product_code, weight,
  CASE WHEN ok THEN CAST(round(coalesce(TRY_CAST(nullif(cnt, '') AS DECIMAL(18,0)), 1) * TRY_CAST(num AS DECIMAL(18,6))
    * CASE unit WHEN 'kg' THEN 1.0 WHEN 'g' THEN 0.001 WHEN 'ml' THEN 0.001 WHEN 'l' THEN 1.0 WHEN 'oz' THEN 0.0283495 END, 4) AS DOUBLE) END AS weight_kg
FROM parsed
