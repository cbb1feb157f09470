, numbers AS (SELECT DISTINCT card_number, regexp_replace(card_number, '[^0-9]', '', 'g') AS digits FROM dim_cards WHERE card_number IS NOT NULL),
by_digits AS (SELECT digits, min(card_number) AS one FROM numbers WHERE digits <> '' GROUP BY digits HAVING count(*) = 1)
SELECT o."index", o.card_number, coalesce(n.card_number, d.one) AS linked_card_number
FROM fact_orders o LEFT JOIN numbers n ON o.card_number = n.card_number
  LEFT JOIN by_digits d ON regexp_replace(o.card_number, '[^0-9]', '', 'g') = d.digits
