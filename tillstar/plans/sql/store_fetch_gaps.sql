, answers AS (
  SELECT first_store_id, fetched_at, CAST(body -> '$.number_stores' AS BIGINT) AS stores FROM store_counts
  WHERE status = 200 AND json_type(body, '$.number_stores') IN ('BIGINT', 'UBIGINT')
), ranges AS (SELECT first_store_id, arg_max(stores, fetched_at) AS stores FROM answers GROUP BY first_store_id)
, ids AS (SELECT DISTINCT unnest(range(first_store_id, first_store_id + stores)) AS store_id FROM ranges)
SELECT i.store_id, count(r.store_id) AS calls, arg_max(r.status, r.fetched_at) AS last_status
FROM ids i LEFT JOIN store_responses r ON r.store_id = i.store_id
GROUP BY i.store_id
HAVING count(*) FILTER (r.status = 200 AND r.body IS NOT NULL) = 0
