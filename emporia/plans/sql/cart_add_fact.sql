-- Cart additions: snapshot quantities and update increases.
WITH p AS (
  SELECT "offset", kafka_ts, value, try(json(value)) AS j FROM db_changes
), v AS (
  SELECT "offset", kafka_ts, j->>'$.source.table' AS table_name, j->>'$.op' AS op,
         TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, j->'$.before' AS before, j->'$.after' AS after,
         CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS image,
         j->'$.source' AS source
  FROM p
  WHERE json_type(j) = 'OBJECT' AND j->>'$.source.db' = 'retail' AND j->>'$.op' IN ('r', 'c', 'u', 'd')
    AND json_type(CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END) = 'OBJECT'
    AND len(json_keys(CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END)) > 0
),
c AS (
  SELECT "offset", op, ts_ms, after->>'$.id' AS id, after->>'$.user_id' AS user_id, after->>'$.sku_id' AS sku_id,
         TRY_CAST(after->>'$.sku_num' AS INT) AS n_new, TRY_CAST(before->>'$.sku_num' AS INT) AS n_old
  FROM v WHERE table_name = 'cart_info' AND op IN ('r', 'u'))
SELECT "offset", id, user_id, sku_id,
       CASE WHEN op = 'r' THEN n_new WHEN n_new > n_old THEN n_new - n_old END AS sku_num, ts_ms
FROM c
WHERE (CASE WHEN op = 'r' THEN n_new WHEN n_new > n_old THEN n_new - n_old END) IS NOT NULL
