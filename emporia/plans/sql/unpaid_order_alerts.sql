-- Orders unpaid when their payment time ran out, by the clock of the newest record.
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
o AS (SELECT image->>'$.id' AS order_id, * FROM v WHERE table_name = 'order_info' AND image->>'$.id' IS NOT NULL),
cur AS (
  SELECT order_id, op, image->>'$.user_id' AS user_id, TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS total_amount,
         TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time, TRY_CAST(image->>'$.expire_time' AS BIGINT) AS expire_time
  FROM o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) = 1)
SELECT order_id, user_id, total_amount, create_time, expire_time
FROM cur
WHERE op <> 'd' AND expire_time <= (SELECT epoch_ms(max(kafka_ts)) FROM db_changes)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = cur.order_id AND o.op <> 'd' AND o.ts_ms <= cur.expire_time
                  AND o.image->>'$.order_status' <> '1001')
