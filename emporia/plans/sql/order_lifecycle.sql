-- Milestones and amounts of every order that still exists.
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
o AS (
  SELECT image->>'$.id' AS order_id, image->>'$.order_status' AS st, image, op, ts_ms, "offset"
  FROM v WHERE table_name = 'order_info' AND image->>'$.id' IS NOT NULL),
cur AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) = 1),
ms AS (
  SELECT order_id, min(ts_ms) FILTER (st = '1002') AS paid_ms, min(ts_ms) FILTER (st = '1004') AS finished_ms,
         min(ts_ms) FILTER (st = '1003') AS cancelled_ms, min(ts_ms) FILTER (st = '1005') AS refund_pending_ms,
         min(ts_ms) FILTER (st = '1006') AS refunded_ms
  FROM o WHERE op <> 'd' GROUP BY order_id),
money AS (
  SELECT table_name, image->>'$.order_id' AS order_id, op, TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS amount,
         coalesce(image->>'$.payment_status', image->>'$.refund_status') AS st
  FROM v WHERE table_name IN ('payment_info', 'refund_payment') AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, image->>'$.id' ORDER BY "offset" DESC) = 1),
sums AS (
  SELECT order_id, sum(amount) FILTER (table_name = 'payment_info') AS paid,
         sum(amount) FILTER (table_name = 'refund_payment') AS refunded
  FROM money WHERE op <> 'd' AND st = '1602' GROUP BY order_id)
SELECT cur.order_id, cur.image->>'$.user_id' AS user_id, cur.image->>'$.province_id' AS province_id, cur.st AS order_status,
       TRY_CAST(cur.image->>'$.create_time' AS BIGINT) AS create_time, ms.* EXCLUDE (order_id),
       TRY_CAST(cur.image->>'$.total_amount' AS DECIMAL(16,2)) AS total_amount,
       coalesce(sums.paid, 0) AS paid_amount, coalesce(sums.refunded, 0) AS refunded_amount
FROM cur LEFT JOIN ms USING (order_id) LEFT JOIN sums USING (order_id)
WHERE cur.op <> 'd'
