-- Snapshot refund requests joined to refunded orders for the province.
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
rf AS (
  SELECT image->>'$.id' AS id, image->>'$.user_id' AS user_id, image->>'$.order_id' AS order_id,
         image->>'$.sku_id' AS sku_id, image->>'$.refund_type' AS refund_type_code,
         TRY_CAST(image->>'$.refund_num' AS INT) AS refund_num,
         TRY_CAST(image->>'$.refund_amount' AS DECIMAL(16,2)) AS refund_amount,
         image->>'$.refund_reason_type' AS refund_reason_type_code, image->>'$.refund_reason_txt' AS refund_reason_txt,
         TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time, ts_ms
  FROM v WHERE table_name = 'order_refund_info' AND op = 'r' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
od AS (
  SELECT image->>'$.id' AS order_id, image->>'$.province_id' AS province_id
  FROM v WHERE table_name = 'order_info' AND image->>'$.order_status' = '1006' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1)
SELECT rf.id, rf.user_id, rf.order_id, rf.sku_id, od.province_id,
       strftime(make_timestamp(rf.create_time * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id, rf.create_time,
       rf.refund_type_code, rf.refund_reason_type_code, rf.refund_reason_txt, rf.refund_num, rf.refund_amount, rf.ts_ms
FROM rf JOIN od ON rf.order_id = od.order_id
