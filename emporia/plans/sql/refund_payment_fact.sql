-- Completed refund payments with their refund request and refunded order.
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
pay AS (
  SELECT image->>'$.id' AS id, image->>'$.order_id' AS order_id, image->>'$.sku_id' AS sku_id,
         image->>'$.payment_type' AS payment_type_code,
         TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS refund_amount,
         TRY_CAST(image->>'$.callback_time' AS BIGINT) AS callback_time, ts_ms
  FROM v WHERE table_name = 'refund_payment' AND image->>'$.refund_status' = '1602' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
rf AS (
  SELECT image->>'$.order_id' AS order_id, image->>'$.sku_id' AS sku_id, image->>'$.user_id' AS user_id,
         TRY_CAST(image->>'$.refund_num' AS INT) AS refund_num
  FROM v WHERE table_name = 'order_refund_info' AND image->>'$.refund_status' = '0705'
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_id', image->>'$.sku_id' ORDER BY "offset" DESC) = 1),
od AS (
  SELECT image->>'$.id' AS order_id, image->>'$.province_id' AS province_id
  FROM v WHERE table_name = 'order_info' AND image->>'$.order_status' = '1006' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1)
SELECT pay.id, rf.user_id, pay.order_id, pay.sku_id, od.province_id, pay.payment_type_code,
       strftime(make_timestamp(pay.callback_time * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
       pay.callback_time, rf.refund_num, pay.refund_amount, pay.ts_ms
FROM pay JOIN rf ON pay.order_id = rf.order_id AND pay.sku_id = rf.sku_id
JOIN od ON pay.order_id = od.order_id
