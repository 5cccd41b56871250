-- Each user's first order line by creation time, smallest numeric line id on ties.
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
ln AS (
  SELECT image->>'$.id' AS id, image->>'$.order_id' AS order_id, image->>'$.sku_id' AS sku_id,
         image->>'$.sku_name' AS sku_name, TRY_CAST(image->>'$.sku_num' AS INT) AS sku_num,
         TRY_CAST(image->>'$.order_price' AS DECIMAL(16,2)) AS order_price,
         TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time,
         TRY_CAST(image->>'$.split_total_amount' AS DECIMAL(16,2)) AS split_total_amount,
         TRY_CAST(image->>'$.split_activity_amount' AS DECIMAL(16,2)) AS split_activity_amount,
         TRY_CAST(image->>'$.split_coupon_amount' AS DECIMAL(16,2)) AS split_coupon_amount,
         ts_ms, "offset"
  FROM v WHERE table_name = 'order_detail' AND op = 'r' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
hd AS (
  SELECT image->>'$.id' AS order_id, image->>'$.user_id' AS user_id, image->>'$.province_id' AS province_id
  FROM v WHERE table_name = 'order_info' AND op = 'r' AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
ac AS (
  SELECT image->>'$.order_detail_id' AS id, image->>'$.activity_id' AS activity_id,
         image->>'$.activity_rule_id' AS activity_rule_id
  FROM v WHERE table_name = 'order_detail_activity' AND op = 'r' AND image->>'$.order_detail_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_detail_id' ORDER BY "offset" DESC) = 1),
co AS (
  SELECT image->>'$.order_detail_id' AS id, image->>'$.coupon_id' AS coupon_id
  FROM v WHERE table_name = 'order_detail_coupon' AND op = 'r' AND image->>'$.order_detail_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_detail_id' ORDER BY "offset" DESC) = 1)
SELECT hd.user_id, ln.id, ln.order_id, ln.sku_id, ln.create_time, ln.split_total_amount
FROM ln JOIN hd ON ln.order_id = hd.order_id
WHERE hd.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hd.user_id ORDER BY ln.create_time, TRY_CAST(ln.id AS BIGINT), ln.id) = 1
