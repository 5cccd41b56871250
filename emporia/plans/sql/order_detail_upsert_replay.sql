-- Order-line fact over the current image of every row id (all ops; a last delete removes the row).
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
cur AS (
  SELECT table_name, op, "offset", ts_ms, image FROM v
  WHERE table_name IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
    AND image->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, image->>'$.id' ORDER BY "offset" DESC) = 1),
live AS (SELECT * FROM cur WHERE op <> 'd'),
ln AS (
  SELECT image->>'$.id' AS id, image->>'$.order_id' AS order_id, image->>'$.sku_id' AS sku_id,
         TRY_CAST(image->>'$.sku_num' AS INT) AS sku_num,
         TRY_CAST(image->>'$.order_price' AS DECIMAL(16,2)) AS order_price,
         TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time,
         TRY_CAST(image->>'$.split_total_amount' AS DECIMAL(16,2)) AS split_total_amount, ts_ms
  FROM live WHERE table_name = 'order_detail'),
hd AS (
  SELECT image->>'$.id' AS order_id, image->>'$.user_id' AS user_id, image->>'$.province_id' AS province_id
  FROM live WHERE table_name = 'order_info'),
ac AS (
  SELECT image->>'$.order_detail_id' AS id, image->>'$.activity_id' AS activity_id
  FROM live WHERE table_name = 'order_detail_activity' AND image->>'$.order_detail_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_detail_id' ORDER BY "offset" DESC) = 1),
co AS (
  SELECT image->>'$.order_detail_id' AS id, image->>'$.coupon_id' AS coupon_id
  FROM live WHERE table_name = 'order_detail_coupon' AND image->>'$.order_detail_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_detail_id' ORDER BY "offset" DESC) = 1)
SELECT ln.id, ln.order_id, hd.user_id, ln.sku_id, hd.province_id, ac.activity_id, co.coupon_id,
       strftime(make_timestamp(ln.create_time * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id, ln.sku_num,
       CAST(CAST(ln.sku_num AS DECIMAL(16,2)) * ln.order_price AS DECIMAL(18,2)) AS split_original_amount,
       ln.split_total_amount, ln.ts_ms
FROM ln JOIN hd ON ln.order_id = hd.order_id
LEFT JOIN ac ON ac.id = ln.id LEFT JOIN co ON co.id = ln.id
