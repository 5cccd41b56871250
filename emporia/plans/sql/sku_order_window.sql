-- Amounts per sku and 10-second window of change time, with the sku's spu, brand and categories.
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
  QUALIFY row_number() OVER (PARTITION BY image->>'$.order_detail_id' ORDER BY "offset" DESC) = 1),
fact AS (
SELECT ln.id, ln.order_id, hd.user_id, ln.sku_id, ln.sku_name, hd.province_id,
       ac.activity_id, ac.activity_rule_id, co.coupon_id,
       strftime(make_timestamp(ln.create_time * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
       ln.create_time, ln.sku_num,
       CAST(CAST(ln.sku_num AS DECIMAL(16,2)) * ln.order_price AS DECIMAL(18,2)) AS split_original_amount,
       ln.split_activity_amount, ln.split_coupon_amount, ln.split_total_amount, ln.ts_ms
FROM ln JOIN hd ON ln.order_id = hd.order_id
LEFT JOIN ac ON ac.id = ln.id LEFT JOIN co ON co.id = ln.id
),
d AS (SELECT *, ts_ms - (ts_ms % 10000) AS ws FROM fact WHERE ts_ms IS NOT NULL),
a AS (SELECT ws, sku_id, CAST(sum(split_original_amount) AS DECIMAL(20,2)) AS original_amount,
             CAST(sum(split_activity_amount) AS DECIMAL(20,2)) AS activity_reduce_amount,
             CAST(sum(split_coupon_amount) AS DECIMAL(20,2)) AS coupon_reduce_amount,
             CAST(sum(split_total_amount) AS DECIMAL(20,2)) AS order_amount
      FROM d GROUP BY ws, sku_id)
SELECT strftime(make_timestamp(a.ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((a.ws + 10000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(a.ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, a.sku_id, s.sku_name,
       CAST(p.id AS VARCHAR) AS spu_id, p.spu_name, CAST(b.id AS VARCHAR) AS trademark_id, b.tm_name AS trademark_name,
       CAST(c1.id AS VARCHAR) AS category1_id, c1.name AS category1_name,
       CAST(c2.id AS VARCHAR) AS category2_id, c2.name AS category2_name,
       CAST(c3.id AS VARCHAR) AS category3_id, c3.name AS category3_name,
       a.original_amount, a.activity_reduce_amount, a.coupon_reduce_amount, a.order_amount
FROM a
LEFT JOIN sku_dim s ON CAST(s.id AS VARCHAR) = a.sku_id
LEFT JOIN spu_dim p ON p.id = s.spu_id
LEFT JOIN brand_dim b ON b.id = s.tm_id
LEFT JOIN category_dim c3 ON c3.id = s.category3_id AND c3.level = 3
LEFT JOIN category_dim c2 ON c2.id = c3.parent_id AND c2.level = 2
LEFT JOIN category_dim c1 ON c1.id = c2.parent_id AND c1.level = 1
