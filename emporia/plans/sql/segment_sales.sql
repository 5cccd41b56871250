-- Order lines by the buyer's age band and gender, product group and price level.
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
f AS (
SELECT ln.id, ln.order_id, hd.user_id, ln.sku_id, ln.sku_name, hd.province_id,
       ac.activity_id, ac.activity_rule_id, co.coupon_id,
       strftime(make_timestamp(ln.create_time * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
       ln.create_time, ln.sku_num,
       CAST(CAST(ln.sku_num AS DECIMAL(16,2)) * ln.order_price AS DECIMAL(18,2)) AS split_original_amount,
       ln.split_activity_amount, ln.split_coupon_amount, ln.split_total_amount, ln.ts_ms
FROM ln JOIN hd ON ln.order_id = hd.order_id
LEFT JOIN ac ON ac.id = ln.id LEFT JOIN co ON co.id = ln.id),
u AS (
  SELECT image->>'$.id' AS uid, image->>'$.name' AS uname, image->>'$.login_name' AS login_name,
         image->>'$.user_level' AS user_level, image->>'$.phone_num' AS phone_num, image->>'$.email' AS email,
         image->>'$.gender' AS gender, TRY_CAST(image->>'$.birthday' AS INT) AS bd, ts_ms
  FROM v WHERE table_name = 'user_info' AND op IN ('r', 'c', 'u') AND coalesce(image->>'$.id', '') <> ''
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
s AS (
  SELECT f.order_id, f.user_id, f.split_total_amount AS amt, CASE WHEN u.uid IS NOT NULL THEN coalesce(u.gender, 'home') END AS gender,
         date_sub('year', CAST(DATE '1970-01-01' + u.bd AS DATE), CAST(f.date_id AS DATE)) AS age,
         CAST(DATE '1970-01-01' + u.bd AS DATE) <= CAST(f.date_id AS DATE) AS born, c1.name AS c1name
  FROM f LEFT JOIN u ON u.uid = f.user_id
  LEFT JOIN sku_dim k ON CAST(k.id AS VARCHAR) = f.sku_id
  LEFT JOIN category_dim c3 ON c3.id = k.category3_id AND c3.level = 3
  LEFT JOIN category_dim c2 ON c2.id = c3.parent_id AND c2.level = 2
  LEFT JOIN category_dim c1 ON c1.id = c2.parent_id AND c1.level = 1)
SELECT CASE WHEN NOT born OR age IS NULL THEN NULL WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 30 THEN '25-29'
            WHEN age < 35 THEN '30-34' WHEN age < 40 THEN '35-39' WHEN age < 50 THEN '40-49' ELSE '50+' END AS age_band,
       gender,
       CASE c1name WHEN '个护化妆' THEN '潮流服饰' WHEN '食品饮料、保健食品' THEN '健康食品' ELSE '家居用品' END AS category_group,
       CASE WHEN amt <= 1000 THEN '低价商品' WHEN amt <= 3000 THEN '中价商品' WHEN amt > 3000 THEN '高价商品' END AS price_level,
       count(*) AS line_ct, count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS buyer_ct,
       coalesce(sum(amt), 0) AS amount
FROM s GROUP BY ALL
