-- Local time slot and price level of each order (latest snapshot or insert record).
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
  SELECT image->>'$.id' AS order_id, image->>'$.user_id' AS user_id,
         TRY_CAST(image->>'$.create_time' AS BIGINT) AS ct, TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS x
  FROM v WHERE table_name = 'order_info' AND op IN ('r', 'c') AND coalesce(image->>'$.id', '') <> ''
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
h AS (SELECT *, hour(make_timestamp(ct * 1000) + INTERVAL 8 HOUR) AS hr FROM o)
SELECT order_id, user_id, strftime(make_timestamp(ct * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS date_time,
       CASE WHEN hr <= 5 THEN '凌晨' WHEN hr <= 8 THEN '早晨' WHEN hr <= 11 THEN '上午' WHEN hr <= 13 THEN '中午'
            WHEN hr <= 17 THEN '下午' WHEN hr <= 21 THEN '晚上' WHEN hr <= 23 THEN '夜间' END AS time_slot,
       x AS total_amount,
       CASE WHEN x IS NULL OR x < 0 THEN NULL WHEN x < 1000 THEN '低价商品' WHEN x <= 4000 THEN '中价商品' ELSE '高价商品' END AS price_level
FROM h
