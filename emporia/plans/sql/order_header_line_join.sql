-- Header and line records of one order whose change times are within two minutes.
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
h AS (SELECT "offset", image->>'$.id' AS order_id, image->>'$.user_id' AS user_id,
             TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS total_amount, ts_ms
      FROM v WHERE table_name = 'order_info' AND op IN ('r', 'c') AND coalesce(image->>'$.id', '') <> ''),
d AS (SELECT "offset", image->>'$.id' AS detail_id, image->>'$.order_id' AS order_id, image->>'$.sku_id' AS sku_id,
             TRY_CAST(image->>'$.split_coupon_amount' AS DECIMAL(16,2)) AS split_coupon_amount, ts_ms
      FROM v WHERE table_name = 'order_detail' AND op IN ('r', 'c') AND image->>'$.id' IS NOT NULL)
SELECT h."offset" AS header_offset, d."offset" AS line_offset, h.order_id, d.detail_id, h.user_id, d.sku_id,
       h.total_amount, d.split_coupon_amount, h.ts_ms
FROM h JOIN d ON d.order_id = h.order_id AND d.ts_ms BETWEEN h.ts_ms - 120000 AND h.ts_ms + 120000
