-- The last view and the last search of each order's buyer in the 24 hours before it.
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
orders AS (
  SELECT order_id, image->>'$.user_id' AS user_id, TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time,
         TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS total_amount
  FROM cur WHERE op <> 'd'),
l AS (SELECT "offset", try(json(value)) AS j FROM app_logs),
pg AS (
  SELECT "offset", CAST(TRY_CAST(j->>'$.ts' AS DECIMAL(38,9)) AS BIGINT) AS ts, j->>'$.common.uid' AS uid, j->>'$.common.ch' AS ch,
         j->>'$.common.mid' AS mid, j->>'$.common.sid' AS sid,
         CASE WHEN j->>'$.page.last_page_id' = 'search' AND j->>'$.page.item_type' = 'keyword' THEN j->>'$.page.item' END AS item
  FROM l
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.page') = 'OBJECT'
    AND coalesce(json_type(j->'$.start'), 'NULL') <> 'OBJECT'),
near AS (
  SELECT o.order_id, pg.* FROM orders o JOIN pg ON pg.uid = o.user_id AND pg.uid <> ''
    AND pg.ts BETWEEN o.create_time - 86400000 AND o.create_time),
seen AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, "offset" DESC) = 1),
searched AS (
  SELECT order_id, item FROM near WHERE item IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, "offset" DESC) = 1)
SELECT o.*, seen.ts AS view_ms, seen.ch, seen.mid, seen.sid, searched.item AS search_item
FROM orders o LEFT JOIN seen USING (order_id) LEFT JOIN searched USING (order_id)
