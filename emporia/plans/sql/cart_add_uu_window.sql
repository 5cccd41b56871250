-- Users whose first cart addition of the day falls in each 2-second window.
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
c AS (
  SELECT "offset", ts_ms, after->>'$.user_id' AS user_id,
         CASE WHEN op = 'r' THEN TRY_CAST(after->>'$.sku_num' AS INT)
              WHEN TRY_CAST(after->>'$.sku_num' AS INT) > TRY_CAST(before->>'$.sku_num' AS INT)
              THEN TRY_CAST(after->>'$.sku_num' AS INT) - TRY_CAST(before->>'$.sku_num' AS INT) END AS n
  FROM v WHERE table_name = 'cart_info' AND op IN ('r', 'u')),
f AS (
  SELECT *, ts_ms - (ts_ms % 2000) AS ws FROM c WHERE n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, (ts_ms + 28800000) // 86400000 ORDER BY ts_ms, "offset") = 1)
SELECT strftime(make_timestamp(ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ws + 2000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, count(*) AS cart_add_uu_ct FROM f GROUP BY ws
