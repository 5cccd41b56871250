-- Valid change records of the business database, with row images as text maps.
-- Numbers lose zeros at the end of their fraction; quoted text stays as it is.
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
)
SELECT "offset", kafka_ts, table_name, op, ts_ms,
       CASE WHEN json_type(before) = 'OBJECT' THEN
         map_from_entries(list_transform(json_keys(before), lambda k: {'key': k, 'value': CASE WHEN json_type(before, '$."' || k || '"') = 'DOUBLE'
           THEN regexp_replace(regexp_replace(json_extract_string(before, '$."' || k || '"'), '(\.\d*?)0+$', '\1'), '\.$', '')
           ELSE json_extract_string(before, '$."' || k || '"') END}))
       END AS before,
       CASE WHEN json_type(after) = 'OBJECT' THEN
         map_from_entries(list_transform(json_keys(after), lambda k: {'key': k, 'value': CASE WHEN json_type(after, '$."' || k || '"') = 'DOUBLE'
           THEN regexp_replace(regexp_replace(json_extract_string(after, '$."' || k || '"'), '(\.\d*?)0+$', '\1'), '\.$', '')
           ELSE json_extract_string(after, '$."' || k || '"') END}))
       END AS after
FROM v
