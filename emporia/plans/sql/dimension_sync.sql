-- Routed dimension rows merged from the change stream under the rule live at each change.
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
rc AS (
  SELECT seq, op AS rule_op, source_table, sink_table, string_split(sink_columns, ',') AS cols,
         sink_row_key, CASE WHEN op = 'r' THEN -1 ELSE ts_ms END AS rule_ts
  FROM route_rules WHERE source_table IS NOT NULL),
drops AS (SELECT sink_table, max(ts_ms) AS dropped FROM route_rules WHERE op = 'd' GROUP BY sink_table),
applied AS (
  SELECT v."offset", v.op, v.ts_ms, v.image, rc.rule_op, rc.sink_table, rc.cols, rc.sink_row_key
  FROM v JOIN rc ON rc.source_table = v.table_name AND rc.rule_ts <= v.ts_ms
  QUALIFY row_number() OVER (PARTITION BY v."offset" ORDER BY rc.rule_ts DESC, rc.seq DESC) = 1),
keyed AS (
  SELECT sink_table, json_extract_string(image, '$."' || sink_row_key || '"') AS row_key, op, image, cols,
         row_number() OVER (PARTITION BY sink_table, json_extract_string(image, '$."' || sink_row_key || '"')
                            ORDER BY ts_ms, "offset") AS pos
  FROM applied LEFT JOIN drops USING (sink_table)
  WHERE rule_op <> 'd' AND ts_ms >= coalesce(dropped, ts_ms)),
rows AS (
  SELECT sink_table, row_key, arg_max(op, pos) AS last_op,
         coalesce(max(CASE WHEN op = 'd' THEN pos END), 0) AS deleted_at
  FROM keyed WHERE row_key IS NOT NULL GROUP BY sink_table, row_key),
cells AS (
  SELECT k.sink_table, k.row_key, f.field, arg_max(
           CASE WHEN json_type(k.image, '$."' || f.field || '"') = 'DOUBLE'
           THEN regexp_replace(regexp_replace(json_extract_string(k.image, '$."' || f.field || '"'), '(\.\d*?)0+$', '\1'), '\.$', '')
           ELSE json_extract_string(k.image, '$."' || f.field || '"') END, k.pos) AS value
  FROM keyed k JOIN rows r ON r.sink_table = k.sink_table AND r.row_key = k.row_key,
       unnest(k.cols) AS f(field)
  WHERE k.op <> 'd' AND k.pos > r.deleted_at
    AND coalesce(json_extract_string(k.image, '$."' || f.field || '"'), '') <> ''
  GROUP BY k.sink_table, k.row_key, f.field)
-- A row with no cells left does not exist in the dimension store.
SELECT r.sink_table, r.row_key, map_from_entries(list({'key': c.field, 'value': c.value})) AS cells
FROM rows r JOIN cells c ON c.sink_table = r.sink_table AND c.row_key = r.row_key
WHERE r.last_op <> 'd'
GROUP BY r.sink_table, r.row_key
