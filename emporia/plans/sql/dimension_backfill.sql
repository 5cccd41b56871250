-- Dimension rows when every live rule covers all changes of its source table.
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
  SELECT source_table, sink_table, string_split(sink_columns, ',') AS cols, sink_row_key, op AS rule_op
  FROM route_rules WHERE source_table IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) = 1),
keyed AS (
  SELECT sink_table, json_extract_string(image, '$."' || sink_row_key || '"') AS row_key, op, image, cols,
         row_number() OVER (PARTITION BY sink_table, json_extract_string(image, '$."' || sink_row_key || '"')
                            ORDER BY ts_ms NULLS FIRST, "offset") AS pos
  FROM v JOIN rc ON rc.source_table = v.table_name AND rule_op <> 'd'),
deletes AS (SELECT sink_table, row_key, max(pos) AS deleted_at FROM keyed WHERE op = 'd' GROUP BY sink_table, row_key),
cells AS (
  SELECT k.sink_table, k.row_key, f.field, arg_max(
           CASE WHEN json_type(k.image, '$."' || f.field || '"') = 'DOUBLE'
           THEN regexp_replace(regexp_replace(json_extract_string(k.image, '$."' || f.field || '"'), '(\.\d*?)0+$', '\1'), '\.$', '')
           ELSE json_extract_string(k.image, '$."' || f.field || '"') END, k.pos) AS value
  FROM keyed k LEFT JOIN deletes USING (sink_table, row_key), unnest(k.cols) AS f(field)
  WHERE k.row_key IS NOT NULL AND k.op <> 'd' AND k.pos > coalesce(deleted_at, 0)
    AND coalesce(json_extract_string(k.image, '$."' || f.field || '"'), '') <> ''
  GROUP BY k.sink_table, k.row_key, f.field)
SELECT sink_table, row_key, map_from_entries(list({'key': field, 'value': value})) AS cells
FROM cells GROUP BY sink_table, row_key
