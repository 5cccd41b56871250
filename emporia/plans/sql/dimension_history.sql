-- Versions of dimension rows: a row of a version's time, up to the next one that differs.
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
r AS (
  SELECT table_name, CASE table_name WHEN 'base_dic' THEN image->>'$.dic_code' ELSE image->>'$.id' END AS row_key, op, ts_ms, "offset",
         list_filter(list_transform(list_sort(json_keys(image)), lambda k: {'key': k, 'value': CASE WHEN json_type(image, '$."' || k || '"') = 'DOUBLE'
           THEN regexp_replace(regexp_replace(json_extract_string(image, '$."' || k || '"'), '(\.\d*?)0+$', '\1'), '\.$', '')
           ELSE json_extract_string(image, '$."' || k || '"') END}), lambda e: e.value IS NOT NULL) AS f
  FROM v
  WHERE table_name IN ('user_info', 'sku_info', 'spu_info', 'base_trademark', 'base_category1', 'base_category2',
                       'base_category3', 'base_province', 'base_dic') AND ts_ms IS NOT NULL),
one AS (
  SELECT *, CASE WHEN op = 'd' THEN 'gone' ELSE CAST(f AS VARCHAR) END AS state FROM r WHERE row_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, ts_ms ORDER BY "offset" DESC) = 1),
turn AS (
  SELECT * FROM one
  QUALIFY state <> coalesce(lag(state) OVER (PARTITION BY table_name, row_key ORDER BY ts_ms), 'gone')),
span AS (SELECT *, lead(ts_ms) OVER (PARTITION BY table_name, row_key ORDER BY ts_ms) AS valid_to FROM turn)
SELECT table_name, row_key, ts_ms AS valid_from, valid_to, map_from_entries(f) AS fields FROM span WHERE op <> 'd'
