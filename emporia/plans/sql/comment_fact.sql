-- Snapshot comments with a known appraisal code; latest record per comment id.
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
SELECT image->>'$.id' AS id, image->>'$.user_id' AS user_id, image->>'$.sku_id' AS sku_id,
       image->>'$.appraise' AS appraise, d.dic_name AS appraise_name, image->>'$.comment_txt' AS comment_txt, ts_ms
FROM v JOIN code_dict d ON d.dic_code = v.image->>'$.appraise'
WHERE table_name = 'comment_info' AND op = 'r' AND image->>'$.id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1
