-- Every comment record flattened, with the appraisal name or N/A.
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
SELECT "offset", image->>'$.id' AS id, image->>'$.user_id' AS user_id, image->>'$.nick_name' AS nick_name,
       image->>'$.sku_id' AS sku_id, image->>'$.spu_id' AS spu_id, image->>'$.order_id' AS order_id,
       image->>'$.appraise' AS appraise, image->>'$.comment_txt' AS comment_txt,
       TRY_CAST(image->>'$.create_time' AS BIGINT) AS create_time,
       source->>'$.db' AS db, table_name, source->>'$.server_id' AS server_id, op, ts_ms,
       coalesce(d.dic_name, 'N/A') AS dic_name
FROM v LEFT JOIN code_dict d ON d.dic_code = v.image->>'$.appraise'
WHERE table_name = 'comment_info'
