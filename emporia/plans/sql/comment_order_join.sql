-- Comments paired with order-header records of their order within one minute.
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
  SELECT v."offset" AS comment_offset, image->>'$.order_id' AS order_id, image->>'$.user_id' AS user_id,
         image->>'$.comment_txt' AS comment_txt, coalesce(dc.dic_name, 'N/A') AS dic_name, ts_ms
  FROM v LEFT JOIN code_dict dc ON dc.dic_code = v.image->>'$.appraise' WHERE table_name = 'comment_info'),
h AS (SELECT "offset" AS order_offset, image->>'$.id' AS order_id, image->>'$.consignee' AS info_consignee,
             TRY_CAST(image->>'$.total_amount' AS DECIMAL(16,2)) AS info_total_amount, ts_ms
      FROM v WHERE table_name = 'order_info'),
j AS (
  SELECT c.comment_offset, h.order_offset, c.order_id, c.user_id, c.comment_txt, c.dic_name, h.info_consignee,
         h.info_total_amount, strftime(make_timestamp(c.ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds, c.ts_ms
  FROM c JOIN h ON h.order_id = c.order_id AND h.ts_ms BETWEEN c.ts_ms - 60000 AND c.ts_ms + 60000)
SELECT * FROM j
