-- P1 grade for comments not graded P0 that contain listed words anywhere.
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
  FROM c JOIN h ON h.order_id = c.order_id AND h.ts_ms BETWEEN c.ts_ms - 60000 AND c.ts_ms + 60000),
k AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY comment_offset) = 1),
s AS (SELECT *, regexp_replace(comment_txt, ',+$', '') AS stripped FROM k),
g AS (SELECT *, CASE WHEN strpos(stripped, ',') > 0 THEN regexp_extract(stripped, '.*,(.*)$', 1) ELSE stripped END AS seg FROM s),
w AS (SELECT DISTINCT word FROM word_list WHERE word IS NOT NULL AND word <> ''),
e AS (
  SELECT g.order_id, g.ts_ms, g.user_id, g.comment_txt AS msg, w.word IS NOT NULL AS p0, w.word AS p0word
  FROM g LEFT JOIN w ON w.word = g.seg),
hits AS (
  SELECT e.order_id, e.ts_ms,
         string_agg(w.word, ', ' ORDER BY strpos(e.msg, w.word), length(w.word) DESC) AS found
  FROM e JOIN w ON NOT e.p0 AND strpos(e.msg, w.word) > 0
  GROUP BY e.order_id, e.ts_ms)
SELECT e.order_id, e.ts_ms, e.user_id, e.msg, CASE WHEN e.p0 THEN 1 ELSE 0 END AS is_violation,
       CASE WHEN e.p0 THEN 'P0' WHEN hits.found IS NOT NULL THEN 'P1' ELSE '' END AS violation_grade,
       CASE WHEN e.p0 THEN e.p0word ELSE coalesce(hits.found, '') END AS violation_msg
FROM e LEFT JOIN hits ON hits.order_id = e.order_id AND hits.ts_ms = e.ts_ms
