-- Devices' first home and product-detail visits of the day per 10-second window.
WITH l AS (SELECT "offset", kafka_ts, try(json(value)) AS j FROM app_logs WHERE value IS NOT NULL),
pg AS (
  SELECT "offset", kafka_ts,
         CASE WHEN regexp_full_match(coalesce(j->>'$.ts', ''), '-?[0-9]+') THEN CAST(j->>'$.ts' AS BIGINT) END AS ts,
         j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.vc' AS vc, j->>'$.common.ch' AS ch,
         j->>'$.common.ar' AS ar, j->>'$.common.is_new' AS is_new,
         j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
         j->>'$.page.item' AS item, j->>'$.page.item_type' AS item_type, j->>'$.page.during_time' AS during_time
  FROM l
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.page') = 'OBJECT'
    AND coalesce(json_type(j->'$.start'), 'NULL') <> 'OBJECT'
),
f AS (
  SELECT *, ts - (ts % 10000) AS ws FROM pg
  WHERE ts IS NOT NULL AND page_id IN ('home', 'good_detail')
  QUALIFY row_number() OVER (PARTITION BY mid, page_id, (ts + 28800000) // 86400000 ORDER BY ts, "offset") = 1)
SELECT strftime(make_timestamp(ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ws + 10000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(ws * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, count_if(page_id = 'home') AS home_uv_ct, count_if(page_id = 'good_detail') AS good_detail_uv_ct
FROM f GROUP BY ws
