-- App sessions with their pages in order of time.
WITH l AS (
  SELECT "offset", try(json(value)) AS j FROM app_logs WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "offset") = 1),
pg AS (
  SELECT "offset", CASE WHEN regexp_full_match(coalesce(j->>'$.ts', ''), '-?[0-9]+') THEN CAST(j->>'$.ts' AS BIGINT) END AS ts,
         j->>'$.common.mid' AS mid, j->>'$.common.sid' AS sid, j->>'$.common.uid' AS uid, j->>'$.common.ch' AS ch,
         j->>'$.page.page_id' AS page_id, j->>'$.page.during_time' AS dur
  FROM l
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.page') = 'OBJECT'
    AND coalesce(json_type(j->'$.start'), 'NULL') <> 'OBJECT')
SELECT mid, sid, first(uid ORDER BY ts, "offset") FILTER (uid <> '') AS uid, list(ch ORDER BY ts, "offset")[1] AS ch,
       min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS page_ct,
       sum(CASE WHEN regexp_full_match(coalesce(dur, ''), '-?[0-9]+') THEN CAST(dur AS BIGINT) ELSE 0 END) AS dur_sum,
       list(page_id ORDER BY ts, "offset") AS pages
FROM pg WHERE ts IS NOT NULL AND mid <> '' AND sid <> ''
GROUP BY mid, sid
