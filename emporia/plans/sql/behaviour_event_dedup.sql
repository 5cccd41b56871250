-- Distinct behaviour events (device maps compared by sorted entries); lowest offset kept.
WITH p AS (SELECT "offset", try(json(value)) AS j FROM app_logs),
r AS (
  SELECT "offset", j->'$.common' AS c, j->'$.page' AS pg, TRY_CAST(j->>'$.ts' AS BIGINT) AS ts
  FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.common') = 'OBJECT'
    AND TRY_CAST(j->>'$.ts' AS BIGINT) IS NOT NULL),
e AS (
  SELECT "offset", CASE WHEN coalesce(c->>'$.uid', '') = '' THEN '-1' ELSE c->>'$.uid' END AS uid, ts,
         CASE WHEN list_contains(json_keys(c), 'os') THEN regexp_extract(c->>'$.os', '^\s*(\S*)', 1) END AS os,
         map_from_entries(list_transform(list_filter([
           {'k': 'ar', 'v': c->>'$.ar', 'has': list_contains(json_keys(c), 'ar')},
           {'k': 'ba', 'v': c->>'$.ba', 'has': list_contains(json_keys(c), 'ba')},
           {'k': 'ch', 'v': c->>'$.ch', 'has': list_contains(json_keys(c), 'ch')},
           {'k': 'md', 'v': c->>'$.md', 'has': list_contains(json_keys(c), 'md')},
           {'k': 'vc', 'v': c->>'$.vc', 'has': list_contains(json_keys(c), 'vc')},
           {'k': 'os', 'v': regexp_extract(c->>'$.os', '^\s*(\S*)', 1), 'has': list_contains(json_keys(c), 'os')}
         ], lambda x: x.has), lambda x: {'key': x.k, 'value': x.v})) AS device,
         CASE WHEN pg->>'$.item_type' = 'keyword' THEN pg->>'$.item' END AS search_item
  FROM r),
d AS (
  SELECT min("offset") AS "offset", uid, ts, os, any_value(device) AS device, search_item
  FROM e GROUP BY uid, ts, os, CAST(list_sort(map_entries(device)) AS VARCHAR), search_item)
SELECT "offset", uid, ts, os, search_item FROM d
