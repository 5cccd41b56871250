-- Change-topic rows that decoding rejects, with the first reason that applies.
WITH p AS (SELECT "offset", value, try(json(value)) AS j FROM db_changes),
r AS (
  SELECT "offset", value,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(j->>'$.source.db', '') <> 'retail' THEN 'other_db'
      WHEN coalesce(j->>'$.op', '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
      WHEN coalesce(json_type(CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END), '') <> 'OBJECT'
        OR len(json_keys(CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END)) = 0 THEN 'empty_image'
    END AS reason
  FROM p)
SELECT "offset", value, reason FROM r WHERE reason IS NOT NULL
