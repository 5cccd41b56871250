-- Search phrases split into tokens: longest dictionary word, else an ASCII run, else one Han character.
WITH p AS (SELECT "offset", kafka_ts, try(json(value)) AS j FROM app_logs),
s AS (
  SELECT "offset", kafka_ts, lower(j->>'$.page.item') AS item
  FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.page') = 'OBJECT'
    AND json_type(j->'$.start') IS DISTINCT FROM 'OBJECT'
    AND j->>'$.page.last_page_id' = 'search' AND j->>'$.page.item_type' = 'keyword'
    AND j->>'$.page.item' IS NOT NULL),
dict AS (SELECT DISTINCT lower(name) AS w FROM category_dim WHERE name IS NOT NULL AND lower(name) <> ''),
pat AS (
  SELECT '(' || coalesce(string_agg(regexp_replace(w, '([.^$|?*+()\[\]{}\\])', '\\\1', 'g'), '|'
                                    ORDER BY length(w) DESC, w) || '|', '')
         || '[a-z0-9]+|\p{Han})' AS re FROM dict),
t AS (SELECT s."offset", s.kafka_ts, regexp_extract_all(s.item, pat.re, 1) AS toks FROM s, pat),
k AS (SELECT "offset", kafka_ts, unnest(range(1, len(toks) + 1)) AS position, unnest(toks) AS keyword FROM t)
SELECT "offset", CAST(position AS INT) AS position, keyword FROM k
