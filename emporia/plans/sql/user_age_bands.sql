-- Users per age band at 2026-03-15, from the latest non-delete record of each user.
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
u AS (SELECT image->>'$.id' AS uid, TRY_CAST(image->>'$.birthday' AS INT) AS bd
      FROM v WHERE table_name = 'user_info' AND op <> 'd' AND coalesce(image->>'$.id', '') <> ''
      QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
a AS (SELECT uid, CAST(floor((20260315 - CAST(strftime(DATE '1970-01-01' + bd, '%Y%m%d') AS INT)) / 10000) AS INT) AS age FROM u)
SELECT CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '0-17' WHEN age <= 24 THEN '18-24' WHEN age <= 29 THEN '25-29'
            WHEN age <= 34 THEN '30-34' WHEN age <= 39 THEN '35-39' WHEN age <= 49 THEN '40-49' ELSE '50+' END AS age_band,
       count(*) AS users
FROM a GROUP BY 1
