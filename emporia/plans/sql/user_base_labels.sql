-- Demographic labels from the latest user record of each uid, at 2026-03-15.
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
u AS (
  SELECT image->>'$.id' AS uid, image->>'$.name' AS uname, image->>'$.login_name' AS login_name,
         image->>'$.user_level' AS user_level, image->>'$.phone_num' AS phone_num, image->>'$.email' AS email,
         image->>'$.gender' AS gender, TRY_CAST(image->>'$.birthday' AS INT) AS bd, ts_ms
  FROM v WHERE table_name = 'user_info' AND op IN ('r', 'c', 'u') AND coalesce(image->>'$.id', '') <> ''
  QUALIFY row_number() OVER (PARTITION BY image->>'$.id' ORDER BY "offset" DESC) = 1),
b AS (SELECT *, CAST(DATE '1970-01-01' + bd AS DATE) AS birthday, DATE '2026-03-15' AS as_of_date FROM u),
m AS (SELECT *, month(birthday) * 100 + day(birthday) AS md FROM b)
SELECT uid, uname, login_name, user_level, phone_num, email, coalesce(gender, 'home') AS gender, birthday,
       CAST(year(as_of_date) - year(birthday)
            - CASE WHEN month(as_of_date) * 100 + day(as_of_date) < md THEN 1 ELSE 0 END AS INT) AS age,
       CAST(year(birthday) // 10 * 10 AS INT) AS decade,
       CASE WHEN md IS NULL THEN NULL
            WHEN md >= 1222 OR md < 120 THEN '摩羯座' WHEN md < 219 THEN '水瓶座' WHEN md < 321 THEN '双鱼座'
            WHEN md < 420 THEN '白羊座' WHEN md < 521 THEN '金牛座' WHEN md < 622 THEN '双子座'
            WHEN md < 723 THEN '巨蟹座' WHEN md < 823 THEN '狮子座' WHEN md < 923 THEN '处女座'
            WHEN md < 1024 THEN '天秤座' WHEN md < 1123 THEN '天蝎座' ELSE '射手座' END AS zodiac_sign,
       ts_ms
FROM m
