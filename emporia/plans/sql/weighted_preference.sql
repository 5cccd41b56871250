-- Per band: preference weight times class weight summed over classes, and the top positive class.
WITH l AS (
  SELECT TRY_CAST(try(json(line)) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS m FROM age_weights
  WHERE model = 'declared' AND feature = 'search_class'),
v AS (SELECT unnest(map_entries(m)) AS e FROM l WHERE m IS NOT NULL),
b AS (SELECT DISTINCT e.key AS class, unnest(map_entries(e.value)) AS w FROM v),
x AS (SELECT DISTINCT class, w.key AS band, TRY_CAST(w.value AS DECIMAL(6,3)) AS weight FROM b
      WHERE TRY_CAST(w.value AS DECIMAL(6,3)) IS NOT NULL),
cw(class, cw) AS (VALUES ('潮流佳', 0.8), ('实惠星', 0.6), ('亲子蓝', 0.5), ('数码舟', 0.9), ('成长紫', 0.7), ('养生简', 0.7)),
p AS (SELECT x.band, x.class, CAST(x.weight * coalesce(CAST(cw.cw AS DECIMAL(6,3)), 0) AS DECIMAL(10,4)) AS p
      FROM x LEFT JOIN cw USING (class))
SELECT band, CAST(sum(p) AS DECIMAL(10,4)) AS total,
       (SELECT q.class FROM p q WHERE q.band = p.band AND q.p > 0 ORDER BY q.p DESC, q.class LIMIT 1) AS top_class
FROM p GROUP BY band
