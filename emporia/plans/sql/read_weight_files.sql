-- Weight-file lines flattened to one row per model, feature, value and band.
WITH l AS (
  SELECT model, feature, TRY_CAST(try(json(line)) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS m FROM age_weights),
v AS (SELECT model, feature, unnest(map_entries(m)) AS e FROM l WHERE m IS NOT NULL),
b AS (SELECT model, feature, e.key AS value, unnest(map_entries(e.value)) AS w FROM v)
SELECT DISTINCT model, feature, value, w.key AS band, TRY_CAST(w.value AS DECIMAL(6,3)) AS weight
FROM b WHERE TRY_CAST(w.value AS DECIMAL(6,3)) IS NOT NULL
