-- Behaviour-log rows that are null or not JSON objects.
SELECT "offset", value, CASE WHEN value IS NULL THEN 'null' ELSE 'not_json' END AS reason
FROM app_logs
WHERE value IS NULL OR coalesce(json_type(try(json(value))), '') <> 'OBJECT'
