-- The live rule per source table: its last change unless that is a delete.
SELECT source_table, sink_table, sink_columns, string_split(sink_columns, ',') AS columns,
       sink_family, sink_row_key, seq
FROM route_rules
WHERE source_table IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) = 1 AND op <> 'd'
