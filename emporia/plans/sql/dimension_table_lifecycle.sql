-- Sink tables existing after all rule changes, and the create that made them.
WITH t AS (SELECT DISTINCT sink_table FROM route_rules WHERE sink_table IS NOT NULL),
l AS (SELECT sink_table, arg_max(op, seq) AS last_op, max(CASE WHEN op = 'd' THEN seq END) AS last_drop
      FROM route_rules WHERE op IN ('r', 'c', 'd') GROUP BY sink_table)
SELECT t.sink_table, coalesce(l.last_op IN ('r', 'c'), false) AS "exists",
       CASE WHEN l.last_op IN ('r', 'c') THEN
         (SELECT min(seq) FROM route_rules r WHERE r.sink_table = t.sink_table AND r.op IN ('r', 'c')
            AND (l.last_drop IS NULL OR r.seq > l.last_drop)) END AS created_seq
FROM t LEFT JOIN l USING (sink_table)
