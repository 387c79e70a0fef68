"""Plain SQL statements of the plan analysis in :mod:`fleetlens.plans.analysis` (recursive CTEs)."""

from __future__ import annotations

_NODES = """
WITH RECURSIVE p AS (SELECT DISTINCT * FROM plans),
r AS (
  SELECT instance_id, snapshot_ts, queryid, variant,
         CASE WHEN json_valid(plan_json) THEN
              CASE WHEN json_type(json_extract(plan_json, '$[0].Plan')) = 'OBJECT' THEN json_extract(plan_json, '$[0].Plan')
                   WHEN json_type(json_extract(plan_json, '$.Plan')) = 'OBJECT' THEN json_extract(plan_json, '$.Plan')
              END END AS node
  FROM p),
n(instance_id, snapshot_ts, queryid, variant, node_path, depth, node) AS (
  SELECT instance_id, snapshot_ts, queryid, variant, '0', 0, node FROM r WHERE node IS NOT NULL
  UNION ALL
  SELECT n.instance_id, n.snapshot_ts, n.queryid, n.variant, n.node_path || '.' || CAST(i AS VARCHAR), n.depth + 1,
         json_extract(n.node, '$.Plans[' || i || ']')
  FROM n, range(CASE WHEN json_type(json_extract(n.node, '$.Plans')) = 'ARRAY'
                     THEN CAST(json_array_length(n.node, '$.Plans') AS BIGINT) ELSE 0 END) t(i)
  WHERE json_type(json_extract(n.node, '$.Plans[' || i || ']')) = 'OBJECT'),
d AS (
  SELECT instance_id, snapshot_ts, queryid, variant, node_path, CAST(depth AS INTEGER) AS depth,
         coalesce(json_extract_string(node, '$."Node Type"'), '?') AS node_type,
         coalesce(TRY_CAST(json_extract(node, '$."Startup Cost"') AS DOUBLE), 0.0) AS startup_cost,
         coalesce(TRY_CAST(json_extract(node, '$."Total Cost"') AS DOUBLE), 0.0) AS total_cost,
         coalesce(TRY_CAST(json_extract(node, '$."Plan Rows"') AS DOUBLE), 0.0) AS plan_rows,
         TRY_CAST(json_extract(node, '$."Actual Rows"') AS DOUBLE) AS actual_rows,
         TRY_CAST(json_extract(node, '$."Actual Total Time"') AS DOUBLE) AS actual_total_time,
         json_extract_string(node, '$."Schema"') AS schema_name,
         json_extract_string(node, '$."Relation Name"') AS relation_name,
         json_extract_string(node, '$."Alias"') AS alias,
         json_extract_string(node, '$."Index Name"') AS index_name,
         json_extract_string(node, '$."Filter"') AS filter_text,
         CASE WHEN json_extract_string(node, '$."Filter"') <> '' THEN json_extract_string(node, '$."Filter"')
              WHEN json_extract_string(node, '$."Join Filter"') <> '' THEN json_extract_string(node, '$."Join Filter"')
              WHEN json_extract_string(node, '$."Hash Cond"') <> '' THEN json_extract_string(node, '$."Hash Cond"')
              WHEN json_extract_string(node, '$."Index Cond"') <> '' THEN json_extract_string(node, '$."Index Cond"')
         END AS condition_text
  FROM n)"""

NODE_DETAILS_SQL = _NODES + """
SELECT * FROM d
"""

PLAN_NODES_SQL = _NODES + """
SELECT instance_id, snapshot_ts, queryid, variant, node_path, depth, node_type, startup_cost, total_cost, plan_rows,
       actual_rows, actual_total_time, relation_name, alias, index_name
FROM d
"""

_GRADED = """
SELECT instance_id, snapshot_ts, queryid, variant, node_path,
       CASE WHEN total_cost > 10000 THEN 'critical' WHEN total_cost > 1000 THEN 'warn' END AS severity,
       CASE WHEN contains(node_type, 'Join') OR contains(node_type, 'Loop') THEN 'join'
            WHEN contains(node_type, 'Scan') THEN 'scan'
            WHEN contains(node_type, 'Sort') OR contains(node_type, 'Aggregate') THEN 'sort' END AS node_class,
       node_type || coalesce(' on ' || relation_name, '')
         || CASE WHEN alias IS NOT NULL AND alias IS DISTINCT FROM relation_name THEN ' (' || alias || ')' ELSE '' END
         || coalesce(' [' || index_name || ']', '') AS label,
       CASE WHEN length(condition_text) > 60 THEN substring(condition_text, 1, 60) || '…' ELSE condition_text END
         AS condition
FROM d"""

GRADED_PLAN_NODES_SQL = _NODES + _GRADED

_MIS = """
SELECT instance_id, snapshot_ts, queryid, variant, node_path, node_type, plan_rows, actual_rows,
       abs(actual_rows - plan_rows) / (CASE WHEN plan_rows = 0 THEN 1.0 ELSE plan_rows END) AS misestimate
FROM d WHERE actual_rows IS NOT NULL
  AND abs(actual_rows - plan_rows) / (CASE WHEN plan_rows = 0 THEN 1.0 ELSE plan_rows END) > 2"""

MISESTIMATED_NODES_SQL = _NODES + _MIS

COMPARE_PLANS_SQL = _NODES + """,
v AS (
  SELECT instance_id, snapshot_ts, queryid, variant,
         bool_or(node_type = 'Nested Loop') AS nl, bool_or(node_type = 'Hash Join') AS hj,
         bool_or(node_type = 'Bitmap Index Scan') AS bis, bool_or(node_type = 'Seq Scan') AS seq,
         bool_or(node_type IN ('Index Scan', 'Index Only Scan')) AS idx,
         max(total_cost) FILTER (WHERE node_path = '0') AS root_cost
  FROM d GROUP BY ALL)
SELECT w.instance_id, w.snapshot_ts, w.queryid,
       CASE WHEN w.nl AND o.hj THEN 'index_enables_join' WHEN w.bis AND o.seq THEN 'range_access'
            WHEN w.idx AND o.seq THEN 'index_helps' WHEN w.seq AND o.seq THEN 'no_useful_index'
            ELSE 'other' END AS verdict,
       w.root_cost AS with_cost, o.root_cost AS without_cost
FROM v w JOIN v o ON w.instance_id = o.instance_id AND w.snapshot_ts = o.snapshot_ts AND w.queryid = o.queryid
WHERE w.variant = 'with_index' AND o.variant = 'without_index'
"""

PLAN_REPORT_SQL = _NODES + f""",
g AS ({_GRADED}),
m AS ({_MIS}),
s AS (SELECT instance_id, snapshot_ts, queryid, variant, count(*) AS nodes, CAST(max(depth) AS INTEGER) AS max_depth,
             max(total_cost) FILTER (WHERE node_path = '0') AS root_cost FROM d GROUP BY ALL),
gc AS (SELECT instance_id, snapshot_ts, queryid, variant, count(*) FILTER (WHERE severity = 'critical') AS c,
              count(*) FILTER (WHERE severity = 'warn') AS w FROM g GROUP BY ALL),
mc AS (SELECT instance_id, snapshot_ts, queryid, variant, count(*) AS n FROM m GROUP BY ALL)
SELECT p.instance_id, p.snapshot_ts, p.queryid, p.variant, s.nodes IS NOT NULL AS readable, s.nodes, s.max_depth,
       s.root_cost,
       CASE WHEN s.nodes IS NOT NULL THEN coalesce(gc.c, 0) END AS critical_nodes,
       CASE WHEN s.nodes IS NOT NULL THEN coalesce(gc.w, 0) END AS warn_nodes,
       CASE WHEN s.nodes IS NOT NULL THEN coalesce(mc.n, 0) END AS misestimated
FROM (SELECT DISTINCT instance_id, snapshot_ts, queryid, variant FROM plans) p
LEFT JOIN s USING (instance_id, snapshot_ts, queryid, variant)
LEFT JOIN gc USING (instance_id, snapshot_ts, queryid, variant)
LEFT JOIN mc USING (instance_id, snapshot_ts, queryid, variant)
"""

PLAN_CHANGES_SQL = f"""
WITH c AS (
  SELECT instance_id, snapshot_ts, queryid, variant,
         list_sort(list(concat_ws('|', node_path, coalesce(node_type, '-'), coalesce(relation_name, '-'),
                                  coalesce(index_name, '-')))) AS shape,
         list_sort(coalesce(list(DISTINCT index_name) FILTER (WHERE index_name IS NOT NULL), [])) AS indexes,
         max(total_cost) FILTER (WHERE node_path = '0') AS cost
  FROM ({PLAN_NODES_SQL}) GROUP BY ALL),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(shape) OVER w AS prev_shape, lag(indexes) OVER w AS prev_indexes,
         lag(cost) OVER w AS old_cost
  FROM c WINDOW w AS (PARTITION BY instance_id, queryid, variant ORDER BY snapshot_ts))
SELECT instance_id, snapshot_ts, queryid, variant, prev_ts, old_cost, cost AS new_cost,
       list_filter(prev_indexes, lambda x: NOT list_contains(indexes, x)) AS lost_indexes,
       list_filter(indexes, lambda x: NOT list_contains(prev_indexes, x)) AS gained_indexes
FROM p WHERE prev_ts IS NOT NULL AND shape <> prev_shape
"""
