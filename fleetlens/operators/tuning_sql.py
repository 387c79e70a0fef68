"""Plain SQL statements of the tuning reports (:mod:`fleetlens.operators.tuning`)."""

from __future__ import annotations

from fleetlens.operators.history_sql import STATEMENT_COUNTER_DELTAS_SQL, TABLE_ACTIVITY_DELTAS_SQL
from fleetlens.operators.locks_sql import BLOCKING_CHAIN_ROOTS_SQL, BLOCKING_PAIRS_SQL
from fleetlens.operators.reports_sql import DUPLICATE_INDEXES_SQL, INDEX_REPORT_SQL, TABLE_HEALTH_SQL, TRIGGER_INVENTORY_SQL
from fleetlens.plans.analysis_sql import COMPARE_PLANS_SQL, NODE_DETAILS_SQL

_LOAD = f"""
l AS (SELECT instance_id, queryid, sum(calls_delta)::BIGINT AS calls, sum(total_exec_time_delta) AS total_ms
      FROM ({STATEMENT_COUNTER_DELTAS_SQL}) GROUP BY ALL)"""

_LATEST = """
latest AS (SELECT instance_id, max(snapshot_ts) AS snapshot_ts FROM snapshots WHERE error IS NULL GROUP BY ALL)"""

INDEX_BENEFIT_SQL = f"""
WITH {_LOAD},
c AS (SELECT * FROM ({COMPARE_PLANS_SQL})
      QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance_id, queryid)),
u AS (SELECT DISTINCT instance_id, snapshot_ts, queryid, index_name FROM ({NODE_DETAILS_SQL})
      WHERE variant = 'with_index' AND index_name IS NOT NULL)
SELECT instance_id, index_name, count(*) AS statements, sum(coalesce(calls, 0))::BIGINT AS calls,
       sum(coalesce(calls, 0) * (without_cost - with_cost)) AS saved_cost
FROM u JOIN c USING (instance_id, snapshot_ts, queryid) LEFT JOIN l USING (instance_id, queryid)
GROUP BY ALL
"""

MISSING_INDEX_REPORT_SQL = f"""
WITH {_LOAD},
n AS (SELECT * FROM ({NODE_DETAILS_SQL}) WHERE variant = 'with_index'
      QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance_id, queryid)),
s AS (SELECT instance_id, queryid, schema_name AS schemaname, relation_name AS relname, snapshot_ts,
             list_sort(list(DISTINCT filter_text)) AS filters, max(total_cost) AS scan_cost
      FROM n WHERE node_type = 'Seq Scan' AND filter_text <> '' GROUP BY ALL)
SELECT s.*, coalesce(calls, 0) AS calls, coalesce(total_ms, 0) AS total_ms, n_live_tup, dead_ratio_pct
FROM s LEFT JOIN l USING (instance_id, queryid)
LEFT JOIN ({TABLE_HEALTH_SQL}) h USING (instance_id, snapshot_ts, schemaname, relname)
"""

INDEX_CLEANUP_PLAN_SQL = f"""
WITH {_LATEST},
i AS (
  SELECT DISTINCT s.instance_id, schemaname, relname, indexrelname, s.index_size_bytes,
         (SELECT max(idx_scan) FROM index_stats h WHERE h.instance_id = s.instance_id AND h.schemaname = s.schemaname
            AND h.relname = s.relname AND h.indexrelname = s.indexrelname) AS scans,
         suffix(indexrelname, '_pkey') OR suffix(indexrelname, '_key') AS backs
  FROM index_stats s JOIN latest USING (instance_id, snapshot_ts)),
g AS (SELECT instance_id, schemaname, relname, indexes, unnest(indexes) AS indexrelname
      FROM ({DUPLICATE_INDEXES_SQL}) JOIN latest USING (instance_id, snapshot_ts)),
b AS (
  SELECT a.instance_id, a.schemaname, a.relname, a.indexrelname,
         (SELECT first(o.indexrelname ORDER BY o.backs DESC, o.scans DESC, o.indexrelname) FROM i o
          WHERE o.instance_id = a.instance_id AND o.schemaname = a.schemaname AND o.relname = a.relname
            AND list_contains(a.indexes, o.indexrelname)) AS best
  FROM g a)
SELECT instance_id, schemaname, relname, indexrelname, CASE WHEN scans = 0 THEN 'unused' ELSE 'duplicate' END AS reason,
       CASE WHEN scans > 0 THEN best END AS kept_index, index_size_bytes
FROM i LEFT JOIN b USING (instance_id, schemaname, relname, indexrelname)
WHERE NOT backs AND (scans = 0 OR best <> indexrelname)
"""

LOCK_CULPRITS_SQL = f"""
WITH a AS (SELECT DISTINCT instance_id, snapshot_ts, pid, query_start, usename, state, query FROM activity),
r AS (
  SELECT r.instance_id, r.snapshot_ts, r.root_pid AS pid, r.blocked_pid, max(wait_seconds) AS wait
  FROM ({BLOCKING_CHAIN_ROOTS_SQL}) r JOIN ({BLOCKING_PAIRS_SQL}) p USING (instance_id, snapshot_ts, blocked_pid)
  GROUP BY ALL),
s AS (SELECT instance_id, snapshot_ts, pid, count(*) AS blocked, list(blocked_pid) AS pids, max(wait) AS wait
      FROM r GROUP BY ALL)
SELECT instance_id, pid, query_start, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS polls,
       len(list_distinct(flatten(list(pids)))) AS blocked_sessions, max(blocked) AS peak_blocked,
       max(wait) AS max_wait_seconds, arg_max({{'v': usename}}, snapshot_ts).v AS usename,
       arg_max({{'v': state}}, snapshot_ts).v AS state, arg_max({{'v': query}}, snapshot_ts).v AS query
FROM s JOIN a USING (instance_id, snapshot_ts, pid)
GROUP BY instance_id, pid, query_start
"""

STATEMENT_FLEET_COMPARISON_SQL = f"""
WITH {_LOAD},
m AS (SELECT instance_id, queryid, calls, total_ms / calls AS mean_ms FROM l WHERE calls > 0),
o AS (SELECT m.instance_id, m.queryid, m.calls, m.mean_ms, count(*) AS other_instances, median(x.mean_ms) AS fleet_ms
      FROM m JOIN m x ON x.queryid = m.queryid AND x.instance_id <> m.instance_id GROUP BY ALL),
t AS (SELECT queryid, min(query) AS query FROM statements GROUP BY ALL)
SELECT instance_id, queryid, query, calls, mean_ms, other_instances, fleet_ms,
       CASE WHEN fleet_ms <> 0 THEN mean_ms / fleet_ms END AS ratio
FROM o LEFT JOIN t USING (queryid)
"""

WRITE_OVERHEAD_SQL = f"""
WITH {_LATEST},
w AS (SELECT instance_id, schemaname, relname,
             sum(coalesce(ins_delta, 0) + coalesce(upd_delta, 0) + coalesce(del_delta, 0))::BIGINT AS writes
      FROM ({TABLE_ACTIVITY_DELTAS_SQL}) GROUP BY ALL),
i AS (SELECT instance_id, schemaname, relname, count(*) AS indexes, count(*) FILTER (is_unused) AS unused_indexes,
             count(*) FILTER (is_duplicate) AS duplicate_indexes
      FROM ({INDEX_REPORT_SQL}) JOIN latest USING (instance_id, snapshot_ts) GROUP BY ALL),
g AS (SELECT instance_id, schema_name AS schemaname, table_name AS relname, list_sort(list(trigger_name)) AS triggers
      FROM ({TRIGGER_INVENTORY_SQL}) JOIN latest USING (instance_id, snapshot_ts)
      WHERE status IN ('ENABLED', 'ALWAYS') GROUP BY ALL),
s AS (SELECT DISTINCT instance_id, schemaname, relname, indexes_size_bytes
      FROM table_stats JOIN latest USING (instance_id, snapshot_ts))
SELECT instance_id, schemaname, relname, coalesce(writes, 0) AS writes, coalesce(indexes, 0) AS indexes,
       coalesce(unused_indexes, 0) AS unused_indexes, coalesce(duplicate_indexes, 0) AS duplicate_indexes,
       indexes_size_bytes, coalesce(triggers, []) AS triggers
FROM s LEFT JOIN w USING (instance_id, schemaname, relname) LEFT JOIN i USING (instance_id, schemaname, relname)
LEFT JOIN g USING (instance_id, schemaname, relname)
"""
