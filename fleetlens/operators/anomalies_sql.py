"""Plain SQL statements of the anomaly rules, gate, suppression and log in :mod:`fleetlens.operators.anomalies`."""

from __future__ import annotations

from fleetlens.operators.locks_sql import BLOCKING_PAIRS_SQL
from fleetlens.operators.reports_sql import (
    ACTIVE_QUERIES_SQL,
    CACHE_HIT_SQL,
    DUPLICATE_INDEXES_SQL,
    INDEX_USAGE_SQL,
    TABLE_HEALTH_SQL,
    TABLE_SIZES_SQL,
)
from fleetlens.operators.sqlparts import pretty_sql, utc_day_sql


def _iso(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S.%fZ')"


def _num(x: str) -> str:
    return f"CAST(CAST({x} AS DOUBLE) AS VARCHAR)"


def _event(type_: str, severity: str, message: str, details: str, src: str, where: str) -> str:
    return (f"SELECT instance_id, snapshot_ts, '{type_}' AS type, {severity} AS severity, {message} AS message, "
            f"CAST({details} AS VARCHAR) AS details FROM ({src}) WHERE {where}")


RULE_BLOCKED_QUERY_SQL = _event(
    "blocked_query", "CASE WHEN wait_seconds >= 5 THEN 'critical' ELSE 'warning' END",
    "'Query PID ' || blocked_pid || ' is blocked by PID ' || blocking_pid || ' for ' || wait_seconds || 's'",
    "json_object('blocked_pid', blocked_pid, 'blocked_user', blocked_user, 'blocked_query', blocked_query, "
    "'blocking_pid', blocking_pid, 'blocking_user', blocking_user, 'blocking_query', blocking_query, "
    "'locktype', locktype, 'relation', relation, 'wait_seconds', wait_seconds)",
    BLOCKING_PAIRS_SQL, "wait_seconds >= 2")

RULE_LONG_RUNNING_QUERY_SQL = _event(
    "long_running_query", "CASE WHEN coalesce(duration_seconds, 0) >= 1 THEN 'critical' ELSE 'warning' END",
    "'Query PID ' || pid || ' has been running for ' || coalesce(duration_seconds, 0) || 's'",
    "json_object('pid', pid, 'user', usename, 'application', application_name, 'state', state, "
    "'wait_event_type', wait_event_type, 'wait_event', wait_event, 'query', query, "
    f"'query_start', {_iso('query_start')}, 'duration_seconds', coalesce(duration_seconds, 0), "
    "'client', client_addr)",
    ACTIVE_QUERIES_SQL, "coalesce(duration_seconds, 0) >= 30")

RULE_DEAD_TUPLES_SQL = _event(
    "dead_tuples", "'warning'",
    f"'Table ' || schemaname || '.' || relname || ' has ' || {_num('dead_ratio_pct')} || '% dead tuples'",
    "json_object('schema', schemaname, 'table', relname, 'live_tuples', n_live_tup, 'dead_tuples', n_dead_tup, "
    f"'dead_ratio_pct', dead_ratio_pct, 'last_vacuum', {_iso('last_vacuum')}, "
    f"'last_autovacuum', {_iso('last_autovacuum')}, 'last_analyze', {_iso('last_analyze')}, "
    f"'last_autoanalyze', {_iso('last_autoanalyze')}, 'total_size', {pretty_sql('total_size_bytes')}, "
    "'total_size_bytes', total_size_bytes)",
    TABLE_HEALTH_SQL, "dead_ratio_pct >= 20 AND n_dead_tup >= 100")

RULE_LOW_TABLE_CACHE_HIT_SQL = _event(
    "low_table_cache_hit", "'warning'",
    f"'Table ' || relname || ' heap cache hit is ' || {_num('cache_hit_pct')} || '%'",
    "json_object('table', relname, 'heap_blocks_read', coalesce(heap_blks_read, 0), "
    "'heap_blocks_hit', heap_blks_hit, 'cache_hit_pct', cache_hit_pct)",
    CACHE_HIT_SQL, "cache_hit_pct IS NOT NULL AND coalesce(heap_blks_read, 0) >= 100 AND cache_hit_pct < 90")

RULE_LOW_INDEX_CACHE_HIT_SQL = _event(
    "low_index_cache_hit", "'warning'",
    f"'Table ' || relname || ' index cache hit is ' || {_num('idx_cache_hit_pct')} || '%'",
    "json_object('table', relname, 'index_blocks_read', coalesce(idx_blks_read, 0), "
    "'index_blocks_hit', idx_blks_hit, 'index_cache_hit_pct', idx_cache_hit_pct)",
    CACHE_HIT_SQL,
    "idx_cache_hit_pct IS NOT NULL AND coalesce(idx_blks_read, 0) >= 100 AND idx_cache_hit_pct < 90")

RULE_DUPLICATE_INDEXES_SQL = _event(
    "duplicate_indexes", "'warning'", "'Table ' || table_label || ' has duplicate indexes'",
    "json_object('table', table_label, 'indexes', indexes, 'sizes', sizes, 'size_bytes', size_bytes)",
    DUPLICATE_INDEXES_SQL, "true")

RULE_UNUSED_LARGE_INDEX_SQL = _event(
    "unused_large_index", "'info'",
    "'Index ' || indexrelname || ' on ' || schemaname || '.' || relname || ' has no scans'",
    "json_object('schema', schemaname, 'table', relname, 'index', indexrelname, 'scans', idx_scan, "
    "'size', index_size, 'size_bytes', index_size_bytes)",
    INDEX_USAGE_SQL, "idx_scan = 0 AND index_size_bytes >= 10485760")

RULE_HIGH_INDEX_OVERHEAD_SQL = _event(
    "high_index_overhead", "'info'",
    f"'Table ' || schemaname || '.' || relname || ' has ' || {_num('index_overhead_pct')} || '% index overhead'",
    "json_object('schema', schemaname, 'table', relname, 'table_size', table_size, "
    "'table_size_bytes', table_size_bytes, 'indexes_size', indexes_size, 'indexes_size_bytes', indexes_size_bytes, "
    "'total_size', total_size, 'total_size_bytes', total_size_bytes, 'index_overhead_pct', index_overhead_pct)",
    TABLE_SIZES_SQL, "index_overhead_pct >= 50")

_ALL_RULES = [RULE_BLOCKED_QUERY_SQL, RULE_LONG_RUNNING_QUERY_SQL, RULE_DEAD_TUPLES_SQL,
              RULE_LOW_TABLE_CACHE_HIT_SQL, RULE_LOW_INDEX_CACHE_HIT_SQL, RULE_DUPLICATE_INDEXES_SQL,
              RULE_UNUSED_LARGE_INDEX_SQL, RULE_HIGH_INDEX_OVERHEAD_SQL]

DETECT_ANOMALIES_SQL = "SELECT ev.* FROM (" + "\nUNION ALL\n".join(f"({r})" for r in _ALL_RULES) + """) ev
WHERE EXISTS (SELECT 1 FROM snapshots s WHERE s.instance_id = ev.instance_id AND s.snapshot_ts = ev.snapshot_ts
              AND s.error IS NULL)
"""

GATED_ANOMALIES_SQL = f"""
SELECT * FROM ({DETECT_ANOMALIES_SQL})
WHERE (CASE lower(severity) WHEN 'debug' THEN 10 WHEN 'info' THEN 20 WHEN 'warning' THEN 30 WHEN 'error' THEN 40
       WHEN 'critical' THEN 50 ELSE 20 END) >= 30
"""

MONITORING_ERRORS_SQL = """
SELECT DISTINCT instance_id, snapshot_ts, 'monitoring_error' AS type, 'error' AS severity, error AS message,
       '{}' AS details
FROM snapshots WHERE error IS NOT NULL
"""

SUPPRESS_REPEATS_SQL = f"""
WITH g AS MATERIALIZED (SELECT DISTINCT * FROM ({GATED_ANOMALIES_SQL})),
e AS MATERIALIZED (SELECT DISTINCT instance_id, type, severity, message, details, epoch_us(snapshot_ts) AS t FROM g),
links AS MATERIALIZED (
  SELECT a.instance_id, a.type, a.severity, a.message, a.details, a.t, b.t AS nxt
  FROM e a ASOF LEFT JOIN e b
    ON a.instance_id = b.instance_id AND a.type = b.type AND a.severity = b.severity AND a.message = b.message
   AND a.details = b.details AND b.t >= a.t + 300000000)
SELECT g.instance_id, g.snapshot_ts, g.type, g.severity, g.message, g.details
FROM g JOIN (
WITH RECURSIVE chain AS (
  SELECT instance_id, type, severity, message, details, min(t) AS t FROM e GROUP BY ALL
  UNION ALL
  SELECT c.instance_id, c.type, c.severity, c.message, c.details, l.nxt
  FROM chain c JOIN links l ON c.instance_id = l.instance_id AND c.type = l.type AND c.severity = l.severity
   AND c.message = l.message AND c.details = l.details AND c.t = l.t
  WHERE l.nxt IS NOT NULL)
SELECT * FROM chain) c ON g.instance_id = c.instance_id AND g.type = c.type AND g.severity = c.severity
 AND g.message = c.message AND g.details = c.details AND epoch_us(g.snapshot_ts) = c.t
"""

ANOMALY_LOG_BACKFILL_SQL = f"""
SELECT snapshot_ts AS timestamp, instance_id, type, severity, message, details FROM ({SUPPRESS_REPEATS_SQL})
UNION ALL
SELECT snapshot_ts AS timestamp, instance_id, type, severity, message, details FROM ({MONITORING_ERRORS_SQL})
"""

ANOMALY_DAILY_COUNTS_SQL = f"""
SELECT instance_id, {utc_day_sql('timestamp')} AS day, type, severity, count(*) AS events
FROM ({ANOMALY_LOG_BACKFILL_SQL}) GROUP BY ALL
"""

LATEST_SNAPSHOT_SQL = """
SELECT instance_id, max(snapshot_ts) AS last_ts, max(snapshot_ts) FILTER (WHERE error IS NULL) AS last_ok_ts,
       count(DISTINCT snapshot_ts) AS polls, count(DISTINCT snapshot_ts) FILTER (WHERE error IS NOT NULL)
       AS failed_polls
FROM snapshots GROUP BY instance_id
"""

INSTANCE_SCORECARD_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_SQL}), g AS ({ANOMALY_LOG_BACKFILL_SQL})
SELECT l.instance_id, l.polls, l.failed_polls, l.last_ok_ts,
       (SELECT count(*) FROM g WHERE g.instance_id = l.instance_id AND g.severity = 'critical') AS critical,
       (SELECT count(*) FROM g WHERE g.instance_id = l.instance_id AND g.severity = 'warning') AS warning,
       (SELECT count(*) FROM g WHERE g.instance_id = l.instance_id AND g.severity = 'error') AS error
FROM l
"""
