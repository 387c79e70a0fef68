"""Plain SQL statements of the per-snapshot reports in :mod:`fleetlens.operators.reports`.

Each constant, run by DuckDB over the raw capture tables registered as views
under their names, returns the same rows as the report; the tests compare the
two.
"""

from __future__ import annotations

from fleetlens.operators.sqlparts import pct_sql, pretty_sql, round_seconds_sql

TABLE_HEALTH_SQL = f"""
SELECT instance_id, snapshot_ts, schemaname, relname, n_live_tup, n_dead_tup,
       CASE WHEN n_live_tup > 0 THEN {pct_sql('n_dead_tup', 'n_live_tup + n_dead_tup', 2)} ELSE 0.0 END
         AS dead_ratio_pct,
       seq_scan, idx_scan,
       CASE WHEN seq_scan + idx_scan > 0 THEN {pct_sql('idx_scan', 'seq_scan + idx_scan', 2)} ELSE 0.0 END
         AS idx_ratio_pct,
       n_tup_ins, n_tup_upd, n_tup_del, last_vacuum, last_autovacuum, last_analyze, last_autoanalyze,
       total_size_bytes
FROM (SELECT DISTINCT * FROM table_stats)
"""

CACHE_HIT_SQL = f"""
SELECT instance_id, snapshot_ts, schemaname, relname, heap_blks_read, heap_blks_hit,
       {pct_sql('heap_blks_hit', 'heap_blks_hit + heap_blks_read', 2)} AS cache_hit_pct,
       idx_blks_read, idx_blks_hit,
       CASE WHEN idx_blks_hit + idx_blks_read > 0
            THEN {pct_sql('idx_blks_hit', 'idx_blks_hit + idx_blks_read', 2)} END AS idx_cache_hit_pct
FROM (SELECT DISTINCT * FROM table_io)
WHERE heap_blks_hit + heap_blks_read > 0
"""

TABLE_SIZES_SQL = f"""
SELECT instance_id, snapshot_ts, schemaname, relname,
       {pretty_sql('table_size_bytes')} AS table_size, table_size_bytes,
       {pretty_sql('indexes_size_bytes')} AS indexes_size, indexes_size_bytes,
       {pretty_sql('total_size_bytes')} AS total_size, total_size_bytes,
       CASE WHEN table_size_bytes > 0
            THEN {pct_sql('indexes_size_bytes', 'nullif(total_size_bytes, 0)', 1)} ELSE 0.0 END AS index_overhead_pct
FROM (SELECT DISTINCT * FROM table_stats)
"""

SIZE_COMPOSITION_SQL = """
SELECT instance_id, snapshot_ts, schemaname, relname, total_size_bytes,
       CASE WHEN total_size_bytes IS NOT NULL AND total_size_bytes <> 0
            THEN 100.0::DOUBLE * table_size_bytes / total_size_bytes ELSE 0.0 END AS table_share_pct,
       CASE WHEN total_size_bytes IS NOT NULL AND total_size_bytes <> 0
            THEN 100.0::DOUBLE * indexes_size_bytes / total_size_bytes ELSE 0.0 END AS index_share_pct
FROM (SELECT DISTINCT * FROM table_stats)
"""

INDEX_USAGE_SQL = f"""
SELECT instance_id, snapshot_ts, schemaname, relname, indexrelname, idx_scan, idx_tup_read, idx_tup_fetch,
       {pretty_sql('index_size_bytes')} AS index_size, index_size_bytes,
       coalesce(idx_scan = 0, false) AS is_unused
FROM (SELECT DISTINCT * FROM index_stats)
"""

ACTIVE_QUERIES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity), s AS (SELECT DISTINCT * FROM snapshots)
SELECT a.instance_id, a.snapshot_ts, a.pid, a.usename, a.application_name, a.state, a.wait_event_type,
       a.wait_event, a.query, a.query_start,
       {round_seconds_sql('a.query_start', 'a.snapshot_ts')} AS duration_seconds, a.client_addr
FROM a JOIN s ON a.instance_id = s.instance_id AND a.snapshot_ts = s.snapshot_ts
WHERE a.state IS NOT NULL AND a.state <> 'idle' AND a.pid <> s.collector_pid
"""

STATEMENT_TRIAGE_SQL = """
SELECT queryid, query,
       coalesce(regexp_matches(query, '^[ \\t\\r\\n]*[sS][eE][lL][eE][cC][tT]'), false) AS is_select,
       coalesce(CAST(list_max(list_transform(regexp_extract_all(query, '\\$([0-9]+)', 1),
                                             lambda x: CAST(x AS HUGEINT))) AS INTEGER), 0) AS param_count,
       count(DISTINCT instance_id) AS n_instances
FROM statements
GROUP BY queryid, query
"""

TOP_STATEMENTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id, snapshot_ts
            ORDER BY total_exec_time DESC NULLS FIRST, queryid ASC NULLS LAST, userid ASC NULLS LAST,
                     dbid ASC NULLS LAST, toplevel DESC NULLS LAST) AS position,
            max(total_exec_time) OVER (PARTITION BY instance_id, snapshot_ts) AS largest
  FROM (SELECT DISTINCT * FROM statements))
SELECT instance_id, snapshot_ts, CAST(position AS INTEGER) AS position, queryid, query, calls, "rows",
       round(mean_exec_time, 3) AS mean_exec_time, round(total_exec_time, 3) AS total_exec_time,
       CASE WHEN largest <> 0 THEN round(100.0::DOUBLE * total_exec_time / largest, 1) END AS share_pct
FROM r WHERE position <= 50
"""

TABLE_HEALTH_REPORT_SQL = f"""
WITH h AS ({TABLE_HEALTH_SQL}), c AS ({CACHE_HIT_SQL})
SELECT h.*, nullif(c.cache_hit_pct, 0.0) AS cache_hit_pct, nullif(c.idx_cache_hit_pct, 0.0) AS idx_cache_hit_pct
FROM h LEFT JOIN c USING (instance_id, snapshot_ts, schemaname, relname)
"""

HEALTH_GRADES_SQL = f"""
WITH r AS ({TABLE_HEALTH_REPORT_SQL}),
g AS (
  SELECT *, (epoch_us(snapshot_ts) - epoch_us(coalesce(last_autovacuum, last_vacuum))) AS us FROM r),
a AS (SELECT *, CAST(floor(us / 1000000.0) AS BIGINT) AS age FROM g)
SELECT instance_id, snapshot_ts, schemaname, relname,
       CASE WHEN idx_ratio_pct IS NULL THEN 'N/A' WHEN idx_ratio_pct > 95 THEN 'ok'
            WHEN idx_ratio_pct > 80 THEN 'warn' ELSE 'danger' END AS idx_ratio_grade,
       CASE WHEN dead_ratio_pct IS NULL THEN 'N/A' WHEN dead_ratio_pct < 5 THEN 'ok'
            WHEN dead_ratio_pct < 20 THEN 'warn' ELSE 'danger' END AS dead_ratio_grade,
       CASE WHEN cache_hit_pct IS NULL THEN 'N/A' WHEN cache_hit_pct > 95 THEN 'ok'
            WHEN cache_hit_pct > 80 THEN 'warn' ELSE 'danger' END AS cache_grade,
       CASE WHEN age IS NULL THEN NULL
            WHEN age < 60 THEN CAST(age AS VARCHAR) || 's ago'
            WHEN age < 3600 THEN CAST(CAST(floor(age / 60) AS BIGINT) AS VARCHAR) || 'm ago'
            WHEN age < 86400 THEN CAST(CAST(floor(age / 3600) AS BIGINT) AS VARCHAR) || 'h ago'
            ELSE CAST(CAST(floor(age / 86400) AS BIGINT) AS VARCHAR) || 'd ago' END AS vacuum_age
FROM a
"""

HEALTH_SUMMARY_SQL = f"""
WITH r AS ({TABLE_HEALTH_REPORT_SQL}),
g AS (
  SELECT instance_id, snapshot_ts, count(*) AS tables,
         sum(CAST(round(cache_hit_pct * 100) AS BIGINT)) AS s, count(cache_hit_pct) AS n,
         count(*) FILTER (WHERE dead_ratio_pct > 10) AS high_bloat_tables,
         count(*) FILTER (WHERE seq_scan > 100 AND idx_ratio_pct < 50) AS seq_scan_heavy_tables
  FROM r GROUP BY instance_id, snapshot_ts),
m AS (SELECT *, CASE WHEN n > 0 THEN ((2 * s::HUGEINT + 10 * n) // (20 * n))::DOUBLE / 10.0 END AS avg_pct FROM g)
SELECT instance_id, snapshot_ts, tables, avg_pct AS avg_cache_hit_pct,
       CASE WHEN avg_pct IS NULL THEN 'N/A' WHEN avg_pct > 95 THEN 'ok' WHEN avg_pct > 80 THEN 'warn'
            ELSE 'danger' END AS cache_grade,
       high_bloat_tables, seq_scan_heavy_tables
FROM m
"""

DUPLICATE_INDEXES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM index_defs),
g AS (
  SELECT instance_id, snapshot_ts, schemaname, relname, indkey, indexprs, indpred,
         list_sort(list({{'n': indexrelname, 'b': index_size_bytes}})) AS members
  FROM d GROUP BY ALL HAVING count(DISTINCT indexrelname) >= 2)
SELECT instance_id, snapshot_ts, schemaname, relname,
       CASE WHEN schemaname = 'public' THEN relname ELSE schemaname || '.' || relname END AS table_label,
       list_transform(members, lambda m: m.n) AS indexes,
       list_transform(members, lambda m: {pretty_sql('m.b')}) AS sizes,
       list_transform(members, lambda m: m.b) AS size_bytes,
       indexprs AS expressions
FROM g
"""

INDEX_REPORT_SQL = f"""
WITH u AS ({INDEX_USAGE_SQL}),
d AS (SELECT DISTINCT instance_id, snapshot_ts, schemaname, relname, unnest(indexes) AS indexrelname
      FROM ({DUPLICATE_INDEXES_SQL}))
SELECT u.*, (d.indexrelname IS NOT NULL) AS is_duplicate
FROM u LEFT JOIN d USING (instance_id, snapshot_ts, schemaname, relname, indexrelname)
"""

BUFFER_CACHE_USAGE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM buffers), r AS (SELECT DISTINCT * FROM relations),
s AS (SELECT DISTINCT * FROM snapshots),
c AS (
  SELECT b.instance_id, b.snapshot_ts, r.relname, count(*) AS buffers
  FROM b JOIN r ON b.instance_id = r.instance_id AND b.snapshot_ts = r.snapshot_ts AND r.filenode = b.relfilenode
  WHERE r.nspname NOT IN ('pg_catalog', 'information_schema')
  GROUP BY ALL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY buffers DESC, relname) AS position,
         max(buffers) OVER (PARTITION BY instance_id, snapshot_ts) AS largest
  FROM c)
SELECT k.instance_id, k.snapshot_ts, CAST(position AS INTEGER) AS position, relname, buffers,
       buffers * 8192 AS cached_bytes,
       CASE WHEN s.shared_buffers > 0 THEN {pct_sql('buffers', 's.shared_buffers', 2)} END AS pct_of_cache,
       {pct_sql('buffers', 'largest', 1)} AS share_pct
FROM k LEFT JOIN s ON k.instance_id = s.instance_id AND k.snapshot_ts = s.snapshot_ts
WHERE position <= 20
"""

TRIGGER_INVENTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM triggers), r AS (SELECT DISTINCT * FROM relations)
SELECT t.instance_id, t.snapshot_ts, r.nspname AS schema_name, r.relname AS table_name, t.tgname AS trigger_name,
       CASE t.tgenabled WHEN 'O' THEN 'ENABLED' WHEN 'D' THEN 'DISABLED' WHEN 'R' THEN 'REPLICA'
                        WHEN 'A' THEN 'ALWAYS' END AS status,
       CASE t.tgenabled WHEN 'O' THEN 'ok' WHEN 'D' THEN 'danger' ELSE 'warn' END AS grade,
       t.definition
FROM t JOIN r ON t.instance_id = r.instance_id AND t.snapshot_ts = r.snapshot_ts AND t.tgrelid = r.oid
WHERE NOT t.tgisinternal
"""
