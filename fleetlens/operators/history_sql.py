"""Plain SQL statements of the history operators and summaries (:mod:`fleetlens.operators.history`,
:mod:`fleetlens.operators.sketches`, :mod:`fleetlens.sources.ingest`)."""

from __future__ import annotations

from fleetlens.operators.sqlparts import pct_sql, round_seconds_sql, utc_day_sql
from fleetlens.schemas import TELEMETRY_TABLES

STATEMENT_COUNTER_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT * FROM statements WHERE queryid IS NOT NULL),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(calls) OVER w AS pc, lag(total_exec_time) OVER w AS pt,
         lag("rows") OVER w AS pr
  FROM s WINDOW w AS (PARTITION BY instance_id, userid, dbid, toplevel, queryid ORDER BY snapshot_ts))
SELECT instance_id, snapshot_ts, userid, dbid, toplevel, queryid, prev_ts,
       CASE WHEN calls < pc THEN calls ELSE calls - pc END AS calls_delta,
       CASE WHEN calls < pc THEN total_exec_time ELSE total_exec_time - pt END AS total_exec_time_delta,
       CASE WHEN calls < pc THEN "rows" ELSE "rows" - pr END AS rows_delta,
       calls < pc AS reset
FROM p WHERE prev_ts IS NOT NULL
"""

TABLE_ACTIVITY_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT * FROM table_stats),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(seq_scan) OVER w AS p_seq, lag(idx_scan) OVER w AS p_idx,
         lag(n_tup_ins) OVER w AS p_ins, lag(n_tup_upd) OVER w AS p_upd, lag(n_tup_del) OVER w AS p_del,
         lag(n_dead_tup) OVER w AS p_dead
  FROM s WINDOW w AS (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_ts)),
r AS (SELECT *, coalesce(seq_scan < p_seq OR n_tup_ins < p_ins, false) AS reset FROM p WHERE prev_ts IS NOT NULL)
SELECT instance_id, snapshot_ts, schemaname, relname, prev_ts,
       CASE WHEN reset THEN seq_scan ELSE seq_scan - p_seq END AS seq_scan_delta,
       CASE WHEN idx_scan IS NULL OR p_idx IS NULL THEN NULL WHEN reset THEN idx_scan ELSE idx_scan - p_idx END
         AS idx_scan_delta,
       CASE WHEN reset THEN n_tup_ins ELSE n_tup_ins - p_ins END AS ins_delta,
       CASE WHEN reset THEN n_tup_upd ELSE n_tup_upd - p_upd END AS upd_delta,
       CASE WHEN reset THEN n_tup_del ELSE n_tup_del - p_del END AS del_delta,
       n_dead_tup - p_dead AS dead_change, reset
FROM r
"""

FLEET_TOP_STATEMENTS_SQL = f"""
WITH d AS ({STATEMENT_COUNTER_DELTAS_SQL}),
g AS (SELECT queryid, sum(total_exec_time_delta) AS total_exec_time, sum(calls_delta)::BIGINT AS calls,
             count(DISTINCT instance_id) AS instances FROM d GROUP BY queryid),
t AS (SELECT queryid, min(query) AS query FROM statements WHERE query IS NOT NULL GROUP BY queryid),
r AS (SELECT g.*, t.query, row_number() OVER (ORDER BY total_exec_time DESC NULLS LAST, g.queryid) AS position
      FROM g LEFT JOIN t USING (queryid))
SELECT CAST(position AS INTEGER) AS position, queryid, query, total_exec_time, calls, instances
FROM r WHERE position <= 50
"""

PERSISTENTLY_UNUSED_INDEXES_SQL = """
SELECT instance_id, schemaname, relname, indexrelname, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts) AS snapshots, max(index_size_bytes) AS max_size_bytes
FROM (SELECT DISTINCT * FROM index_stats)
GROUP BY ALL
HAVING bool_and(idx_scan = 0) AND count(DISTINCT snapshot_ts) >= 2
"""

SESSION_LIFETIMES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity
           WHERE query_start IS NOT NULL AND state IS NOT NULL AND state <> 'idle'),
g AS (SELECT instance_id, pid, query_start, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
             count(DISTINCT snapshot_ts) AS polls, arg_max({{'q': query, 'u': usename, 's': state}}, snapshot_ts) AS l
      FROM a GROUP BY ALL)
SELECT instance_id, pid, query_start, first_seen, last_seen, polls,
       {round_seconds_sql('query_start', 'last_seen')} AS max_duration_seconds,
       l.q AS query, l.u AS usename, l.s AS state
FROM g
"""

TRIGGER_STATUS_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT * FROM triggers),
p AS (SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(tgenabled) OVER w AS old_code
      FROM t WINDOW w AS (PARTITION BY instance_id, tgrelid, tgname ORDER BY snapshot_ts))
SELECT instance_id, snapshot_ts, tgrelid, tgname, prev_ts, old_code, tgenabled AS new_code
FROM p WHERE prev_ts IS NOT NULL AND tgenabled IS DISTINCT FROM old_code
"""

STATEMENT_CATALOG_UPSERT_SQL = """
WITH s AS (SELECT * FROM statements WHERE queryid IS NOT NULL),
f AS (SELECT instance_id, queryid, min(snapshot_ts) AS first_seen FROM s GROUP BY ALL)
SELECT f.instance_id, f.queryid,
       (SELECT min(s.query) FROM s WHERE s.instance_id = f.instance_id AND s.queryid = f.queryid
         AND s.snapshot_ts = f.first_seen) AS query,
       f.first_seen
FROM f
"""

TELEMETRY_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.instance_id, r.n AS "rows", d.n AS distinct_rows, d.s AS snapshots
FROM (SELECT instance_id, count(*) AS n FROM {t} GROUP BY ALL) r
JOIN (SELECT instance_id, count(*) AS n, count(DISTINCT snapshot_ts) AS s FROM (SELECT DISTINCT * FROM {t})
      GROUP BY ALL) d USING (instance_id)""" for t in TELEMETRY_TABLES)


def _ingest_part(t: str) -> str:
    orphan = ("false" if t == "snapshots" else
              "NOT EXISTS (SELECT 1 FROM snapshots k WHERE k.instance_id = u.instance_id "
              "AND k.snapshot_ts = u.snapshot_ts)")
    return f"""SELECT '{t}' AS table_name, r.day, r.n AS rows_read, r.n - coalesce(u.n, 0) AS duplicates,
       coalesce(u.o, 0) AS orphans, coalesce(u.n, 0) - coalesce(u.o, 0) AS rows_written
FROM (SELECT {utc_day_sql('snapshot_ts')} AS day, count(*) AS n FROM {t} GROUP BY ALL) r
LEFT JOIN (SELECT day, count(*) AS n, count(*) FILTER (WHERE orphan) AS o FROM
            (SELECT {utc_day_sql('snapshot_ts')} AS day, {orphan} AS orphan FROM (SELECT DISTINCT * FROM {t}) u)
           GROUP BY ALL) u USING (day)"""


SNAPSHOT_INGEST_SQL = "\nUNION ALL\n".join(_ingest_part(t) for t in TELEMETRY_TABLES)

APPROX_TOP_CACHED_RELATIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM buffers), r AS (SELECT DISTINCT * FROM relations),
p AS (SELECT b.instance_id, r.relname, count(*) AS pages
      FROM b JOIN r ON b.instance_id = r.instance_id AND b.snapshot_ts = r.snapshot_ts AND r.filenode = b.relfilenode
      GROUP BY ALL)
SELECT instance_id, relname, pages FROM p ORDER BY pages DESC, instance_id, relname LIMIT 20
"""


INTERVAL_CACHE_HIT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM table_io),
p AS (SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(heap_blks_read) OVER w AS phr, lag(heap_blks_hit) OVER w AS phh,
             lag(idx_blks_read) OVER w AS pir, lag(idx_blks_hit) OVER w AS pih
      FROM s WINDOW w AS (PARTITION BY instance_id, schemaname, relname ORDER BY snapshot_ts)),
r AS (SELECT *, coalesce(heap_blks_read < phr, false) OR coalesce(heap_blks_hit < phh, false)
                OR coalesce(idx_blks_read < pir, false) OR coalesce(idx_blks_hit < pih, false) AS reset
      FROM p WHERE prev_ts IS NOT NULL),
d AS (SELECT *, CASE WHEN heap_blks_read IS NULL OR phr IS NULL THEN NULL WHEN reset THEN heap_blks_read
                     ELSE heap_blks_read - phr END AS hr,
                CASE WHEN heap_blks_hit IS NULL OR phh IS NULL THEN NULL WHEN reset THEN heap_blks_hit
                     ELSE heap_blks_hit - phh END AS hh,
                CASE WHEN idx_blks_read IS NULL OR pir IS NULL THEN NULL WHEN reset THEN idx_blks_read
                     ELSE idx_blks_read - pir END AS ir,
                CASE WHEN idx_blks_hit IS NULL OR pih IS NULL THEN NULL WHEN reset THEN idx_blks_hit
                     ELSE idx_blks_hit - pih END AS ih
      FROM r)
SELECT instance_id, snapshot_ts, schemaname, relname, prev_ts, hr AS heap_read_delta, hh AS heap_hit_delta,
       CASE WHEN hh + hr > 0 THEN {pct_sql('hh', 'hh + hr', 2)} END AS heap_hit_pct,
       ir AS idx_read_delta, ih AS idx_hit_delta,
       CASE WHEN ih + ir > 0 THEN {pct_sql('ih', 'ih + ir', 2)} END AS idx_hit_pct, reset
FROM d
"""

INDEX_SCAN_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT * FROM index_stats),
p AS (SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(idx_scan) OVER w AS ps, lag(idx_tup_read) OVER w AS pr,
             lag(idx_tup_fetch) OVER w AS pf
      FROM s WINDOW w AS (PARTITION BY instance_id, schemaname, relname, indexrelname ORDER BY snapshot_ts)),
r AS (SELECT *, coalesce(idx_scan < ps, false) AS reset FROM p WHERE prev_ts IS NOT NULL)
SELECT instance_id, snapshot_ts, schemaname, relname, indexrelname, prev_ts,
       CASE WHEN idx_scan IS NULL OR ps IS NULL THEN NULL WHEN reset THEN idx_scan ELSE idx_scan - ps END AS scan_delta,
       CASE WHEN idx_tup_read IS NULL OR pr IS NULL THEN NULL WHEN reset THEN idx_tup_read ELSE idx_tup_read - pr END
         AS tup_read_delta,
       CASE WHEN idx_tup_fetch IS NULL OR pf IS NULL THEN NULL WHEN reset THEN idx_tup_fetch ELSE idx_tup_fetch - pf END
         AS tup_fetch_delta,
       index_size_bytes, reset
FROM r
"""

STATEMENT_DAILY_TREND_SQL = f"""
WITH d AS (
  SELECT instance_id, queryid, {utc_day_sql('snapshot_ts')} AS day, sum(calls_delta)::BIGINT AS calls,
         sum(total_exec_time_delta) AS total_ms
  FROM ({STATEMENT_COUNTER_DELTAS_SQL}) GROUP BY ALL HAVING sum(calls_delta) > 0),
p AS (
  SELECT *, total_ms / calls AS mean_ms, lag(day) OVER w AS prev_day, lag(total_ms / calls) OVER w AS prev_mean_ms
  FROM d WINDOW w AS (PARTITION BY instance_id, queryid ORDER BY day)),
t AS (SELECT instance_id, queryid, min(query) AS query FROM statements GROUP BY ALL)
SELECT instance_id, day, queryid, query, calls, total_ms, mean_ms, prev_day, prev_mean_ms,
       mean_ms / nullif(prev_mean_ms, 0) AS ratio
FROM p LEFT JOIN t USING (instance_id, queryid)
"""

STORAGE_GROWTH_SQL = f"""
WITH s AS (
  SELECT *, {utc_day_sql('snapshot_ts')} AS day FROM (SELECT DISTINCT * FROM table_stats)
  QUALIFY row_number() OVER (PARTITION BY instance_id, schemaname, relname, {utc_day_sql('snapshot_ts')}
                             ORDER BY snapshot_ts DESC) = 1)
SELECT instance_id, schemaname, relname, day, total_size_bytes, indexes_size_bytes, n_live_tup,
       lag(day) OVER w AS prev_day, total_size_bytes - lag(total_size_bytes) OVER w AS growth_bytes
FROM s WINDOW w AS (PARTITION BY instance_id, schemaname, relname ORDER BY day)
"""
