"""Plain SQL statements of the lock operators in :mod:`fleetlens.operators.locks`."""

from __future__ import annotations

from fleetlens.operators.sqlparts import round_seconds_sql, utc_day_sql

BLOCKING_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM locks), a AS (SELECT DISTINCT * FROM activity),
e AS (
  SELECT l.instance_id, l.snapshot_ts, l.locktype, l.relation, ba.pid AS blocked_pid, ba.usename AS blocked_user,
         ba.query AS blocked_query, ba.query_start AS blocked_query_start,
         unnest(list_distinct(ba.blocking_pids)) AS blocking_pid
  FROM l JOIN a ba ON l.instance_id = ba.instance_id AND l.snapshot_ts = ba.snapshot_ts AND l.pid = ba.pid
  WHERE NOT l.granted)
SELECT e.instance_id, e.snapshot_ts, blocked_pid, blocked_user, blocked_query, blocked_query_start,
       ka.pid AS blocking_pid, ka.usename AS blocking_user, ka.query AS blocking_query,
       ka.query_start AS blocking_query_start, locktype, relation,
       {round_seconds_sql('blocked_query_start', 'e.snapshot_ts')} AS wait_seconds
FROM e JOIN a ka ON e.instance_id = ka.instance_id AND e.snapshot_ts = ka.snapshot_ts AND e.blocking_pid = ka.pid
"""

BLOCKING_PAIRS_BY_XID_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM locks), a AS (SELECT DISTINCT * FROM activity)
SELECT bl.instance_id, bl.snapshot_ts, ba.pid AS blocked_pid, ba.usename AS blocked_user, ba.query AS blocked_query,
       ba.query_start AS blocked_query_start, ka.pid AS blocking_pid, ka.usename AS blocking_user,
       ka.query AS blocking_query, ka.query_start AS blocking_query_start, bl.locktype, bl.relation,
       {round_seconds_sql('ba.query_start', 'bl.snapshot_ts')} AS wait_seconds
FROM l bl
JOIN a ba ON bl.instance_id = ba.instance_id AND bl.snapshot_ts = ba.snapshot_ts AND bl.pid = ba.pid
JOIN l kl ON kl.instance_id = bl.instance_id AND kl.snapshot_ts = bl.snapshot_ts
         AND kl.transactionid = bl.transactionid AND kl.pid <> bl.pid
JOIN a ka ON kl.instance_id = ka.instance_id AND kl.snapshot_ts = ka.snapshot_ts AND kl.pid = ka.pid
WHERE NOT bl.granted
"""

LOCK_WAIT_SUMMARY_SQL = f"""
WITH p AS ({BLOCKING_PAIRS_SQL})
SELECT instance_id, {utc_day_sql('snapshot_ts')} AS day,
       count(DISTINCT snapshot_ts) AS snapshots_with_blocking,
       count(DISTINCT (snapshot_ts, blocked_pid)) AS blocked_sessions,
       count(*) AS pairs, max(wait_seconds) AS max_wait_seconds
FROM p GROUP BY ALL
"""

_EDGES = f"""
e AS (SELECT DISTINCT instance_id, snapshot_ts, blocked_pid AS src, blocking_pid AS dst FROM ({BLOCKING_PAIRS_SQL})),
n AS (SELECT instance_id, snapshot_ts, count(*) AS nodes FROM
        (SELECT instance_id, snapshot_ts, src AS p FROM e UNION SELECT instance_id, snapshot_ts, dst FROM e)
      GROUP BY ALL)"""

BLOCKING_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE {_EDGES},
roots AS (
  SELECT DISTINCT instance_id, snapshot_ts, dst AS node FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e o WHERE o.instance_id = e.instance_id AND o.snapshot_ts = e.snapshot_ts
                    AND o.src = e.dst)),
walk(instance_id, snapshot_ts, node, root, hops) AS (
  SELECT instance_id, snapshot_ts, node, node, 0 FROM roots
  UNION
  SELECT w.instance_id, w.snapshot_ts, e.src, w.root, w.hops + 1
  FROM walk w JOIN e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.dst = w.node
  JOIN n ON n.instance_id = w.instance_id AND n.snapshot_ts = w.snapshot_ts
  WHERE w.hops < n.nodes)
SELECT instance_id, snapshot_ts, node AS blocked_pid, root AS root_pid, CAST(min(hops) AS INTEGER) AS hops
FROM walk WHERE hops > 0 GROUP BY instance_id, snapshot_ts, node, root
"""

WAIT_FOR_CYCLES_SQL = f"""
WITH RECURSIVE {_EDGES},
reach(instance_id, snapshot_ts, src, dst) AS (
  SELECT instance_id, snapshot_ts, src, dst FROM e
  UNION
  SELECT r.instance_id, r.snapshot_ts, r.src, e.dst
  FROM reach r JOIN e ON e.instance_id = r.instance_id AND e.snapshot_ts = r.snapshot_ts AND e.src = r.dst),
mutual AS (
  SELECT r.* FROM reach r JOIN reach b ON r.instance_id = b.instance_id AND r.snapshot_ts = b.snapshot_ts
         AND r.src = b.dst AND r.dst = b.src),
g AS (
  SELECT instance_id, snapshot_ts, src AS pid, min(dst) AS group_pid FROM mutual GROUP BY ALL)
SELECT instance_id, snapshot_ts, pid, group_pid,
       CAST(count(*) OVER (PARTITION BY instance_id, snapshot_ts, group_pid) AS INTEGER) AS size
FROM g
"""
