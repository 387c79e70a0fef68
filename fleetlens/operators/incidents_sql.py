"""Plain SQL statement of :mod:`fleetlens.operators.incidents`."""

from __future__ import annotations

from fleetlens.operators.anomalies_sql import GATED_ANOMALIES_SQL

ANOMALY_INCIDENTS_SQL = f"""
WITH polls AS (
  SELECT instance_id, snapshot_ts, row_number() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS poll
  FROM (SELECT DISTINCT instance_id, snapshot_ts FROM snapshots WHERE error IS NULL)),
e AS (
  SELECT instance_id, snapshot_ts, type,
         CASE type WHEN 'blocked_query' THEN details->>'$.blocked_pid' WHEN 'long_running_query' THEN details->>'$.pid'
              ELSE coalesce((details->>'$.schema') || '.', '') || (details->>'$.table') END AS subject,
         max(CASE severity WHEN 'critical' THEN 3 WHEN 'error' THEN 2 ELSE 1 END) AS level
  FROM ({GATED_ANOMALIES_SQL}) GROUP BY ALL),
r AS (
  SELECT e.*, poll, poll - row_number() OVER (PARTITION BY instance_id, type, subject ORDER BY poll) AS run
  FROM e JOIN polls USING (instance_id, snapshot_ts)),
g AS (
  SELECT instance_id, type, subject, run, min(snapshot_ts) AS started_at, max(snapshot_ts) AS last_seen_at,
         count(*) AS polls, max(level) AS level
  FROM r GROUP BY ALL)
SELECT instance_id, type, subject, started_at, last_seen_at, polls,
       CASE level WHEN 3 THEN 'critical' WHEN 2 THEN 'error' ELSE 'warning' END AS severity,
       last_seen_at = (SELECT max(snapshot_ts) FROM polls p WHERE p.instance_id = g.instance_id) AS is_open
FROM g
"""
