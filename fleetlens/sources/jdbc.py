"""Live capture: read statistics and catalog views from a running server over JDBC.

Each capture query returns one view's columns under the names of
:data:`fleetlens.schemas.TELEMETRY_SCHEMAS`; :func:`read_jdbc` stamps the rows
with the snapshot key so they can be appended to the stored history.  A
PostgreSQL JDBC driver must be on the Spark classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import schema_of

# One SELECT per telemetry table, over the server's statistics and catalog views.
CAPTURE_QUERIES = {
    "statements": "SELECT userid::bigint, dbid::bigint, toplevel, queryid, query, calls, total_exec_time, "
                  "mean_exec_time, rows FROM pg_stat_statements",
    "table_stats": "SELECT schemaname, relname, n_live_tup, n_dead_tup, seq_scan, idx_scan, n_tup_ins, n_tup_upd, "
                   "n_tup_del, pg_relation_size(relid) AS table_size_bytes, pg_indexes_size(relid) AS indexes_size_bytes, "
                   "pg_total_relation_size(relid) AS total_size_bytes, last_vacuum, last_autovacuum, last_analyze, "
                   "last_autoanalyze FROM pg_stat_user_tables",
    "table_io": "SELECT schemaname, relname, heap_blks_read, heap_blks_hit, idx_blks_read, idx_blks_hit "
                "FROM pg_statio_user_tables",
    "index_stats": "SELECT schemaname, relname, indexrelname, idx_scan, idx_tup_read, idx_tup_fetch, "
                   "pg_relation_size(indexrelid) AS index_size_bytes FROM pg_stat_user_indexes",
    "index_defs": "SELECT n.nspname AS schemaname, t.relname, i.relname AS indexrelname, x.indkey::smallint[] AS indkey, "
                  "pg_get_expr(x.indexprs, x.indrelid) AS indexprs, pg_get_expr(x.indpred, x.indrelid) AS indpred, "
                  "pg_relation_size(x.indexrelid) AS index_size_bytes FROM pg_index x "
                  "JOIN pg_class i ON i.oid = x.indexrelid JOIN pg_class t ON t.oid = x.indrelid "
                  "JOIN pg_namespace n ON n.oid = t.relnamespace",
    "activity": "SELECT pid, usename, application_name, state, wait_event_type, wait_event, query, query_start, "
                "client_addr::text AS client_addr, pg_blocking_pids(pid) AS blocking_pids FROM pg_stat_activity",
    "locks": "SELECT l.pid, l.locktype, l.mode, l.relation::regclass::text AS relation, "
             "l.transactionid::text::bigint AS transactionid, l.granted FROM pg_locks l",
    "buffers": "SELECT bufferid, relfilenode::bigint FROM pg_buffercache",
    "relations": "SELECT c.oid::bigint, c.relname, c.relnamespace::bigint, n.nspname, "
                 "pg_relation_filenode(c.oid)::bigint AS filenode FROM pg_class c "
                 "JOIN pg_namespace n ON n.oid = c.relnamespace",
    "triggers": "SELECT tgname, tgrelid::bigint, tgenabled::text AS tgenabled, tgisinternal, "
                "pg_get_triggerdef(oid) AS definition FROM pg_trigger",
    "extensions": "SELECT extname, extversion, extnamespace::bigint FROM pg_extension",
    "namespaces": "SELECT oid::bigint, nspname FROM pg_namespace",
}


def read_jdbc(spark: SparkSession, url: str, query: str, instance_id: str, snapshot_ts: dt.datetime,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` on the live server and stamp each row with ``(instance_id, snapshot_ts)``."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(F.lit(instance_id).alias("instance_id"), F.lit(snapshot_ts).cast("timestamp").alias("snapshot_ts"),
                     *df.columns)


def capture_table(spark: SparkSession, url: str, table: str, instance_id: str, snapshot_ts: dt.datetime,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Capture one telemetry table from the live server, cast to its declared schema."""
    df = read_jdbc(spark, url, CAPTURE_QUERIES[table], instance_id, snapshot_ts, properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])
