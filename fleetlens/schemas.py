"""Declared schemas of the telemetry tables.

Each table is a capture of one PostgreSQL statistics or catalog view, stamped
with the snapshot key ``(instance_id, snapshot_ts)``.  Counters are cumulative
since the server's last statistics reset.  Files are always read with these
schemas; nothing is inferred.

``DEDUP_KEYS`` names, per table, the columns whose equality implies an exact
repeat (the collector re-uploads whole snapshots).  De-duplicating on those
columns is equivalent to removing exact repeats.  An empty tuple means the
whole row is the key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_K = [T.StructField("instance_id", T.StringType()), T.StructField("snapshot_ts", T.TimestampType())]


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(_K + [T.StructField(n, t) for n, t in fields])


S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

TELEMETRY_SCHEMAS: dict[str, T.StructType] = {
    "snapshots": _table(("collector_pid", I), ("shared_buffers", L), ("error", S)),
    "statements": _table(("userid", L), ("dbid", L), ("toplevel", B), ("queryid", L), ("query", S),
                         ("calls", L), ("total_exec_time", D), ("mean_exec_time", D), ("rows", L)),
    "table_stats": _table(("schemaname", S), ("relname", S), ("n_live_tup", L), ("n_dead_tup", L),
                          ("seq_scan", L), ("idx_scan", L), ("n_tup_ins", L), ("n_tup_upd", L), ("n_tup_del", L),
                          ("table_size_bytes", L), ("indexes_size_bytes", L), ("total_size_bytes", L),
                          ("last_vacuum", TS), ("last_autovacuum", TS), ("last_analyze", TS),
                          ("last_autoanalyze", TS)),
    "table_io": _table(("schemaname", S), ("relname", S), ("heap_blks_read", L), ("heap_blks_hit", L),
                       ("idx_blks_read", L), ("idx_blks_hit", L)),
    "index_stats": _table(("schemaname", S), ("relname", S), ("indexrelname", S), ("idx_scan", L),
                          ("idx_tup_read", L), ("idx_tup_fetch", L), ("index_size_bytes", L)),
    "index_defs": _table(("schemaname", S), ("relname", S), ("indexrelname", S),
                         ("indkey", T.ArrayType(T.ShortType())), ("indexprs", S), ("indpred", S),
                         ("index_size_bytes", L)),
    "activity": _table(("pid", I), ("usename", S), ("application_name", S), ("state", S),
                       ("wait_event_type", S), ("wait_event", S), ("query", S), ("query_start", TS),
                       ("client_addr", S), ("blocking_pids", T.ArrayType(I))),
    "locks": _table(("pid", I), ("locktype", S), ("mode", S), ("relation", S), ("transactionid", L),
                    ("granted", B)),
    "buffers": _table(("bufferid", I), ("relfilenode", L)),
    "relations": _table(("oid", L), ("relname", S), ("relnamespace", L), ("nspname", S), ("filenode", L)),
    "triggers": _table(("tgname", S), ("tgrelid", L), ("tgenabled", S), ("tgisinternal", B), ("definition", S)),
    "plans": _table(("queryid", L), ("variant", S), ("plan_json", S)),
}

# Optional catalog captures (pg_extension, pg_namespace); not part of every upload.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "extensions": _table(("extname", S), ("extversion", S), ("extnamespace", L)),
    "namespaces": _table(("oid", L), ("nspname", S)),
}

TELEMETRY_TABLES = tuple(TELEMETRY_SCHEMAS)

_KEY = ("instance_id", "snapshot_ts")
DEDUP_KEYS: dict[str, tuple[str, ...]] = {
    "snapshots": _KEY,
    "statements": _KEY + ("userid", "dbid", "toplevel", "queryid"),
    "table_stats": _KEY + ("schemaname", "relname"),
    "table_io": _KEY + ("schemaname", "relname"),
    "index_stats": _KEY + ("schemaname", "relname", "indexrelname"),
    "index_defs": _KEY + ("schemaname", "relname", "indexrelname"),
    "activity": _KEY + ("pid",),
    "locks": (),
    "buffers": _KEY + ("bufferid",),
    "relations": _KEY + ("oid",),
    "triggers": _KEY + ("tgname", "tgrelid"),
    "plans": _KEY + ("queryid", "variant"),
    "extensions": (),
    "namespaces": (),
}


def schema_of(table: str) -> T.StructType:
    if table in TELEMETRY_SCHEMAS:
        return TELEMETRY_SCHEMAS[table]
    return EXTRA_SCHEMAS[table]
