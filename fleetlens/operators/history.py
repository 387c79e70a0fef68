"""Operators over snapshot history: counter deltas, lifetimes, status changes and catalogs.

A *series* is one object (a statement, a table, a trigger) of one instance
followed across that instance's snapshots.  Deltas compare each snapshot
with the series' previous one through ``lag`` over a window partitioned by
the series, so each window partition holds one object's history of one
instance, never a whole instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import pct, seconds_between, utc_date

STATEMENT_SERIES = ["instance_id", "userid", "dbid", "toplevel", "queryid"]
TABLE_SERIES = ["instance_id", "schemaname", "relname"]
TRIGGER_SERIES = ["instance_id", "tgrelid", "tgname"]


def _with_prev(df: DataFrame, series: list[str], cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*series).orderBy("snapshot_ts")
    out = df.withColumn("prev_ts", F.lag("snapshot_ts").over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out.where(F.col("prev_ts").isNotNull())


def _delta(c: str, reset: Column) -> Column:
    cur, prev = F.col(c), F.col(f"prev_{c}")
    return F.when(cur.isNull() | prev.isNull(), F.lit(None)).when(reset, cur).otherwise(cur - prev)


def statement_counter_deltas(statements: DataFrame) -> DataFrame:
    """Growth of calls, execution time and rows since each statement's previous snapshot.

    A drop in ``calls`` marks a statistics reset; the delta is then the current value.
    """
    s = statements.where(F.col("queryid").isNotNull()) \
        .select(*STATEMENT_SERIES, "snapshot_ts", "calls", "total_exec_time", "rows")
    p = _with_prev(s, STATEMENT_SERIES, ["calls", "total_exec_time", "rows"])
    reset = F.col("calls") < F.col("prev_calls")
    return p.select(
        "instance_id", "snapshot_ts", "userid", "dbid", "toplevel", "queryid", "prev_ts",
        _delta("calls", reset).cast("bigint").alias("calls_delta"),
        _delta("total_exec_time", reset).cast("double").alias("total_exec_time_delta"),
        _delta("rows", reset).cast("bigint").alias("rows_delta"),
        reset.alias("reset"),
    )


def table_activity_deltas(table_stats: DataFrame) -> DataFrame:
    """Growth of scans and row writes since each table's previous snapshot, with resets detected."""
    cols = ["seq_scan", "idx_scan", "n_tup_ins", "n_tup_upd", "n_tup_del", "n_dead_tup"]
    p = _with_prev(table_stats.select(*TABLE_SERIES, "snapshot_ts", *cols), TABLE_SERIES, cols)
    reset = F.coalesce((F.col("seq_scan") < F.col("prev_seq_scan")) | (F.col("n_tup_ins") < F.col("prev_n_tup_ins")),
                       F.lit(False))
    return p.select(
        "instance_id", "snapshot_ts", "schemaname", "relname", "prev_ts",
        _delta("seq_scan", reset).cast("bigint").alias("seq_scan_delta"),
        _delta("idx_scan", reset).cast("bigint").alias("idx_scan_delta"),
        _delta("n_tup_ins", reset).cast("bigint").alias("ins_delta"),
        _delta("n_tup_upd", reset).cast("bigint").alias("upd_delta"),
        _delta("n_tup_del", reset).cast("bigint").alias("del_delta"),
        (F.col("n_dead_tup") - F.col("prev_n_dead_tup")).cast("bigint").alias("dead_change"),
        reset.alias("reset"),
    )


def smallest_texts(statements: DataFrame, *key: str) -> DataFrame:
    """The smallest text by code point of each ``key``; keys without a text give no row.

    Every poll captures the texts again, so each task first keeps its different
    ones.  A minimum of strings needs its rows sorted, which is then done for
    these only.  The repartitioning between both keeps the optimizer from
    merging them into one.
    """
    texts = statements.where(F.col("query").isNotNull()).select(*key, "query").distinct()
    return texts.repartition(*key).groupBy(*key).agg(F.min("query").alias("query"))


def fleet_top_statements(deltas: DataFrame, statements: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` statements that gained the most execution time across the fleet and the span.

    Deltas are summed per queryid with partial aggregation; the global top-n
    is a TakeOrderedAndProject (per-partition top-n, then a merge of n rows
    per partition).  Query texts are looked up only for the n winners.
    """
    per_query = deltas.groupBy("queryid").agg(
        F.sum("total_exec_time_delta").alias("total_exec_time"),
        F.sum("calls_delta").alias("calls"),
        F.countDistinct("instance_id").alias("instances"))
    top = per_query.orderBy(F.col("total_exec_time").desc_nulls_last(), F.col("queryid").asc()).limit(n)
    texts = smallest_texts(statements.join(F.broadcast(top.select("queryid")), "queryid", "left_semi"), "queryid")
    ranked = top.join(texts, "queryid", "left").withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("total_exec_time").desc_nulls_last(),
                                                       F.col("queryid").asc())))
    return ranked.select(F.col("position").cast("int").alias("position"), "queryid", "query", "total_exec_time",
                         F.col("calls").cast("bigint").alias("calls"), "instances")


def persistently_unused_indexes(index_stats: DataFrame, min_snapshots: int = 2) -> DataFrame:
    """Indexes with zero scans in every snapshot they appear in, seen in at least ``min_snapshots``."""
    g = index_stats.groupBy("instance_id", "schemaname", "relname", "indexrelname").agg(
        F.bool_and(F.col("idx_scan") == 0).alias("_never"),
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_ts").alias("snapshots"), F.max("index_size_bytes").alias("max_size_bytes"))
    return g.where(F.col("_never") & (F.col("snapshots") >= min_snapshots)).drop("_never")


def session_lifetimes(activity: DataFrame) -> DataFrame:
    """Each query execution ``(instance, pid, query_start)`` followed across polls."""
    running = activity.where(F.col("query_start").isNotNull() & F.col("state").isNotNull()
                             & (F.col("state") != "idle"))
    g = running.groupBy("instance_id", "pid", "query_start").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_ts").alias("polls"),
        F.max_by(F.struct("query", "usename", "state"), "snapshot_ts").alias("_last"))
    return g.select("instance_id", "pid", "query_start", "first_seen", "last_seen", "polls",
                    seconds_between("query_start", "last_seen").alias("max_duration_seconds"),
                    F.col("_last.query").alias("query"), F.col("_last.usename").alias("usename"),
                    F.col("_last.state").alias("state"))


def trigger_status_changes(triggers: DataFrame) -> DataFrame:
    """Every change of a trigger's enabled code between consecutive snapshots in which it appears."""
    p = _with_prev(triggers.select(*TRIGGER_SERIES, "snapshot_ts", "tgenabled"), TRIGGER_SERIES, ["tgenabled"])
    changed = p.where(~F.col("tgenabled").eqNullSafe(F.col("prev_tgenabled")))
    return changed.select("instance_id", "snapshot_ts", "tgrelid", "tgname", "prev_ts",
                          F.col("prev_tgenabled").alias("old_code"), F.col("tgenabled").alias("new_code"))


CATALOG_COLUMNS = ["instance_id", "queryid", "query", "first_seen"]


def statement_catalog_upsert(statements: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Insert statements not yet in the catalog, with first-seen time and text; keep existing rows.

    The text of a new key is its smallest non-NULL text at its earliest
    snapshot, found with one ``min`` over ``(time, text is NULL, text)``.  Each
    text takes part once, with the time it was first seen.
    """
    texts = statements.where(F.col("queryid").isNotNull()).groupBy("instance_id", "queryid", "query") \
        .agg(F.min("snapshot_ts").alias("snapshot_ts"))
    first = texts.groupBy("instance_id", "queryid").agg(
        F.min(F.struct(F.col("snapshot_ts"), F.col("query").isNull().alias("no_text"), F.col("query")))
        .alias("_m"))
    new = first.select("instance_id", "queryid",
                       F.when(~F.col("_m.no_text"), F.col("_m.query")).alias("query"),
                       F.col("_m.snapshot_ts").alias("first_seen"))
    if catalog is None:
        return new
    existing = catalog.select(*CATALOG_COLUMNS)
    return existing.unionByName(new.join(existing, ["instance_id", "queryid"], "left_anti"))


def telemetry_row_counts(raw: DataFrame, row_key: list[str], table_name: str) -> DataFrame:
    """Rows, distinct rows and distinct snapshots per instance for one telemetry table.

    Rows that are equal in ``row_key`` are copies.  The counts are added up from
    copies to snapshots to instances, so the table is scanned once.
    """
    per_row = raw.groupBy(*row_key).agg(F.count(F.lit(1)).alias("rows"))
    per_snapshot = per_row.groupBy("instance_id", "snapshot_ts").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_snapshot.groupBy("instance_id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count("snapshot_ts").alias("snapshots")) \
        .select(F.lit(table_name).alias("table_name"), "instance_id", "rows", "distinct_rows", "snapshots")


def interval_cache_hit(table_io: DataFrame) -> DataFrame:
    """Heap and index cache hit percentages over each interval between a table's snapshots.

    The cumulative ratio of the statistics view changes slowly once a table
    has a long history; the ratio of the counters' growth shows a recent
    drop at once.  When a counter went down (a statistics reset) the interval
    uses the current values.  A percentage is NULL when the interval had no
    block access of that kind.
    """
    cols = ["heap_blks_read", "heap_blks_hit", "idx_blks_read", "idx_blks_hit"]
    p = _with_prev(table_io.select(*TABLE_SERIES, "snapshot_ts", *cols), TABLE_SERIES, cols)
    dropped = F.lit(False)
    for c in cols:
        dropped = dropped | F.coalesce(F.col(c) < F.col(f"prev_{c}"), F.lit(False))
    deltas = {c: _delta(c, dropped) for c in cols}
    heap = deltas["heap_blks_hit"] + deltas["heap_blks_read"]
    idx = deltas["idx_blks_hit"] + deltas["idx_blks_read"]
    return p.select(
        "instance_id", "snapshot_ts", "schemaname", "relname", "prev_ts",
        deltas["heap_blks_read"].cast("bigint").alias("heap_read_delta"),
        deltas["heap_blks_hit"].cast("bigint").alias("heap_hit_delta"),
        F.when(heap > 0, pct(deltas["heap_blks_hit"], heap, 2)).alias("heap_hit_pct"),
        deltas["idx_blks_read"].cast("bigint").alias("idx_read_delta"),
        deltas["idx_blks_hit"].cast("bigint").alias("idx_hit_delta"),
        F.when(idx > 0, pct(deltas["idx_blks_hit"], idx, 2)).alias("idx_hit_pct"),
        dropped.alias("reset"),
    )


INDEX_SERIES = ["instance_id", "schemaname", "relname", "indexrelname"]


def index_scan_deltas(index_stats: DataFrame) -> DataFrame:
    """Scans and tuples read by each index since its previous snapshot, with statistics resets detected."""
    cols = ["idx_scan", "idx_tup_read", "idx_tup_fetch"]
    p = _with_prev(index_stats.select(*INDEX_SERIES, "snapshot_ts", *cols, "index_size_bytes"), INDEX_SERIES, cols)
    reset = F.coalesce(F.col("idx_scan") < F.col("prev_idx_scan"), F.lit(False))
    return p.select(
        "instance_id", "snapshot_ts", "schemaname", "relname", "indexrelname", "prev_ts",
        _delta("idx_scan", reset).cast("bigint").alias("scan_delta"),
        _delta("idx_tup_read", reset).cast("bigint").alias("tup_read_delta"),
        _delta("idx_tup_fetch", reset).cast("bigint").alias("tup_fetch_delta"),
        "index_size_bytes", reset.alias("reset"),
    )


def statement_daily_trend(deltas: DataFrame, texts: DataFrame) -> DataFrame:
    """Calls and mean execution time per statement and UTC day, against the statement's previous active day.

    ``deltas`` are the rows of :func:`statement_counter_deltas`; users, databases
    and nesting levels are added up.  Days without calls give no row.  The text
    is the smallest one that the instance reported for the statement.
    """
    key = ["instance_id", "queryid"]
    days = deltas.groupBy(*key, utc_date("snapshot_ts").alias("day")).agg(
        F.sum("calls_delta").alias("calls"), F.sum("total_exec_time_delta").alias("total_ms")) \
        .where(F.col("calls") > 0).withColumn("mean_ms", F.col("total_ms") / F.col("calls"))
    w = Window.partitionBy(*key).orderBy("day")
    days = days.withColumn("prev_day", F.lag("day").over(w)).withColumn("prev_mean_ms", F.lag("mean_ms").over(w))
    return days.join(smallest_texts(texts, *key), key, "left").select(
        "instance_id", "day", "queryid", "query", "calls", "total_ms", "mean_ms", "prev_day", "prev_mean_ms",
        F.when(F.col("prev_mean_ms") != 0, F.col("mean_ms") / F.col("prev_mean_ms")).alias("ratio"))


def storage_growth(table_stats: DataFrame) -> DataFrame:
    """Closing size of every table and UTC day, and its growth since the table's previous captured day.

    Exact repeated rows do not change the result.
    """
    sizes = ["total_size_bytes", "indexes_size_bytes", "n_live_tup"]
    days = table_stats.groupBy(*TABLE_SERIES, utc_date("snapshot_ts").alias("day")) \
        .agg(F.max_by(F.struct(*sizes), "snapshot_ts").alias("close")).select(*TABLE_SERIES, "day", "close.*")
    w = Window.partitionBy(*TABLE_SERIES).orderBy("day")
    return days.select(*TABLE_SERIES, "day", *sizes, F.lag("day").over(w).alias("prev_day"),
                       (F.col("total_size_bytes") - F.lag("total_size_bytes").over(w)).alias("growth_bytes"))
