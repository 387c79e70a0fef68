"""Per-snapshot health reports over telemetry captures.

Every function takes DataFrames without exact repeated rows (see
:func:`fleetlens.sources.telemetry.read_telemetry`) and returns a lazy
DataFrame keyed by ``(instance_id, snapshot_ts, ...)``.  Nothing is sorted:
orders that a reader needs are stated as ``position`` columns or applied by
the sink, so composed reports do not pay for sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import (
    age_text,
    floor_seconds_between,
    grade_pct,
    highest_placeholder,
    pct,
    seconds_between,
    size_pretty,
    starts_with_select,
    trigger_status,
)

K = ["instance_id", "snapshot_ts"]
TABLE_KEY = K + ["schemaname", "relname"]
INDEX_KEY = TABLE_KEY + ["indexrelname"]
PAGE_BYTES = 8192


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """``catalog`` for joins that shuffle it instead of copying it to every task.

    Spark judges a table by the size of its files.  Every poll captures the same
    catalog again, so a few megabytes on disk can be many millions of rows.
    """
    return catalog.hint("merge")


def table_health(table_stats: DataFrame) -> DataFrame:
    """Live and dead tuples, dead-tuple ratio and index-scan ratio per table.

    ``dead_ratio_pct`` is 0 when no live rows remain (however many are dead);
    ``idx_ratio_pct`` is 0 when there were no scans or the table has no index
    (NULL ``idx_scan``).
    """
    return table_stats.select(*TABLE_KEY, *_health_columns())


def _health_columns() -> list[Column | str]:
    live_dead = F.col("n_live_tup") + F.col("n_dead_tup")
    scans = F.col("seq_scan") + F.col("idx_scan")
    return [
        "n_live_tup", "n_dead_tup",
        F.when(F.col("n_live_tup") > 0, pct("n_dead_tup", live_dead, 2)).otherwise(0.0).alias("dead_ratio_pct"),
        "seq_scan", "idx_scan",
        F.when(scans > 0, pct("idx_scan", scans, 2)).otherwise(0.0).alias("idx_ratio_pct"),
        "n_tup_ins", "n_tup_upd", "n_tup_del",
        "last_vacuum", "last_autovacuum", "last_analyze", "last_autoanalyze",
        "total_size_bytes",
    ]


def cache_hit(table_io: DataFrame) -> DataFrame:
    """Heap and index buffer-cache hit percentages for tables that were read at all."""
    heap = F.col("heap_blks_hit") + F.col("heap_blks_read")
    idx = F.col("idx_blks_hit") + F.col("idx_blks_read")
    return table_io.where(heap > 0).select(
        *TABLE_KEY, "heap_blks_read", "heap_blks_hit",
        pct("heap_blks_hit", heap, 2).alias("cache_hit_pct"),
        "idx_blks_read", "idx_blks_hit",
        F.when(idx > 0, pct("idx_blks_hit", idx, 2)).alias("idx_cache_hit_pct"),
    )


def table_sizes(table_stats: DataFrame) -> DataFrame:
    """Table, index and total bytes as numbers and text, with the index overhead.

    The overhead guards on the table's own bytes but divides by the total,
    which also holds TOAST and maps; an unknown total leaves it unknown.
    """
    return table_stats.select(*TABLE_KEY, *_size_columns())


def _size_columns() -> list[Column | str]:
    overhead = pct("indexes_size_bytes", F.nullif(F.col("total_size_bytes"), F.lit(0)), 1)
    return [
        size_pretty("table_size_bytes").alias("table_size"), "table_size_bytes",
        size_pretty("indexes_size_bytes").alias("indexes_size"), "indexes_size_bytes",
        size_pretty("total_size_bytes").alias("total_size"), "total_size_bytes",
        F.when(F.col("table_size_bytes") > 0, overhead).otherwise(0.0).alias("index_overhead_pct"),
    ]


def table_state(table_stats: DataFrame) -> DataFrame:
    """The columns of :func:`table_health` and :func:`table_sizes` side by side, from one pass over the captures."""
    return table_stats.select(*TABLE_KEY, *_health_columns(), *[c for c in _size_columns() if not isinstance(c, str) or c != "total_size_bytes"])


def size_composition(table_stats: DataFrame) -> DataFrame:
    """Share of the table's heap and of its indexes in its total bytes (unrounded)."""
    total = F.col("total_size_bytes")
    has_total = total.isNotNull() & (total != 0)
    return table_stats.select(
        *TABLE_KEY, "total_size_bytes",
        F.when(has_total, F.lit(100.0) * F.col("table_size_bytes") / total).otherwise(0.0).alias("table_share_pct"),
        F.when(has_total, F.lit(100.0) * F.col("indexes_size_bytes") / total).otherwise(0.0).alias("index_share_pct"),
    )


def index_usage(index_stats: DataFrame) -> DataFrame:
    """Scans, tuples read and fetched, and size of every user index."""
    return index_stats.select(
        *INDEX_KEY, "idx_scan", "idx_tup_read", "idx_tup_fetch",
        size_pretty("index_size_bytes").alias("index_size"), "index_size_bytes",
        F.coalesce(F.col("idx_scan") == 0, F.lit(False)).alias("is_unused"),
    )


def active_queries(activity: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Non-idle sessions of successfully keyed snapshots, without the collector's own session.

    ``state`` NULL (background processes) and exactly ``'idle'`` are dropped;
    ``'idle in transaction'`` stays.  ``duration_seconds`` is measured from
    the query start to the snapshot time.
    """
    sessions = activity.where(F.col("state").isNotNull() & (F.col("state") != "idle"))
    collectors = snapshots.select(*K, "collector_pid")
    joined = sessions.join(collectors, K, "inner").where(F.col("pid") != F.col("collector_pid"))
    return joined.select(
        *K, "pid", "usename", "application_name", "state", "wait_event_type", "wait_event",
        "query", "query_start",
        seconds_between("query_start", "snapshot_ts").alias("duration_seconds"),
        "client_addr",
    )


def statement_triage(statements: DataFrame) -> DataFrame:
    """Label every distinct (queryid, text) pair: plain SELECT or not, and its parameter count.

    The labels are computed after grouping, once per distinct pair; the texts
    are never executed.
    """
    pairs = statements.groupBy("queryid", "query").agg(F.countDistinct("instance_id").alias("n_instances"))
    return pairs.select(
        "queryid", "query",
        starts_with_select("query").alias("is_select"),
        highest_placeholder("query").alias("param_count"),
        "n_instances",
    )


def top_statements(statements: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` statements with the largest total execution time in each snapshot.

    Ties break on queryid, userid and dbid ascending (NULL last), then top-level
    statements first, so positions are deterministic.  Exact repeated rows share
    their ``dense_rank`` and are dropped after it.  The rank is planned as a
    WindowGroupLimit, so only the leading rows of each task are shuffled, once.

    Each task sorts all its rows for that, so they carry a digest of their text
    instead of the text, which later comes from the different texts.
    """
    order = Window.partitionBy(*K).orderBy(
        F.col("total_exec_time").desc_nulls_first(),
        F.col("queryid").asc_nulls_last(), F.col("userid").asc_nulls_last(),
        F.col("dbid").asc_nulls_last(), F.col("toplevel").desc_nulls_last(),
    )
    digest = F.unhex(F.md5("query")).alias("text_key")
    texts = statements.where(F.col("query").isNotNull()).select("query").distinct().select(digest, "query")
    rows = statements.select(*[c for c in statements.columns if c != "query"], digest)
    ranked = rows.withColumn("position", F.dense_rank().over(order)).where(F.col("position") <= n).distinct()
    # The largest non-NULL total of a snapshot is always among its top rows.
    largest = F.max("total_exec_time").over(Window.partitionBy(*K))
    return ranked.withColumn("largest", largest).join(texts, "text_key", "left").select(
        *K, F.col("position").cast("int").alias("position"), "queryid", "query", "calls", "rows",
        F.round("mean_exec_time", 3).alias("mean_exec_time"),
        F.round("total_exec_time", 3).alias("total_exec_time"),
        F.when(F.col("largest") != 0, F.round(F.lit(100.0) * F.col("total_exec_time") / F.col("largest"), 1)).alias("share_pct"),
    )


def rank_and_share(df: DataFrame, metric: str, partition: list[str] | None = None,
                   tie_breakers: list | None = None) -> DataFrame:
    """Add each row's 1-based ``position`` by ``metric`` (largest first) and ``share_pct`` of the largest.

    ``share_pct`` is ``100 * metric / max(metric)`` within the partition (one
    snapshot by default), rounded to one decimal; NULL when the largest is 0
    or NULL.  Ties break on ``tie_breakers``.
    """
    part = K if partition is None else partition
    order = Window.partitionBy(*part).orderBy(F.col(metric).desc_nulls_first(), *(tie_breakers or []))
    largest = F.max(metric).over(Window.partitionBy(*part))
    return df.withColumn("position", F.row_number().over(order).cast("int")).withColumn(
        "share_pct", F.when(largest != 0, F.round(F.lit(100.0) * F.col(metric) / largest, 1)))


def table_health_report(health: DataFrame, cache: DataFrame) -> DataFrame:
    """:func:`table_health` with both cache hit percentages looked up by schema and table.

    A hit percentage of exactly 0 is reported as NULL, like a table that was
    never read; tables known only to the I/O view give no row.
    """
    hits = cache.select(*TABLE_KEY,
                        F.nullif(F.col("cache_hit_pct"), F.lit(0.0)).alias("cache_hit_pct"),
                        F.nullif(F.col("idx_cache_hit_pct"), F.lit(0.0)).alias("idx_cache_hit_pct"))
    return health.join(hits, TABLE_KEY, "left")


def health_grades(report: DataFrame) -> DataFrame:
    """ok/warn/danger grades per table and the age of its last vacuum, as a dashboard shows them."""
    vacuumed = F.coalesce("last_autovacuum", "last_vacuum")
    return report.select(
        *TABLE_KEY,
        grade_pct("idx_ratio_pct").alias("idx_ratio_grade"),
        grade_pct("dead_ratio_pct", reverse=True).alias("dead_ratio_grade"),
        grade_pct("cache_hit_pct").alias("cache_grade"),
        age_text(floor_seconds_between(vacuumed, "snapshot_ts")).alias("vacuum_age"),
    )


def health_summary(report: DataFrame) -> DataFrame:
    """Per snapshot: table count, mean cache hit and its grade, bloated and scan-heavy table counts.

    The mean is unweighted over tables with a non-NULL hit and is rounded half
    up to one decimal exactly (hit percentages are whole hundredths).
    """
    hundredths = F.round(F.col("cache_hit_pct") * 100).cast("bigint")
    agg = report.groupBy(*K).agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum(hundredths).alias("_hit_sum"),
        F.count("cache_hit_pct").alias("_hit_n"),
        F.count_if(F.col("dead_ratio_pct") > 10).alias("high_bloat_tables"),
        F.count_if((F.col("seq_scan") > 100) & (F.col("idx_ratio_pct") < 50)).alias("seq_scan_heavy_tables"),
    )
    n = F.col("_hit_n").cast("decimal(38,0)")
    mean = F.when(F.col("_hit_n") > 0, F.call_function(
        "div", F.col("_hit_sum").cast("decimal(38,0)") * 2 + n * 10, n * 20).cast("double") / F.lit(10.0))
    return agg.select(
        *K, "tables", mean.alias("avg_cache_hit_pct"),
        grade_pct(mean).alias("cache_grade"),
        "high_bloat_tables", "seq_scan_heavy_tables",
    )


def duplicate_indexes(index_defs: DataFrame) -> DataFrame:
    """Groups of two or more indexes on one table with the same keys, expressions and predicate.

    Key columns compare as an ordered list (a prefix or a reordering is not a
    duplicate) and NULL expressions or predicates group together.  Index names
    are sorted by code point and ``sizes``/``size_bytes`` follow that order.
    The grouping collects one table's equal definitions only, a few names each.

    Exact repeated rows land in the same group with the same (name, size)
    pair, so ``collect_set`` drops them: raw captures need no separate
    de-duplication shuffle.
    """
    grouped = index_defs.groupBy(*TABLE_KEY, "indkey", "indexprs", "indpred").agg(
        F.sort_array(F.collect_set(F.struct("indexrelname", "index_size_bytes"))).alias("_members"))
    dups = grouped.where(F.size("_members") >= 2)
    return dups.select(
        *TABLE_KEY,
        F.when(F.col("schemaname") == "public", F.col("relname"))
         .otherwise(F.concat_ws(".", "schemaname", "relname")).alias("table_label"),
        F.transform("_members", lambda m: m["indexrelname"]).alias("indexes"),
        F.transform("_members", lambda m: size_pretty(m["index_size_bytes"])).alias("sizes"),
        F.transform("_members", lambda m: m["index_size_bytes"]).alias("size_bytes"),
        F.col("indexprs").alias("expressions"),
    )


def index_report(usage: DataFrame, duplicates: DataFrame) -> DataFrame:
    """:func:`index_usage` flagged with ``is_duplicate`` from :func:`duplicate_indexes`.

    Membership is matched on snapshot, schema, table and index name, so an
    index of the same name in another schema is not a match.
    """
    members = duplicates.select(*TABLE_KEY, F.explode("indexes").alias("indexrelname"), F.lit(True).alias("_dup"))
    return usage.join(members, INDEX_KEY, "left").select(
        *[c for c in usage.columns], F.coalesce(F.col("_dup"), F.lit(False)).alias("is_duplicate"))


def buffer_cache_usage(buffers: DataFrame, relations: DataFrame, snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` relations holding the most shared-buffer pages in each snapshot.

    Pages are counted per relation file before the join (one row per file and
    snapshot instead of one per page), then matched to the relations of the
    same snapshot by file node.  System schemas are left out and equal names in
    two schemas merge.  ``pct_of_cache`` is the share of ``shared_buffers``.
    """
    per_file = buffers.where(F.col("relfilenode").isNotNull()) \
        .groupBy(*K, "relfilenode").agg(F.count(F.lit(1)).alias("pages"))
    rels = relations.where(~F.col("nspname").isin("pg_catalog", "information_schema")) \
        .where(F.col("filenode").isNotNull()) \
        .select(*K, F.col("filenode").alias("relfilenode"), "relname")
    per_name = per_file.join(catalog_rows(rels), K + ["relfilenode"], "inner") \
        .groupBy(*K, "relname").agg(F.sum("pages").alias("buffers"))
    order = Window.partitionBy(*K).orderBy(F.col("buffers").desc(), F.col("relname").asc())
    top = per_name.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    sizes = snapshots.select(*K, "shared_buffers")
    largest = F.max("buffers").over(Window.partitionBy(*K))
    out = top.join(sizes, K, "left")
    return out.select(
        *K, F.col("position").cast("int").alias("position"), "relname", "buffers",
        (F.col("buffers") * PAGE_BYTES).alias("cached_bytes"),
        F.when(F.col("shared_buffers") > 0, pct("buffers", "shared_buffers", 2)).alias("pct_of_cache"),
        pct("buffers", largest, 1).alias("share_pct"),
    )


def trigger_inventory(triggers: DataFrame, relations: DataFrame) -> DataFrame:
    """User-defined triggers with schema, table, decoded status and grade."""
    user = triggers.where(~F.col("tgisinternal"))
    rels = relations.select(*K, F.col("oid").alias("tgrelid"), F.col("nspname").alias("schema_name"),
                            F.col("relname").alias("table_name"))
    status = trigger_status("tgenabled")
    return user.join(catalog_rows(rels), K + ["tgrelid"], "inner").select(
        *K, "schema_name", "table_name", F.col("tgname").alias("trigger_name"),
        status.alias("status"),
        F.when(status == "ENABLED", "ok").when(status == "DISABLED", "danger").otherwise("warn").alias("grade"),
        "definition",
    )


def extension_inventory(extensions: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Installed extensions with version and schema per snapshot."""
    ns = namespaces.select(*K, F.col("oid").alias("extnamespace"), F.col("nspname").alias("schema"))
    return extensions.join(catalog_rows(ns), K + ["extnamespace"], "inner").select(
        *K, F.col("extname").alias("name"), F.col("extversion").alias("version"), "schema")
