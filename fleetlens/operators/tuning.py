"""What to change on a server: indexes to add or drop, sessions that block others, statements and writes that are slow.

These reports bring the single ones together: plans with the load that runs
them, indexes with their whole history of scans, lock chains with the
sessions at their heads.  They return one row for each thing to decide on,
not one for each snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.history import smallest_texts

K = ["instance_id", "snapshot_ts"]
STATEMENT = ["instance_id", "queryid"]
TABLE = ["instance_id", "schemaname", "relname"]
INDEX = TABLE + ["indexrelname"]


def _statement_load(deltas: DataFrame) -> DataFrame:
    """Calls and execution time of each statement over the whole history, for all users and databases together."""
    return deltas.groupBy(*STATEMENT).agg(F.sum("calls_delta").alias("calls"), F.sum("total_exec_time_delta").alias("total_ms"))


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def _latest(rows: DataFrame) -> DataFrame:
    """The latest snapshot of each statement in ``rows``."""
    return rows.groupBy(*STATEMENT).agg(F.max("snapshot_ts").alias("snapshot_ts"))


def index_benefit(details: DataFrame, comparison: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per index: the statements whose latest plan uses it, their calls, and the planner cost it saves them.

    A statement counts if it was captured with and without indexes at the same
    time (``comparison``).  It counts fully for each index that it uses.
    ``saved_cost`` weighs the difference between both plans with the calls, and
    is negative where the plans with indexes are dearer.
    """
    captured = comparison.join(_latest(comparison), STATEMENT + ["snapshot_ts"], "left_semi")
    used = details.where((F.col("variant") == "with_index") & F.col("index_name").isNotNull()) \
        .select(*K, "queryid", "index_name").distinct()
    return used.join(captured, K + ["queryid"]).join(_statement_load(deltas), STATEMENT, "left") \
        .withColumn("calls", _or_zero("calls")) \
        .groupBy("instance_id", "index_name").agg(
            F.count(F.lit(1)).alias("statements"), F.sum("calls").alias("calls"),
            F.sum(F.col("calls") * (F.col("without_cost") - F.col("with_cost"))).alias("saved_cost"))


def missing_indexes(details: DataFrame, deltas: DataFrame, health: DataFrame) -> DataFrame:
    """Tables that a statement's latest plan reads in full only to filter them.

    One row per statement and table, with all filters on it, the largest cost
    of such a scan, the statement's load, and the table's state at the time of
    the plan (:func:`fleetlens.operators.reports.table_health`).  Plans captured
    without schema names can't be matched to a table's state.
    """
    plans = details.where(F.col("variant") == "with_index")
    scans = plans.where((F.col("node_type") == "Seq Scan") & (F.col("filter_text") != "")) \
        .join(_latest(plans), STATEMENT + ["snapshot_ts"], "left_semi") \
        .groupBy(*STATEMENT, F.col("schema_name").alias("schemaname"), F.col("relation_name").alias("relname"), "snapshot_ts") \
        .agg(F.sort_array(F.collect_set("filter_text")).alias("filters"), F.max("total_cost").alias("scan_cost"))
    state = health.select(*TABLE, "snapshot_ts", "n_live_tup", "dead_ratio_pct")
    return scans.join(_statement_load(deltas), STATEMENT, "left").join(state, TABLE + ["snapshot_ts"], "left").select(
        *STATEMENT, "schemaname", "relname", "snapshot_ts", "filters", "scan_cost", _or_zero("calls"),
        _or_zero("total_ms"), "n_live_tup", "dead_ratio_pct")


def index_cleanup(index_stats: DataFrame, current: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Indexes to drop: those never scanned, and duplicates but for the best one of each group.

    ``current`` holds the index statistics and ``duplicates`` the groups of
    equal indexes at each instance's latest poll; ``index_stats`` is the whole
    history, so that an index counts as used although its counter was reset
    since.  Indexes that back a constraint are never listed.  Of a group stays
    one that backs a constraint, else the one with most scans, else the first
    by name.
    """
    scans = index_stats.groupBy(*INDEX).agg(F.max("idx_scan").alias("scans"))
    indexes = current.select(*INDEX, "index_size_bytes").join(scans, INDEX) \
        .withColumn("constraint", F.col("indexrelname").endswith("_pkey") | F.col("indexrelname").endswith("_key"))
    members = duplicates.select(*TABLE, F.col("indexes").alias("group"), F.explode("indexes").alias("indexrelname"))
    best_first = Window.partitionBy(*TABLE, "group").orderBy(F.desc("constraint"), F.desc("scans"), "indexrelname")
    best = members.join(indexes, INDEX).select(*INDEX, F.first("indexrelname").over(best_first).alias("best"))
    unused = F.col("scans") == 0
    return indexes.join(best, INDEX, "left") \
        .where(~F.col("constraint") & (unused | (F.col("best") != F.col("indexrelname")))) \
        .select(*INDEX, F.when(unused, "unused").otherwise("duplicate").alias("reason"),
                F.when(~unused, F.col("best")).alias("kept_index"), "index_size_bytes")


def lock_culprits(roots: DataFrame, pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Query executions at the heads of blocking chains: how long, how many sessions and how badly they blocked.

    ``roots`` and ``pairs`` come from :mod:`fleetlens.operators.locks`.  An
    execution is a session's query from its start on, followed across polls;
    sessions that it blocks through others count as well.  Statement texts are
    looked up last, for one poll of each execution.
    """
    waits = pairs.groupBy(*K, "blocked_pid").agg(F.max("wait_seconds").alias("wait"))
    starts = activity.select(*K, F.col("pid").alias("root_pid"), "query_start")
    blocked_now = F.count(F.lit(1)).over(Window.partitionBy(*K, "root_pid"))
    found = roots.join(waits, K + ["blocked_pid"]).withColumn("blocked_now", blocked_now).join(starts, K + ["root_pid"]) \
        .groupBy("instance_id", F.col("root_pid").alias("pid"), "query_start").agg(
            F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
            F.countDistinct("snapshot_ts").alias("polls"), F.countDistinct("blocked_pid").alias("blocked_sessions"),
            F.max("blocked_now").alias("peak_blocked"), F.max("wait").alias("max_wait_seconds"))
    last = activity.select("instance_id", F.col("snapshot_ts").alias("last_seen"), "pid", "usename", "state", "query")
    return found.join(last, ["instance_id", "last_seen", "pid"]).select(*found.columns, "usename", "state", "query")


def statement_fleet_comparison(deltas: DataFrame, statements: DataFrame) -> DataFrame:
    """Mean time of each statement on a server beside the median of all other servers that run it.

    The median leaves out the row's own server.  It is read from one order of
    all servers: without a server, those after it move up by one place, so only
    the values around the middle are needed, and no list of servers is built.
    """
    means = _statement_load(deltas).where("calls > 0").withColumn("mean_ms", F.col("total_ms") / F.col("calls"))
    servers = Window.partitionBy("queryid")
    placed = means.withColumn("place", F.row_number().over(servers.orderBy("mean_ms"))) \
        .withColumn("others", F.count(F.lit(1)).over(servers) - 1).where("others > 0")
    lower, upper = F.expr("(others + 1) div 2"), F.expr("others div 2 + 1")

    def value_at(place: Column) -> Column:
        return F.max(F.when(F.col("place") == place, F.col("mean_ms"))).over(servers)

    def without_own(place: Column) -> Column:
        return F.when(F.col("place") > place, value_at(place)).otherwise(value_at(place + 1))

    compared = placed.withColumn("fleet_ms", (without_own(lower) + without_own(upper)) / 2)
    return compared.join(smallest_texts(statements, "queryid"), "queryid", "left").select(
        *STATEMENT, "query", "calls", "mean_ms", F.col("others").alias("other_instances"), "fleet_ms",
        F.when(F.col("fleet_ms") != 0, F.col("mean_ms") / F.col("fleet_ms")).alias("ratio"))


def write_overhead(tables: DataFrame, activity_deltas: DataFrame, indexes: DataFrame, triggers: DataFrame) -> DataFrame:
    """Per table: its writes over the whole history, and the indexes and triggers that each write has to serve.

    ``tables``, ``indexes`` (:func:`fleetlens.operators.reports.index_report`)
    and ``triggers`` (:func:`fleetlens.operators.reports.trigger_inventory`) are
    those of each instance's latest poll.  Only triggers that fire on ordinary
    writes are named.
    """
    written = sum(F.coalesce(f"{kind}_delta", F.lit(0)) for kind in ("ins", "upd", "del"))
    writes = activity_deltas.groupBy(*TABLE).agg(F.sum(written).alias("writes"))
    per_table = indexes.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("indexes"), F.count_if("is_unused").alias("unused_indexes"),
        F.count_if("is_duplicate").alias("duplicate_indexes"))
    firing = triggers.where(F.col("status").isin("ENABLED", "ALWAYS")) \
        .groupBy("instance_id", F.col("schema_name").alias("schemaname"), F.col("table_name").alias("relname")) \
        .agg(F.sort_array(F.collect_set("trigger_name")).alias("triggers"))
    return tables.select(*TABLE, "indexes_size_bytes").join(writes, TABLE, "left").join(per_table, TABLE, "left") \
        .join(firing, TABLE, "left").select(
            *TABLE, _or_zero("writes"), _or_zero("indexes"), _or_zero("unused_indexes"), _or_zero("duplicate_indexes"),
            "indexes_size_bytes", F.coalesce("triggers", F.array().cast("array<string>")).alias("triggers"))
