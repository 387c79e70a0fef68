"""Ready-made jobs over a folder of telemetry captures.

Each job takes a session and the folder holding ``<table>.parquet`` captures,
reads the tables it needs with their declared schemas (exact repeats
removed) and returns the operator's lazy result.  The operators themselves
live in :mod:`fleetlens.operators`, :mod:`fleetlens.plans` and
:mod:`fleetlens.streaming`; these functions only wire inputs to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.expressions import compact_number
from fleetlens.operators import (anomalies, dashboard, history, incidents, locks, numbering, registry, reports, sketches,
                                 suppression, tuning)
from fleetlens.plans import analysis
from fleetlens.schemas import DEDUP_KEYS, TELEMETRY_TABLES, schema_of
from fleetlens.session import checkpoint_root, scratch_path
from fleetlens.sources import ingest, sinks
from fleetlens.sources.telemetry import Telemetry, table_path


def _t(spark: SparkSession, root: str) -> Telemetry:
    return Telemetry(spark, root)


# --- storage and index reports ---------------------------------------------------------------

def table_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_health(_t(spark, root)["table_stats"])


def cache_hit(spark: SparkSession, root: str) -> DataFrame:
    return reports.cache_hit(_t(spark, root)["table_io"])


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_sizes(_t(spark, root)["table_stats"])


def size_composition(spark: SparkSession, root: str) -> DataFrame:
    return reports.size_composition(_t(spark, root)["table_stats"])


def index_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.index_usage(_t(spark, root)["index_stats"])


def duplicate_indexes(spark: SparkSession, root: str) -> DataFrame:
    # repeats are dropped inside the grouping (collect_set): read the upload as is
    return reports.duplicate_indexes(_t(spark, root).raw("index_defs"))


def table_health_report_frame(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.table_health_report(reports.table_health(t["table_stats"]), reports.cache_hit(t["table_io"]))


def _written_report(spark: SparkSession, df: DataFrame, out: str | None, purpose: str) -> DataFrame:
    """Write ``df`` as a JSON-lines report (a fresh folder by default) and return it read back."""
    path = out or scratch_path(spark, purpose)
    sinks.write_report(df, path)
    return sinks.read_report(spark, path, df.schema)


def table_health_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table health report, written as JSON lines to ``out``; returns the written rows."""
    return _written_report(spark, table_health_report_frame(spark, root), out, "table_health_report")


def index_report_frame(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.index_report(reports.index_usage(t["index_stats"]), reports.duplicate_indexes(t.raw("index_defs")))


def index_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index report, written as JSON lines to ``out``; returns the written rows."""
    return _written_report(spark, index_report_frame(spark, root), out, "index_report")


def health_grades(spark: SparkSession, root: str) -> DataFrame:
    return reports.health_grades(table_health_report_frame(spark, root))


def health_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.health_summary(table_health_report_frame(spark, root))


# --- runtime and catalog reports -------------------------------------------------------------

def active_queries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.active_queries(t["activity"], t["snapshots"])


def statement_triage(spark: SparkSession, root: str) -> DataFrame:
    # a distinct count per (queryid, text) ignores exact repeats: read the upload as is
    return reports.statement_triage(_t(spark, root).raw("statements"))


def top_statements(spark: SparkSession, root: str) -> DataFrame:
    # repeats are dropped after the ranking: read the upload as is
    return reports.top_statements(_t(spark, root).raw("statements"))


def buffer_cache_usage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.buffer_cache_usage(t["buffers"], t["relations"], t["snapshots"])


def trigger_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.trigger_inventory(t["triggers"], t["relations"])


def extension_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Installed extensions per snapshot; needs ``extensions`` and ``namespaces`` captures below ``root``."""
    t = _t(spark, root)
    return reports.extension_inventory(t["extensions"], t["namespaces"])


def dashboard_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every report of each instance at its latest successful poll, one JSON document each below ``out``.

    Only the rows of those polls are read into the reports.
    """
    checkpoint_root(spark)
    polls = dashboard.latest_polls(_t(spark, root).raw("snapshots")).checkpoint()
    t = Telemetry(spark, root, polls=polls)
    duplicates = reports.duplicate_indexes(t.raw("index_defs"))
    by_size = [-F.col("total_size_bytes")]
    documents = dashboard.report_documents(polls, {
        "queries": (reports.top_statements(t.raw("statements")).withColumn("calls_text", compact_number("calls")),
                    [F.col("position")]),
        "indexes": (reports.index_report(reports.index_usage(t["index_stats"]), duplicates), [F.col("idx_scan")]),
        "duplicates": (duplicates, [F.col("schemaname"), F.col("relname"), F.col("indexes")]),
        "tables": (reports.table_health_report(reports.table_health(t["table_stats"]), reports.cache_hit(t["table_io"])),
                   by_size),
        "locks": (locks.blocking_pairs(t["locks"], t["activity"]), [-F.col("wait_seconds")]),
        "active": (reports.active_queries(t["activity"], t["snapshots"]), [F.col("query_start")]),
        "sizes": (reports.table_sizes(t["table_stats"]), by_size),
        "triggers": (reports.trigger_inventory(t["triggers"], t["relations"]),
                     [F.col("schema_name"), F.col("table_name"), F.col("trigger_name")]),
        "extensions": (reports.extension_inventory(t["extensions"], t["namespaces"]), [F.col("name")]),
        "cache": (reports.buffer_cache_usage(t["buffers"], t["relations"], t["snapshots"]), [F.col("position")]),
    }).checkpoint()
    sinks.write_documents(documents, out or scratch_path(spark, "dashboard"), ["instance_id", "report"])
    return documents


# --- university registry ---------------------------------------------------------------------

def university_bulk_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the sound rows of ``registry_uploads`` to the tables below ``target`` (a fresh folder by default).

    Rows that break a rule go to ``<target>/_quarantine`` with the reason.
    Returns the old and the new key of every uploaded row.
    """
    target = target or scratch_path(spark, "registry")
    checkpoint_root(spark)
    tables = registry.uploaded_tables(spark.read.parquet(table_path(root, "registry_uploads")))
    largest = {name: spark.read.parquet(f"{target}/{name}").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
               for name in tables if sinks.table_exists(spark, f"{target}/{name}")}
    rejected = registry.rejected_rows(tables)
    keys = registry.new_keys(tables, rejected, largest).checkpoint()
    for name, rows in registry.rekeyed_tables(tables, keys).items():
        sinks.append_rows(rows, f"{target}/{name}")
    sinks.append_rows(rejected, f"{target}/_quarantine")
    return keys


# --- lock blocking ---------------------------------------------------------------------------

def _pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return locks.blocking_pairs(t["locks"], t["activity"])


def blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root)


def blocking_pairs_by_xid(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return locks.blocking_pairs_by_xid(t["locks"], t["activity"])


def lock_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_wait_summary(_pairs(spark, root))


def blocking_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return locks.blocking_chain_roots(_pairs(spark, root))


def wait_for_cycles(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return locks.wait_for_cycles(_pairs(spark, root))


# --- anomaly rules and the anomaly log ------------------------------------------------------

def rule_blocked_query(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(_pairs(spark, root), anomalies.blocked_query())


def rule_long_running_query(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(active_queries(spark, root), anomalies.long_running_query())


def rule_dead_tuples(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(table_health(spark, root), anomalies.dead_tuples())


def rule_low_table_cache_hit(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(cache_hit(spark, root), anomalies.low_table_cache_hit())


def rule_low_index_cache_hit(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(cache_hit(spark, root), anomalies.low_index_cache_hit())


def rule_duplicate_indexes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(duplicate_indexes(spark, root), anomalies.duplicate_indexes())


def rule_unused_large_index(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(index_usage(spark, root), anomalies.unused_large_index())


def rule_high_index_overhead(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.events_of(table_sizes(spark, root), anomalies.high_index_overhead())


def detect_anomalies(spark: SparkSession, root: str,
                     thresholds: anomalies.Thresholds = anomalies.Thresholds()) -> DataFrame:
    return anomalies.detect_anomalies(_t(spark, root).raw, thresholds)


def gated_anomalies(spark: SparkSession, root: str, minimum: str = "warning") -> DataFrame:
    return anomalies.gate_severity(detect_anomalies(spark, root), minimum)


def anomaly_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.with_fingerprint(gated_anomalies(spark, root))


def monitoring_errors(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.monitoring_errors(_t(spark, root)["snapshots"])


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return incidents.anomaly_incidents(gated_anomalies(spark, root), _t(spark, root).raw("snapshots"))


def suppress_repeats(spark: SparkSession, root: str, repeat_seconds: float = 300) -> DataFrame:
    checkpoint_root(spark)
    return suppression.suppress_repeats(gated_anomalies(spark, root), repeat_seconds)


def anomaly_log_frame(spark: SparkSession, root: str, minimum: str = "warning",
                      repeat_seconds: float = 300) -> DataFrame:
    """The anomaly log over stored history, as a DataFrame of lines."""
    checkpoint_root(spark)
    events = anomalies.gate_severity(detect_anomalies(spark, root), minimum)
    return anomalies.anomaly_log(suppression.suppress_repeats(events, repeat_seconds),
                                 anomalies.monitoring_errors(_t(spark, root)["snapshots"]))


def anomaly_log_backfill(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Rebuild the anomaly log and append it as JSON lines to ``log_path``; returns the written lines."""
    path = log_path or scratch_path(spark, "anomaly_log")
    sinks.write_anomaly_log(anomaly_log_frame(spark, root), path)
    return sinks.read_anomaly_log(spark, path)


def anomaly_event_ids(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    start = 1 if last_id is None else last_id + 1
    log = anomaly_log_frame(spark, root)
    return numbering.number_in_order(log, ["timestamp", "instance_id", "type", "message"], start)


def anomaly_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.daily_counts(anomaly_log_frame(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.latest_snapshot(_t(spark, root).raw("snapshots"))


def instance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.instance_scorecard(latest_snapshot(spark, root), anomaly_log_frame(spark, root))


# --- history ---------------------------------------------------------------------------------

def _statement_counters(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).columns("statements", "calls", "total_exec_time", "rows")


def statement_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    return history.statement_counter_deltas(_statement_counters(spark, root))


def table_activity_deltas(spark: SparkSession, root: str) -> DataFrame:
    return history.table_activity_deltas(_t(spark, root)["table_stats"])


def fleet_top_statements(spark: SparkSession, root: str) -> DataFrame:
    deltas = history.statement_counter_deltas(_statement_counters(spark, root))
    return history.fleet_top_statements(deltas, _t(spark, root).raw("statements"))


def persistently_unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    # min, max, bool_and and distinct counts ignore exact repeats: no de-duplication shuffle needed
    return history.persistently_unused_indexes(_t(spark, root).raw("index_stats"))


def session_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return history.session_lifetimes(_t(spark, root).raw("activity"))


def trigger_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.trigger_status_changes(_t(spark, root).columns("triggers", "tgenabled"))


def statement_catalog_upsert(spark: SparkSession, root: str, catalog: DataFrame | None = None) -> DataFrame:
    # minima ignore exact repeats: read the upload as is
    return history.statement_catalog_upsert(_t(spark, root).raw("statements"), catalog)


def telemetry_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    parts = [history.telemetry_row_counts(t.raw(name), list(DEDUP_KEYS[name]) or schema_of(name).fieldNames(), name)
             for name in TELEMETRY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean all twelve tables of ``root`` into ``target`` (a fresh folder by default); returns per-day counts."""
    return ingest.ingest_snapshots(spark, root, target or scratch_path(spark, "ingest"))


# --- approximate summaries -------------------------------------------------------------------

def approx_distinct_statements(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_statements(_t(spark, root).raw("statements"))


def exec_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.exec_time_quantiles(_t(spark, root).columns("statements", "mean_exec_time"))


def approx_top_cached_relations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sketches.top_cached_relations(t["buffers"], t["relations"])


# --- captured plans --------------------------------------------------------------------------

def _plan_details(spark: SparkSession, root: str, quarantine: str | None) -> DataFrame:
    checkpoint_root(spark)
    good, bad = analysis.split_readable(_t(spark, root)["plans"])
    if quarantine:
        bad.write.mode("append").parquet(quarantine)
    return analysis.node_details(good)


def plan_nodes(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Flattened plan nodes; unreadable captures go to ``quarantine`` (a fresh folder by default)."""
    return analysis.plan_nodes(_plan_details(spark, root, quarantine or scratch_path(spark, "plan_quarantine")))


def graded_plan_nodes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.graded_plan_nodes(_plan_details(spark, root, None))


def misestimated_nodes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.misestimated_nodes(_plan_details(spark, root, None))


def compare_plans(spark: SparkSession, root: str) -> DataFrame:
    return analysis.compare_plans(_plan_details(spark, root, None))


def plan_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per-capture plan summary; unreadable captures go to ``quarantine`` (a fresh folder by default)."""
    details = _plan_details(spark, root, quarantine or scratch_path(spark, "plan_quarantine"))
    return analysis.plan_report(_t(spark, root).columns("plans"), details)


def plan_changes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.plan_changes(_plan_details(spark, root, None))


# --- what to change on a server --------------------------------------------------------------

def index_benefit(spark: SparkSession, root: str) -> DataFrame:
    """What each index is worth: the load that depends on it and the planner cost that it saves."""
    details = _plan_details(spark, root, None)
    return tuning.index_benefit(details, analysis.compare_plans(details), statement_counter_deltas(spark, root))


def missing_index_report(spark: SparkSession, root: str) -> DataFrame:
    """Statements whose latest plan reads a whole table to filter it."""
    return tuning.missing_indexes(_plan_details(spark, root, None), statement_counter_deltas(spark, root),
                                  table_health(spark, root))


def _latest_telemetry(spark: SparkSession, root: str) -> Telemetry:
    """The captures of each instance's latest successful poll."""
    checkpoint_root(spark)
    return Telemetry(spark, root, polls=dashboard.latest_polls(_t(spark, root).raw("snapshots")).checkpoint())


def index_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Indexes to drop to win back disk space: unused ones, and duplicates but for one of each group."""
    latest = _latest_telemetry(spark, root)
    # a maximum ignores exact repeats: read the history as is
    return tuning.index_cleanup(_t(spark, root).raw("index_stats"), latest["index_stats"],
                                reports.duplicate_indexes(latest.raw("index_defs")))


def lock_culprits(spark: SparkSession, root: str) -> DataFrame:
    """Query executions at the heads of blocking chains, and how much they blocked."""
    return tuning.lock_culprits(blocking_chain_roots(spark, root), _pairs(spark, root), _t(spark, root)["activity"])


def statement_fleet_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's mean time on a server beside that on the other servers."""
    return tuning.statement_fleet_comparison(statement_counter_deltas(spark, root), _t(spark, root).raw("statements"))


def write_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Each table's write load beside the indexes and triggers that every write has to serve."""
    latest = _latest_telemetry(spark, root)
    indexes = reports.index_report(reports.index_usage(latest["index_stats"]), reports.duplicate_indexes(latest.raw("index_defs")))
    return tuning.write_overhead(latest["table_stats"], table_activity_deltas(spark, root), indexes,
                                 reports.trigger_inventory(latest["triggers"], latest["relations"]))


# --- streaming monitor -----------------------------------------------------------------------

def anomaly_monitor_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                           log_dir: str | None = None) -> DataFrame:
    """Run the streaming monitor over the snapshot files below ``root`` until they are all processed.

    Returns the anomaly log as written.  Pass the same folders again to resume
    a stopped monitor; new snapshot files are picked up where it stopped.
    """
    from fleetlens.streaming.monitor import Monitor

    monitor = Monitor(spark, root, work_dir or scratch_path(spark, "monitor"), log_dir or scratch_path(spark, "anomaly_log"))
    # a stream reads folders only: the table's own if it is one, else its file by name
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "snapshots"))
    is_folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    monitor.catch_up(table_path(root, "snapshots") if is_folder else root, glob=None if is_folder else "snapshots.parquet")
    return monitor.current_log()


def interval_cache_hit(spark: SparkSession, root: str) -> DataFrame:
    return history.interval_cache_hit(_t(spark, root)["table_io"])


def statement_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return history.statement_daily_trend(statement_counter_deltas(spark, root), _t(spark, root).raw("statements"))


def storage_growth(spark: SparkSession, root: str) -> DataFrame:
    # the latest row of a day is the same with repeats: read the upload as is
    return history.storage_growth(_t(spark, root).raw("table_stats"))


def index_scan_deltas(spark: SparkSession, root: str) -> DataFrame:
    return history.index_scan_deltas(_t(spark, root)["index_stats"])
