"""Boundary cases of the scalar expressions and rule thresholds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import expressions as E
from fleetlens.operators import anomalies, reports
from fleetlens.plans import analysis

TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_pct_is_exact_half_up(spark):
    got = _one(spark, E.pct("a", "b", 2), [(201, 20000), (23, 160), (1, 3), (2, 3), (1, 8)], "a bigint, b bigint")
    assert got == [1.01, 14.38, 33.33, 66.67, 12.5]
    assert _one(spark, E.pct("a", "b", 1), [(1, 8), (3, 16)], "a bigint, b bigint") == [12.5, 18.8]


@pytest.mark.parametrize("nbytes,text", [(0, "0 bytes"), (10239, "10239 bytes"), (10240, "10 kB"),
                                         (10485247, "10239 kB"), (10485248, "10 MB"), (None, None)])
def test_size_text(spark, nbytes, text):
    assert _one(spark, E.size_pretty("b"), [(nbytes,)], "b bigint") == [text]


def test_grades(spark):
    rows = [(96.0,), (95.0,), (80.01,), (80.0,), (None,)]
    assert _one(spark, E.grade_pct("p"), rows, "p double") == ["ok", "warn", "warn", "danger", "N/A"]
    rows = [(4.99,), (5.0,), (19.99,), (20.0,), (None,)]
    assert _one(spark, E.grade_pct("p", reverse=True), rows, "p double") == ["ok", "warn", "warn", "danger", "N/A"]


def test_age_text(spark):
    rows = [(59,), (60,), (3599,), (3600,), (86399,), (86400,), (None,)]
    assert _one(spark, E.age_text("a"), rows, "a bigint") == ["59s ago", "1m ago", "59m ago", "1h ago", "23h ago",
                                                              "1d ago", None]


def test_seconds_round_half_away_from_zero(spark):
    rows = [(TS - dt.timedelta(seconds=s), TS) for s in (1.4, 1.5, 4.4, 4.5, -2.5)] + [(None, TS)]
    got = _one(spark, E.seconds_between("a", "b"), rows, "a timestamp, b timestamp")
    assert got == [1, 2, 4, 5, -3, None]


def test_placeholders_and_select_label(spark):
    rows = [("select $1, $10",), ("  \n\tSeLeCt 1; DELETE FROM t",), ("WITH x AS (SELECT 1) SELECT * FROM x",),
            ("update t set a = $2",), (None,)]
    assert _one(spark, E.highest_placeholder("q"), rows, "q string") == [10, 0, 0, 2, 0]
    assert _one(spark, E.starts_with_select("q"), rows, "q string") == [True, True, False, False, False]


def test_huge_placeholder_does_not_fail(spark):
    rows = [("select $" + "9" * 45,), ("select $3000000000, $7",)]
    assert _one(spark, E.highest_placeholder("q"), rows, "q string") == [0, 7]


def test_compact_numbers_and_message_numbers(spark):
    rows = [(999,), (1000,), (1_250_000,), (None,)]
    assert _one(spark, E.compact_number("n"), rows, "n bigint") == ["999", "1.0K", "1.3M", "-"]
    assert _one(spark, E.short_decimal_text("x"), [(20.0,), (33.33,), (0.01,)], "x double") == ["20.0", "33.33",
                                                                                                "0.01"]


def test_trigger_status_is_case_sensitive(spark):
    rows = [("O",), ("D",), ("R",), ("A",), ("o",), ("X",)]
    assert _one(spark, E.trigger_status("c"), rows, "c string") == ["ENABLED", "DISABLED", "REPLICA", "ALWAYS",
                                                                    None, None]


def _pairs(spark, waits):
    rows = [("i", TS, 1, "u", "q", TS - dt.timedelta(seconds=w) if w is not None else None, 2, "u", "q", TS,
             "relation", "t", None) for w in waits]
    df = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, blocked_pid int, blocked_user string, "
                                     "blocked_query string, blocked_query_start timestamp, blocking_pid int, "
                                     "blocking_user string, blocking_query string, blocking_query_start timestamp, "
                                     "locktype string, relation string, wait_seconds bigint")
    return df.withColumn("wait_seconds", E.seconds_between("blocked_query_start", "snapshot_ts"))


def test_blocked_query_thresholds(spark):
    ev = anomalies.events_of(_pairs(spark, [1.4, 1.5, 4.4, 4.5, None]), anomalies.blocked_query()).collect()
    assert sorted((json.loads(r.details)["wait_seconds"], r.severity) for r in ev) == [
        (2, "warning"), (4, "warning"), (5, "critical")]


def test_long_running_query_threshold(spark):
    rows = [("i", TS, p, "u", "app", "active", None, None, "q", TS - dt.timedelta(seconds=s), None)
            for p, s in ((1, 29.4), (2, 29.5))]
    active = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, pid int, usename string, "
                                         "application_name string, state string, wait_event_type string, "
                                         "wait_event string, query string, query_start timestamp, client_addr string")
    active = active.withColumn("duration_seconds", E.seconds_between("query_start", "snapshot_ts"))
    ev = anomalies.events_of(active, anomalies.long_running_query()).collect()
    assert [(r.message, r.severity) for r in ev] == [("Query PID 2 has been running for 30s", "critical")]


def test_dead_tuple_thresholds_and_message(spark):
    rows = [("i", TS, "public", t, live, dead, 0, None, 0, 0, 0, None, None, None, None, None, None, 8192)
            for t, live, dead in (("a", 400, 100), ("b", 396, 99), ("c", 0, 500))]
    ts = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, schemaname string, relname string, "
                                     "n_live_tup bigint, n_dead_tup bigint, seq_scan bigint, idx_scan bigint, "
                                     "n_tup_ins bigint, n_tup_upd bigint, n_tup_del bigint, table_size_bytes bigint, "
                                     "indexes_size_bytes bigint, last_vacuum timestamp, last_autovacuum timestamp, "
                                     "last_analyze timestamp, last_autoanalyze timestamp, total_size_bytes bigint")
    health = reports.table_health(ts)
    assert {r.relname: r.dead_ratio_pct for r in health.collect()} == {"a": 20.0, "b": 20.0, "c": 0.0}
    ev = anomalies.events_of(health, anomalies.dead_tuples()).collect()
    assert [r.message for r in ev] == ["Table public.a has 20.0% dead tuples"]


def test_cache_hit_thresholds(spark):
    rows = [("i", TS, "public", t, 100, hits, None, None) for t, hits in (("a", 900), ("b", 899), ("c", 0))]
    io = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, schemaname string, relname string, "
                                     "heap_blks_read bigint, heap_blks_hit bigint, idx_blks_read bigint, "
                                     "idx_blks_hit bigint")
    cache = reports.cache_hit(io)
    ev = anomalies.events_of(cache, anomalies.low_table_cache_hit()).collect()
    assert sorted(r.message for r in ev) == ["Table b heap cache hit is 89.99%", "Table c heap cache hit is 0.0%"]
    health = reports.table_health(spark.createDataFrame(
        [("i", TS, "public", "c", 1, 0, 0, None, 0, 0, 0, None, None, None, None, None, None, 1)],
        "instance_id string, snapshot_ts timestamp, schemaname string, relname string, n_live_tup bigint, "
        "n_dead_tup bigint, seq_scan bigint, idx_scan bigint, n_tup_ins bigint, n_tup_upd bigint, n_tup_del bigint, "
        "table_size_bytes bigint, indexes_size_bytes bigint, last_vacuum timestamp, last_autovacuum timestamp, "
        "last_analyze timestamp, last_autoanalyze timestamp, total_size_bytes bigint"))
    report = reports.table_health_report(health, cache).collect()
    assert report[0].cache_hit_pct is None


def test_unused_index_threshold(spark):
    rows = [("i", TS, "public", "t", n, 0, 0, 0, b) for n, b in (("x", 10485759), ("y", 10485760))]
    stats = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, schemaname string, relname string, "
                                        "indexrelname string, idx_scan bigint, idx_tup_read bigint, "
                                        "idx_tup_fetch bigint, index_size_bytes bigint")
    ev = anomalies.events_of(reports.index_usage(stats), anomalies.unused_large_index()).collect()
    assert [(r.message, r.severity) for r in ev] == [("Index y on public.t has no scans", "info")]
    assert anomalies.gate_severity(anomalies.events_of(reports.index_usage(stats), anomalies.unused_large_index())).count() == 0


def test_duplicate_index_keys_are_ordered_lists(spark):
    rows = [("i", TS, "public", "t", n, k, None, None, 8192) for n, k in
            (("b_idx", [1, 2]), ("a_idx", [1, 2]), ("c_idx", [2, 1]), ("d_idx", [1]))]
    defs = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, schemaname string, relname string, "
                                       "indexrelname string, indkey array<smallint>, indexprs string, indpred string, "
                                       "index_size_bytes bigint")
    groups = reports.duplicate_indexes(defs).collect()
    assert [(g.indexes, g.table_label, g.sizes) for g in groups] == [(["a_idx", "b_idx"], "t", ["8192 bytes"] * 2)]


def test_plan_cost_grades(spark):
    doc = {"Node Type": "Nested Loop", "Total Cost": 10000.01, "Plans": [
        {"Node Type": "Seq Scan", "Total Cost": 1000}, {"Node Type": "Sort", "Total Cost": 10000}]}
    plans = spark.createDataFrame([("i", TS, 1, "with_index", json.dumps([{"Plan": doc}]))],
                                  "instance_id string, snapshot_ts timestamp, queryid bigint, variant string, "
                                  "plan_json string")
    good, _ = analysis.split_readable(plans)
    graded = {r.node_path: (r.severity, r.node_class) for r in
              analysis.graded_plan_nodes(analysis.node_details(good)).collect()}
    assert graded == {"0": ("critical", "join"), "0.0": (None, "scan"), "0.1": ("warn", "sort")}


def test_monitoring_errors_bypass_the_gate(spark):
    snaps = spark.createDataFrame([("i", TS, 1, None, "connection refused"),
                                   ("i", TS + dt.timedelta(minutes=1), 1, None, "connection refused")],
                                  "instance_id string, snapshot_ts timestamp, collector_pid int, "
                                  "shared_buffers bigint, error string")
    errors = anomalies.monitoring_errors(snaps)
    assert errors.count() == 2
    # a critical gate would drop them, but the log takes errors without gating or suppression
    assert anomalies.gate_severity(errors, "critical").count() == 0
    no_events = errors.where(F.lit(False))
    log = anomalies.anomaly_log(no_events, errors).collect()
    assert [r.message for r in log] == ["connection refused", "connection refused"]
