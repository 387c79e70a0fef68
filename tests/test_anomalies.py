from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import anomalies, suppression
from fleetlens.operators import anomalies_sql as q
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("rule_blocked_query", q.RULE_BLOCKED_QUERY_SQL),
    ("rule_long_running_query", q.RULE_LONG_RUNNING_QUERY_SQL),
    ("rule_dead_tuples", q.RULE_DEAD_TUPLES_SQL),
    ("rule_low_table_cache_hit", q.RULE_LOW_TABLE_CACHE_HIT_SQL),
    ("rule_low_index_cache_hit", q.RULE_LOW_INDEX_CACHE_HIT_SQL),
    ("rule_duplicate_indexes", q.RULE_DUPLICATE_INDEXES_SQL),
    ("rule_unused_large_index", q.RULE_UNUSED_LARGE_INDEX_SQL),
    ("rule_high_index_overhead", q.RULE_HIGH_INDEX_OVERHEAD_SQL),
    ("detect_anomalies", q.DETECT_ANOMALIES_SQL),
    ("gated_anomalies", q.GATED_ANOMALIES_SQL),
    ("monitoring_errors", q.MONITORING_ERRORS_SQL),
    ("latest_snapshot", q.LATEST_SNAPSHOT_SQL),
    ("suppress_repeats", q.SUPPRESS_REPEATS_SQL),
    ("anomaly_daily_counts", q.ANOMALY_DAILY_COUNTS_SQL),
    ("instance_scorecard", q.INSTANCE_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_anomaly_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_anomaly_query_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_every_rule_fires_on_some_rows(spark, sf001):
    types = {r.type for r in jobs.detect_anomalies(spark, sf001).select("type").distinct().collect()}
    assert types == {"blocked_query", "long_running_query", "dead_tuples", "low_table_cache_hit",
                     "low_index_cache_hit", "duplicate_indexes", "unused_large_index", "high_index_overhead"}


def test_backfill_log_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    got = jobs.anomaly_log_backfill(spark, sf001, path)
    assert_same_rows(got, sf001, q.ANOMALY_LOG_BACKFILL_SQL)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                lines += [json.loads(x) for x in f]
    assert lines and all(isinstance(x["details"], dict) for x in lines)
    assert all(x["timestamp"].endswith("Z") and len(x["timestamp"]) == 27 for x in lines)


def test_event_ids_are_consecutive_in_time_order(spark, sf001):
    df = jobs.anomaly_event_ids(spark, sf001, last_id=41)
    rows = df.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(42, 42 + len(rows)))
    keys = [(r.timestamp, r.instance_id, r.type, r.message) for r in rows]
    assert keys == sorted(keys)
    _, expected = duck_rows(sf001, q.ANOMALY_LOG_BACKFILL_SQL)
    assert len(rows) == len(expected)


def test_fingerprint_ignores_time_and_key_order(spark):
    ts = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [("a", ts, "t", "warning", "m", '{"x":1,"y":[1,2]}'),
         ("b", ts + dt.timedelta(hours=1), "t", "warning", "m", '{"y":[1,2],"x":1}'),
         ("a", ts, "t", "warning", "m", '{"x":2,"y":[1,2]}')],
        "instance_id string, snapshot_ts timestamp, type string, severity string, message string, details string")
    fps = [r.fingerprint for r in anomalies.with_fingerprint(df).collect()]
    assert fps[0] == fps[1] != fps[2]


def test_severity_gate_levels(spark):
    df = spark.createDataFrame([(s,) for s in ["debug", "INFO", "Warning", "error", "critical", "bogus", None]],
                               "severity string")
    got = [r.severity for r in df.where(anomalies.severity_level("severity") >= 30).collect()]
    assert got == ["Warning", "error", "critical"]


def _fold(times, repeat):
    out, last = [], None
    for t in sorted(set(times)):
        if last is None or t - last >= repeat:
            out.append(t)
            last = t
    return out


def _events(spark, series):
    base = dt.datetime(2026, 3, 2)
    rows = [(inst, base + dt.timedelta(seconds=s), "t", "warning", msg, "{}") for inst, msg, s in series]
    return spark.createDataFrame(
        rows, "instance_id string, snapshot_ts timestamp, type string, severity string, message string, details string")


def test_suppression_example(spark):
    series = [("a", "m", s) for s in (0, 0, 200, 300, 400, 599, 600)]
    got = sorted(r.snapshot_ts for r in suppression.suppress_repeats(_events(spark, series), 300).collect())
    base = dt.datetime(2026, 3, 2)
    assert got == [base, base + dt.timedelta(seconds=300), base + dt.timedelta(seconds=600)]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["m1", "m2"]),
                          st.integers(min_value=0, max_value=4000)), min_size=1, max_size=80),
       st.sampled_from([1, 60, 300, 999]))
def test_suppression_equals_a_plain_fold(spark, series, repeat):
    got = {(r.instance_id, r.message, int(r.snapshot_ts.timestamp()))
           for r in suppression.suppress_repeats(_events(spark, series), repeat).collect()}
    base = int(dt.datetime(2026, 3, 2).timestamp())
    want = set()
    for key in {(i, m) for i, m, _ in series}:
        for t in _fold([s for i, m, s in series if (i, m) == key], repeat):
            want.add((key[0], key[1], base + t))
    assert got == want


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.integers(min_value=0, max_value=3000)),
                min_size=1, max_size=40),
       st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.integers(min_value=0, max_value=3000)),
                min_size=1, max_size=40))
def test_adding_an_instance_never_changes_another(spark, mine, theirs):
    alone = [("a", m, s) for m, s in mine]
    together = alone + [("b", m, s) for m, s in theirs]
    a_alone = {(r.message, r.snapshot_ts) for r in suppression.suppress_repeats(_events(spark, alone), 300).collect()}
    a_together = {(r.message, r.snapshot_ts) for r in
                  suppression.suppress_repeats(_events(spark, together), 300).where("instance_id = 'a'").collect()}
    assert a_alone == a_together


@pytest.mark.parametrize("part_repeats", [1, 7, 1000])
def test_suppression_on_a_busy_key(spark, monkeypatch, part_repeats):
    monkeypatch.setattr(suppression, "PART_REPEATS", part_repeats)
    rnd = random.Random(7)
    times = sorted(rnd.sample(range(0, 200_000), 3000))
    got = sorted(int(r.snapshot_ts.timestamp()) for r in
                 suppression.suppress_repeats(_events(spark, [("hub", "m", s) for s in times]), 300).collect())
    base = int(dt.datetime(2026, 3, 2).timestamp())
    assert got == [base + t for t in _fold(times, 300)]


def test_failed_poll_gives_no_rule_events(spark, sf001):
    failed = jobs._t(spark, sf001)["snapshots"].where(F.col("error").isNotNull()).select("instance_id", "snapshot_ts")
    assert jobs.detect_anomalies(spark, sf001).join(failed, ["instance_id", "snapshot_ts"]).count() == 0
    assert rows_of(jobs.monitoring_errors(spark, sf001))
