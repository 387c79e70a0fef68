"""Reports on what to change on a server."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import tuning
from fleetlens.operators import tuning_sql as q
from tests.conftest import assert_same_rows

CASES = [
    ("index_benefit", q.INDEX_BENEFIT_SQL),
    ("missing_index_report", q.MISSING_INDEX_REPORT_SQL),
    ("index_cleanup_plan", q.INDEX_CLEANUP_PLAN_SQL),
    ("lock_culprits", q.LOCK_CULPRITS_SQL),
    ("statement_fleet_comparison", q.STATEMENT_FLEET_COMPARISON_SQL),
    ("write_overhead", q.WRITE_OVERHEAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_tuning_report_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_tuning_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_fleet_median_leaves_out_the_own_server(spark):
    rng = random.Random(3)
    rows = [(f"s{i}", q, rng.choice([1, 2, 4]), float(rng.randint(0, 9))) for q in range(1, 9) for i in range(q)]
    rows += [("s0", 9, 0, 5.0), ("s1", 9, 2, 5.0)]  # one of both servers never ran it
    deltas = spark.createDataFrame(rows, "instance_id string, queryid long, calls_delta long, total_exec_time_delta double")
    texts = spark.createDataFrame([(2, "select 2"), (2, "select 1"), (3, None)], "queryid long, query string")
    got = {(r.instance_id, r.queryid): r for r in tuning.statement_fleet_comparison(deltas, texts).collect()}
    assert set(got) == {(s, q) for s, q, *_ in rows if 1 < q < 9}
    for (server, query), row in got.items():
        others = [time / calls for s, q, calls, time in rows if q == query and s != server]
        assert row.other_instances == len(others) and row.fleet_ms == statistics.median(others)
        assert row.ratio == (row.mean_ms / row.fleet_ms if row.fleet_ms else None)
        assert row.query == ("select 1" if query == 2 else None)


def test_one_index_of_each_group_stays(spark):
    def stats(*rows):
        return spark.createDataFrame([("s", "public", "t", *r) for r in rows],
                                     "instance_id string, schemaname string, relname string, indexrelname string, "
                                     "idx_scan long, index_size_bytes long")

    now = [("t_pkey", 0, 8), ("a", 0, 8), ("b", 3, 8), ("c", 3, 8), ("d", 0, 8), ("e", 9, 8), ("f", 0, 8), ("g", 0, 8)]
    groups = [["a", "t_pkey"], ["b", "c", "d"], ["e", "gone"], ["f", "g"]]
    duplicates = spark.createDataFrame([("s", "public", "t", g) for g in groups],
                                       "instance_id string, schemaname string, relname string, indexes array<string>")
    # "a" and "d" were scanned before their counters were reset; "gone" was dropped since
    rows = tuning.index_cleanup(stats(*now, ("a", 7, 8), ("d", 1, 8), ("gone", 50, 8)), stats(*now), duplicates).collect()
    assert {(r.indexrelname, r.reason, r.kept_index) for r in rows} == {
        ("a", "duplicate", "t_pkey"), ("c", "duplicate", "b"), ("d", "duplicate", "b"), ("f", "unused", None), ("g", "unused", None)}


def test_culprits_are_followed_across_polls(spark):
    polls = [dt.datetime(2026, 1, 1, 0, i) for i in range(3)]
    roots = spark.createDataFrame(
        [("s", polls[0], 1, 9), ("s", polls[0], 2, 9), ("s", polls[1], 2, 9), ("s", polls[1], 3, 9), ("s", polls[2], 1, 9),
         ("s", polls[1], 3, 8)], "instance_id string, snapshot_ts timestamp, blocked_pid int, root_pid int")
    pairs = roots.select("instance_id", "snapshot_ts", "blocked_pid", (F.col("blocked_pid") * 10).alias("wait_seconds"))
    # session 9 starts its next query before the last poll; that of 8 has no start
    activity = spark.createDataFrame(
        [("s", polls[0], 9, polls[0], "u", "active", "one"), ("s", polls[1], 9, polls[0], "u", "idle", "one"),
         ("s", polls[2], 9, polls[2], "u", "active", "two"), ("s", polls[1], 8, None, None, None, None)],
        "instance_id string, snapshot_ts timestamp, pid int, query_start timestamp, usename string, state string, query string")
    rows = {(r.pid, r.query): (r.first_seen, r.last_seen, r.polls, r.blocked_sessions, r.peak_blocked, r.max_wait_seconds, r.state)
            for r in tuning.lock_culprits(roots, pairs, activity).collect()}
    assert rows == {(9, "one"): (polls[0], polls[1], 2, 3, 2, 30, "idle"), (9, "two"): (polls[2], polls[2], 1, 1, 1, 10, "active"),
                    (8, None): (polls[1], polls[1], 1, 1, 1, 30, None)}
