from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import locks
from fleetlens.operators import locks_sql as q
from tests.conftest import assert_same_rows

CASES = [
    ("blocking_pairs", q.BLOCKING_PAIRS_SQL),
    ("blocking_pairs_by_xid", q.BLOCKING_PAIRS_BY_XID_SQL),
    ("lock_wait_summary", q.LOCK_WAIT_SUMMARY_SQL),
    ("blocking_chain_roots", q.BLOCKING_CHAIN_ROOTS_SQL),
    ("wait_for_cycles", q.WAIT_FOR_CYCLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_lock_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_lock_query_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def _pairs(spark, edges):
    rows = [("i", TS, s, d) for s, d in edges]
    return spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, blocked_pid int, blocking_pid int")


def test_chain_roots_on_a_small_graph(spark):
    # 1 -> 2 -> 3 (root); 4 -> 3; 5 <-> 6 -> 3; 7 <-> 8 (cycle only)
    pairs = _pairs(spark, [(1, 2), (2, 3), (4, 3), (5, 6), (6, 5), (6, 3), (7, 8), (8, 7)])
    got = {(r.blocked_pid, r.root_pid, r.hops) for r in locks.blocking_chain_roots(pairs).collect()}
    assert got == {(1, 3, 2), (2, 3, 1), (4, 3, 1), (6, 3, 1), (5, 3, 2)}


def test_cycles_on_a_small_graph(spark):
    pairs = _pairs(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7), (7, 6), (7, 1)])
    got = {(r.pid, r.group_pid, r.size) for r in locks.wait_for_cycles(pairs).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1), (6, 6, 2), (7, 6, 2)}


def test_repeated_blocker_pid_counts_once(spark):
    act = spark.createDataFrame(
        [("i", TS, 1, "u", "q1", TS - dt.timedelta(seconds=4, microseconds=500000), [7, 7, 8]),
         ("i", TS, 7, "u", "q7", TS, []), ("i", TS, 8, "u", "q8", TS, [])],
        "instance_id string, snapshot_ts timestamp, pid int, usename string, query string, "
        "query_start timestamp, blocking_pids array<int>")
    lk = spark.createDataFrame([("i", TS, 1, "relation", "t", None, False)],
                               "instance_id string, snapshot_ts timestamp, pid int, locktype string, "
                               "relation string, transactionid bigint, granted boolean")
    rows = locks.blocking_pairs(lk, act).orderBy("blocking_pid").collect()
    assert [(r.blocking_pid, r.wait_seconds) for r in rows] == [(7, 5), (8, 5)]
    assert locks.blocking_pairs(lk, act).where(F.col("wait_seconds").isNull()).count() == 0
