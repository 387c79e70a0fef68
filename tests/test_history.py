from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import history
from fleetlens.operators import history_sql as q
from fleetlens.operators.incidents_sql import ANOMALY_INCIDENTS_SQL
from fleetlens.sources import ingest
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("statement_counter_deltas", q.STATEMENT_COUNTER_DELTAS_SQL),
    ("table_activity_deltas", q.TABLE_ACTIVITY_DELTAS_SQL),
    ("fleet_top_statements", q.FLEET_TOP_STATEMENTS_SQL),
    ("persistently_unused_indexes", q.PERSISTENTLY_UNUSED_INDEXES_SQL),
    ("session_lifetimes", q.SESSION_LIFETIMES_SQL),
    ("trigger_status_changes", q.TRIGGER_STATUS_CHANGES_SQL),
    ("statement_catalog_upsert", q.STATEMENT_CATALOG_UPSERT_SQL),
    ("telemetry_row_counts", q.TELEMETRY_ROW_COUNTS_SQL),
    ("approx_top_cached_relations", q.APPROX_TOP_CACHED_RELATIONS_SQL),
    ("interval_cache_hit", q.INTERVAL_CACHE_HIT_SQL),
    ("index_scan_deltas", q.INDEX_SCAN_DELTAS_SQL),
    ("statement_daily_trend", q.STATEMENT_DAILY_TREND_SQL),
    ("storage_growth", q.STORAGE_GROWTH_SQL),
    ("anomaly_incidents", ANOMALY_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_query_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_snapshot_ingest_counts_and_rerun(spark, odd, tmp_path):
    target = str(tmp_path / "clean")
    first = jobs.snapshot_ingest(spark, odd, target)
    assert_same_rows(first, odd, q.SNAPSHOT_INGEST_SQL)
    again = jobs.snapshot_ingest(spark, odd, target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    for table in (tmp_path / "clean").glob("*.parquet"):
        assert all(len(list(day.glob("*.parquet"))) == 1 for day in table.glob("snapshot_date=*")), table
    # the cleaned tables read back without repeats or orphans and with unchanged columns
    clean = jobs.table_health(spark, target)
    raw = jobs.table_health(spark, odd)
    assert clean.columns == raw.columns
    assert clean.count() <= raw.count()
    _, counts = duck_rows(odd, q.SNAPSHOT_INGEST_SQL)
    written = sum(r[5] for r in counts if r[0] == "table_stats")
    assert jobs._t(spark, target).raw("table_stats").count() == written


def test_snapshot_ingest_replaces_days_that_lose_their_rows(spark, odd, tmp_path):
    """A second upload lacks the snapshots of one day, so that its rows are orphans now, and brings those of orphans."""
    changed, target, fresh = (str(tmp_path / x) for x in ("changed", "clean", "fresh"))
    os.mkdir(changed)
    for name in os.listdir(odd):
        if name != "snapshots.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(changed, name))
    snapshots = spark.read.parquet(f"{odd}/snapshots.parquet")
    day = F.to_date("snapshot_ts") == F.lit("2026-03-04")
    missing = spark.read.parquet(f"{odd}/table_io.parquet").select("instance_id", "snapshot_ts").distinct() \
        .join(snapshots, ["instance_id", "snapshot_ts"], "left_anti").withColumn("collector_pid", F.lit(1))
    snapshots.unionByName(missing, allowMissingColumns=True).where(~day).write.parquet(f"{changed}/snapshots.parquet")
    tables = ("snapshots", "table_io")
    ingest.ingest_snapshots(spark, odd, target, tables)
    got = ingest.ingest_snapshots(spark, changed, target, tables).where("table_name = 'table_io'")
    want = ingest.ingest_snapshots(spark, changed, fresh, tables).where("table_name = 'table_io'")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    for folder in ("table_io.parquet", "_quarantine/table_io.parquet"):
        rows = [sorted(map(repr, spark.read.parquet(f"{root}/{folder}").collect())) for root in (target, fresh)]
        assert rows[0] == rows[1] and rows[0]


def test_catalog_upsert_keeps_existing_rows(spark, sf001):
    full = jobs.statement_catalog_upsert(spark, sf001)
    picked = [(r.instance_id, r.queryid, (r.query or "")[:3], r.first_seen) for r in full.limit(5).collect()]
    some = spark.createDataFrame(picked, full.schema)
    merged = jobs.statement_catalog_upsert(spark, sf001, some)
    assert merged.count() == full.count()
    kept = {(r.instance_id, r.queryid): r.query for r in some.collect()}
    for r in merged.collect():
        if (r.instance_id, r.queryid) in kept:
            assert r.query == kept[(r.instance_id, r.queryid)]


def test_distinct_statements_within_allowance(spark, sf001):
    _, exact = duck_rows(sf001, "SELECT instance_id, count(DISTINCT queryid) FROM statements GROUP BY ALL")
    got = {r.instance_id: r.distinct_statements for r in jobs.approx_distinct_statements(spark, sf001).collect()}
    assert set(got) == {i for i, _ in exact}
    for inst, n in exact:
        assert abs(got[inst] - n) <= 0.05 * n


def test_exec_time_quantiles_within_rank_allowance(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, "
                               "list_sort(list(mean_exec_time)) FROM (SELECT DISTINCT * FROM statements) GROUP BY ALL")
    values = {d: v for d, v in rows}
    got = {r.day: r for r in jobs.exec_time_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for day, v in values.items():
        n = len(v)
        assert got[day].n == n
        for qv, est in ((0.5, got[day].p50), (0.95, got[day].p95), (0.99, got[day].p99)):
            lo = v[min(max(math.ceil((qv - 0.01) * n), 1), n) - 1]
            hi = v[min(max(math.ceil((qv + 0.01) * n), 1), n) - 1]
            assert lo <= est <= hi


def test_counter_reset_gives_current_value(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    rows = [("i", t0 + dt.timedelta(minutes=m), 1, 1, True, 9, "q", c, float(c), 1.0, c) for m, c in
            [(0, 10), (1, 15), (2, 3), (3, 7)]]
    df = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, userid bigint, dbid bigint, "
                                     "toplevel boolean, queryid bigint, query string, calls bigint, "
                                     "total_exec_time double, mean_exec_time double, rows bigint")
    got = [(r.calls_delta, r.reset) for r in history.statement_counter_deltas(df).orderBy("snapshot_ts").collect()]
    assert got == [(5, False), (3, True), (4, False)]
