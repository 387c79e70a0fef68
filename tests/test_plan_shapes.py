"""The physical plans of the batch jobs: no Python in the hot path, no nested-loop or cartesian joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import reports
from fleetlens.schemas import TELEMETRY_TABLES
from fleetlens.sources import ingest

BATCH_JOBS = [
    "table_health", "cache_hit", "table_sizes", "size_composition", "index_usage", "duplicate_indexes",
    "health_grades", "health_summary", "active_queries", "statement_triage", "top_statements",
    "buffer_cache_usage", "trigger_inventory", "blocking_pairs", "blocking_pairs_by_xid", "lock_wait_summary",
    "detect_anomalies", "gated_anomalies", "anomaly_fingerprints", "monitoring_errors", "latest_snapshot",
    "statement_counter_deltas", "table_activity_deltas", "fleet_top_statements", "persistently_unused_indexes",
    "session_lifetimes", "trigger_status_changes", "statement_catalog_upsert", "telemetry_row_counts",
    "approx_distinct_statements", "exec_time_quantiles", "approx_top_cached_relations", "interval_cache_hit",
    "index_scan_deltas", "statement_daily_trend", "storage_growth",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_nested_loops(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_top_statements_trims_before_the_shuffle(spark, sf0001):
    plan = jobs.top_statements(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    ranking, texts = plan.split("BroadcastExchange")
    for part in (ranking, texts):
        assert part.count("FileScan") == 1 and part.count("Exchange hashpartitioning") == 1


def test_top_statements_are_sorted_without_their_texts(spark, sf0001):
    plan = jobs.top_statements(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    sort = next(i for i, line in enumerate(plan) if "Sort [" in line and "Exchange" not in plan[i + 1] and "total_exec_time" in line)
    assert "Project [" in plan[sort + 1] and "query#" not in plan[sort + 1].replace("md5(cast(query#", "")


def test_row_counts_scan_each_table_once(spark, sf0001):
    plan = jobs.telemetry_row_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(TELEMETRY_TABLES) and "Join" not in plan


def test_anomaly_rules_scan_each_table_once(spark, sf0001):
    """Both sides of a blocking pair and the long-running queries each need the sessions."""
    plan = jobs.detect_anomalies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = {name: plan.count(f"/{name}.parquet") for name in ("table_stats", "table_io", "index_stats", "index_defs", "locks", "activity")}
    assert scans == {"table_stats": 1, "table_io": 1, "index_stats": 1, "index_defs": 1, "locks": 1, "activity": 3}


def test_filters_reach_the_scan(spark, sf0001):
    plan = jobs.rule_unused_large_index(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(idx_scan,0)" in plan


def test_rank_and_share(spark):
    ts = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([("i", ts, "a", 50), ("i", ts, "b", 200), ("i", ts, "c", 150), ("j", ts, "d", 0)],
                               "instance_id string, snapshot_ts timestamp, relname string, buffers bigint")
    got = {(r.relname, r.position, r.share_pct) for r in
           reports.rank_and_share(df, "buffers", tie_breakers=[F.col("relname")]).collect()}
    assert got == {("b", 1, 100.0), ("c", 2, 75.0), ("a", 3, 25.0), ("d", 1, None)}


@pytest.mark.parametrize("name", ["trigger_inventory", "extension_inventory", "buffer_cache_usage", "approx_top_cached_relations"])
def test_catalog_captures_are_not_copied_to_every_task(spark, sf0001, name):
    """A catalog capture is small on disk but not in memory."""
    joins = [line for line in getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Join" in line and ("oid" in line or "tgrelid" in line or "extnamespace" in line or "relfilenode" in line)]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("name", ["statement_catalog_upsert", "statement_daily_trend", "statement_fleet_comparison", "fleet_top_statements"])
def test_only_different_statement_texts_are_sorted(spark, sf0001, name):
    """Every minimum over texts reads rows that a hash aggregation or an exchange has made few before."""
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    partial = [i for i, line in enumerate(plan) if "SortAggregate" in line and "partial_min" in line]
    assert partial
    for i in partial:
        below = next(line for line in plan[i + 1:] if "Aggregate" in line or "FileScan" in line)
        assert "HashAggregate" in below, below


def test_ingest_shuffles_rows_once(spark, sf0001):
    rows = jobs._t(spark, sf0001).raw("table_stats")
    clean = ingest.rows_by_day(rows.union(rows), "table_stats", 3)
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert clean.count() == rows.distinct().count()
    tasks = clean.select(ingest.DATE_COLUMN, F.spark_partition_id().alias("task")).distinct().groupBy(ingest.DATE_COLUMN).count()
    assert all(row["count"] <= 3 for row in tasks.collect())
