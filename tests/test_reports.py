from __future__ import annotations

import pytest

from fleetlens import jobs
from fleetlens.operators import reports_sql as q
from tests.conftest import assert_same_rows

CASES = [
    ("table_health", q.TABLE_HEALTH_SQL),
    ("cache_hit", q.CACHE_HIT_SQL),
    ("table_sizes", q.TABLE_SIZES_SQL),
    ("size_composition", q.SIZE_COMPOSITION_SQL),
    ("index_usage", q.INDEX_USAGE_SQL),
    ("active_queries", q.ACTIVE_QUERIES_SQL),
    ("statement_triage", q.STATEMENT_TRIAGE_SQL),
    ("top_statements", q.TOP_STATEMENTS_SQL),
    ("table_health_report", q.TABLE_HEALTH_REPORT_SQL),
    ("health_grades", q.HEALTH_GRADES_SQL),
    ("health_summary", q.HEALTH_SUMMARY_SQL),
    ("duplicate_indexes", q.DUPLICATE_INDEXES_SQL),
    ("index_report", q.INDEX_REPORT_SQL),
    ("buffer_cache_usage", q.BUFFER_CACHE_USAGE_SQL),
    ("trigger_inventory", q.TRIGGER_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_extension_inventory_from_captures(spark, tmp_path):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, 12)
    ext = spark.createDataFrame([("pg-1", ts, "pg_stat_statements", "1.10", 2200), ("pg-1", ts, "orphan", "1", 9)],
                                "instance_id string, snapshot_ts timestamp, extname string, extversion string, "
                                "extnamespace bigint")
    ns = spark.createDataFrame([("pg-1", ts, 2200, "public")],
                               "instance_id string, snapshot_ts timestamp, oid bigint, nspname string")
    ext.write.parquet(str(tmp_path / "extensions.parquet"))
    ns.write.parquet(str(tmp_path / "namespaces.parquet"))
    rows = jobs.extension_inventory(spark, str(tmp_path)).collect()
    assert [(r.name, r.version, r.schema) for r in rows] == [("pg_stat_statements", "1.10", "public")]


def test_overhead_of_an_unknown_total_is_unknown(spark):
    from fleetlens.operators import reports

    rows = [("a", None, "public", n, t, 30, total) for n, t, total in (("x", 70, 100), ("y", 70, None), ("z", 0, 100), ("w", 5, 0))]
    stats = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp, schemaname string, relname string, "
                                        "table_size_bytes long, indexes_size_bytes long, total_size_bytes long")
    got = {r.relname: r.index_overhead_pct for r in reports.table_sizes(stats).collect()}
    assert got == {"x": 30.0, "y": None, "z": 0.0, "w": None}
