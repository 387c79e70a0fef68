from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.sources import sinks
from fleetlens.sources.telemetry import Telemetry
from tests.conftest import rows_of


def test_time_window_prunes_ingested_days(spark, odd, tmp_path):
    target = str(tmp_path / "clean")
    jobs.snapshot_ingest(spark, odd, target).collect()
    since, until = dt.datetime(2026, 3, 3, 6), dt.datetime(2026, 3, 4, 18)
    windowed = Telemetry(spark, target, since=since, until=until)["table_stats"]
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    expected = Telemetry(spark, odd)["table_stats"].where(F.col("snapshot_ts").between(since, until))
    assert sorted(rows_of(windowed), key=repr) == sorted(rows_of(expected), key=repr)
    assert windowed.count() > 0


def test_report_sink_keeps_nulls_and_microseconds(spark, tmp_path):
    ts = dt.datetime(2026, 3, 2, 12, 0, 0, 123456)
    df = spark.createDataFrame([("i", ts, None, 1.5)], "instance_id string, snapshot_ts timestamp, n string, x double")
    path = str(tmp_path / "report")
    sinks.write_report(df, path)
    lines = [json.loads(x) for name in os.listdir(path) if name.startswith("part-")
             for x in open(os.path.join(path, name), encoding="utf-8")]
    assert lines == [{"instance_id": "i", "snapshot_ts": "2026-03-02T12:00:00.123456Z", "n": None, "x": 1.5}]
    assert rows_of(sinks.read_report(spark, path, df.schema)) == rows_of(df)


def test_anomaly_log_sink_nests_details_and_keeps_non_ascii(spark, tmp_path):
    ts = dt.datetime(2026, 3, 2, 12, 0, 0)
    log = spark.createDataFrame(
        [(ts, "pg-1", "dead_tuples", "warning", "Table public.zażółć has 20.0% dead tuples", '{"dead_ratio_pct":20.0}'),
         (ts, "pg-1", "monitoring_error", "error", "connection refused", "not json")],
        "timestamp timestamp, instance_id string, type string, severity string, message string, details string")
    path = str(tmp_path / "log")
    sinks.write_anomaly_log(log, path)
    sinks.write_anomaly_log(log, path)  # a rerun adds no lines
    text = "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in os.listdir(path) if n.startswith("part-"))
    assert "zażółć" in text
    lines = sorted((json.loads(x) for x in text.splitlines()), key=lambda r: r["type"])
    assert lines[0]["details"] == {"dead_ratio_pct": 20.0}
    assert lines[1]["details"] == "not json"
    assert lines[0]["timestamp"] == "2026-03-02T12:00:00.000000Z"
