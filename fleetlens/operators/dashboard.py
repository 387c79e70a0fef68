"""Dashboard documents: every report of an instance at its latest successful poll, as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.anomalies import K, collected_snapshots
from fleetlens.sources.sinks import JSON_OPTIONS


def latest_polls(snapshots: DataFrame) -> DataFrame:
    """The key of each instance's latest successful poll."""
    return collected_snapshots(snapshots).groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def report_documents(polls: DataFrame, reports: dict[str, tuple[DataFrame, list[Column]]]) -> DataFrame:
    """One JSON array for each of ``polls`` and ``reports``, with an object per row of the report.

    ``reports`` gives each report's rows and their order.  A document holds one
    report of one poll, so its size does not grow with history.  A report
    without rows is an empty array.
    """
    parts = []
    for name, (rows, order) in reports.items():
        row = F.to_json(F.struct(*rows.columns), JSON_OPTIONS)
        listed = rows.select(*K, F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], row.alias("json")).alias("row")) \
            .groupBy(*K).agg(F.sort_array(F.collect_list("row")).alias("rows"))
        parts.append(polls.join(listed, K, "left").select(
            "instance_id", F.lit(name).alias("report"), "snapshot_ts",
            F.coalesce(F.array_size("rows"), F.lit(0)).cast("long").alias("row_count"),
            F.concat(F.lit("["), F.coalesce(F.array_join("rows.json", ","), F.lit("")), F.lit("]")).alias("document")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
