"""Approximate fleet-wide summaries: distinct statements, execution-time quantiles, hottest cached relations.

These run over whole histories, so they use mergeable sketches or
pre-aggregated counts: each task summarises its rows, and only the small
summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.expressions import utc_date
from fleetlens.operators.reports import catalog_rows

K = ["instance_id", "snapshot_ts"]


def approx_distinct_statements(statements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct query ids per instance (relative error about ``rsd``).

    Repeated rows do not change a distinct count, so the raw capture can be
    read without removing them first.
    """
    return statements.groupBy("instance_id").agg(
        F.approx_count_distinct("queryid", rsd).cast("bigint").alias("distinct_statements"))


def exec_time_quantiles(statements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: exact row count and approximate 50th, 95th and 99th percentile of mean execution time.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("mean_exec_time", [0.5, 0.95, 0.99], accuracy)
    g = statements.groupBy(utc_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def top_cached_relations(buffers: DataFrame, relations: DataFrame, n: int = 20) -> DataFrame:
    """Relations with the most cached pages over all buffer captures, per instance and name.

    Pages are counted per relation file and snapshot before the join, which
    shrinks one row per page to one row per cached file; the sums are then
    exact, which is within any error allowance, and the top ``n`` is a
    TakeOrderedAndProject.
    """
    per_file = buffers.where(F.col("relfilenode").isNotNull()) \
        .groupBy(*K, "relfilenode").agg(F.count(F.lit(1)).alias("pages"))
    rels = relations.where(F.col("filenode").isNotNull()) \
        .select(*K, F.col("filenode").alias("relfilenode"), "relname")
    totals = per_file.join(catalog_rows(rels), K + ["relfilenode"]).groupBy("instance_id", "relname") \
        .agg(F.sum("pages").alias("pages"))
    return totals.orderBy(F.col("pages").desc(), "instance_id", "relname").limit(n)
