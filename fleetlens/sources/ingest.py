"""Ingest raw telemetry uploads into clean, date-partitioned tables.

For every table: read the upload with its declared schema, drop exact
repeats (re-uploaded snapshots), set aside orphan rows whose snapshot key
has no ``snapshots`` row, and write the rest partitioned by the UTC date of
``snapshot_ts``.  A run replaces every day that its upload has, in the table and
in the quarantine: also a day that keeps no row there any more.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.expressions import utc_date
from fleetlens.schemas import TELEMETRY_TABLES, schema_of
from fleetlens.sources.sinks import table_exists
from fleetlens.sources.telemetry import SNAPSHOT_DATE, distinct_rows, read_raw

K = ["instance_id", "snapshot_ts"]
DATE_COLUMN = SNAPSHOT_DATE
ROWS_PER_TASK = 500_000


def ingest_table(spark: SparkSession, source_root: str, target_root: str, table: str,
                 snapshot_keys: DataFrame) -> DataFrame:
    """Clean one table; returns its per-day counts (rows read, duplicates, orphans, rows written).

    Only the snapshot keys of the table are cached; they tell which rows are
    orphans, and which days have any.  The orphans' keys are cached by
    themselves, so that Spark knows how few they are and need not shuffle the
    rows to find theirs.
    """
    raw = read_raw(spark, source_root, table)
    known = snapshot_keys.withColumn("known", F.lit(True))
    keys = raw.groupBy(*K).agg(F.count(F.lit(1)).alias("rows")).join(known, K, "left").persist(StorageLevel.MEMORY_AND_DISK)
    orphans = keys.where("known is null").select(*K).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = keys.groupBy(utc_date("snapshot_ts").alias("day")).agg(
            F.count_if("known").alias("known"), F.count_if(F.col("known").isNull()).alias("orphans"), F.sum("rows").alias("rows")).collect()
        orphans.count()
        parts = max([1, *(-(-d.rows // ROWS_PER_TASK) for d in days)])
        folders = {"rows_written": os.path.join(target_root, f"{table}.parquet"),
                   "orphans": os.path.join(target_root, "_quarantine", f"{table}.parquet")}
        _replace_days(raw.join(orphans, K, "left_anti"), table, folders["rows_written"], [d.day for d in days if not d.known], parts)
        _replace_days(raw.join(orphans, K, "left_semi"), table, folders["orphans"], [d.day for d in days if not d.orphans], parts)
    finally:
        orphans.unpersist()
        keys.unpersist()
    counts = raw.groupBy(utc_date("snapshot_ts").alias("day")).agg(F.count(F.lit(1)).alias("rows_read"))
    for name, path in folders.items():
        # all days of this upload hold only rows of this run
        stored = spark.read.schema(f"{DATE_COLUMN} date").parquet(path).groupBy(F.col(DATE_COLUMN).alias("day")).count()
        counts = counts.join(stored.withColumnRenamed("count", name), "day", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return counts.select(F.lit(table).alias("table_name"), "day", "rows_read",
                         (F.col("rows_read") - F.col("rows_written") - F.col("orphans")).alias("duplicates"),
                         "orphans", "rows_written")


def rows_by_day(rows: DataFrame, table: str, parts: int) -> DataFrame:
    """``rows`` without repeats and with their day, each day in ``parts`` tasks at most.

    Rows are shuffled once: days are dealt by snapshot, so repeats meet in a task.
    """
    part = F.pmod(F.xxhash64(*K), F.lit(parts))
    placed = rows.withColumn(DATE_COLUMN, utc_date("snapshot_ts")).withColumn("_part", part).repartition(DATE_COLUMN, "_part")
    return distinct_rows(placed, table).drop("_part")


def _replace_days(rows: DataFrame, table: str, path: str, emptied: list, parts: int) -> None:
    """Overwrite the days in ``rows`` and those in ``emptied``, which have none; other days stay."""
    spark = rows.sparkSession
    rows_by_day(rows, table, parts).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(DATE_COLUMN).parquet(path)
    for day in emptied:
        folder = f"{path}/{DATE_COLUMN}={day.isoformat()}"
        if table_exists(spark, folder):
            spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(folder)


def ingest_snapshots(spark: SparkSession, source_root: str, target_root: str,
                     tables: tuple[str, ...] = TELEMETRY_TABLES, concurrency: int = 4) -> DataFrame:
    """Clean every telemetry table below ``source_root`` into ``target_root``; returns the per-day counts.

    The tables are independent jobs; up to ``concurrency`` of them are
    submitted at once from driver threads, so small tables fill executors that
    a large one leaves idle.  No data passes through the driver.
    """
    keys = distinct_rows(read_raw(spark, source_root, "snapshots"), "snapshots").select(*K)
    keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            parts = list(pool.map(lambda t: ingest_table(spark, source_root, target_root, t, keys), tables))
    finally:
        keys.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
