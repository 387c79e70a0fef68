"""Scanning stored telemetry captures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import DEDUP_KEYS, schema_of


def table_path(root: str, table: str) -> str:
    """Location of one telemetry table below ``root``: ``<root>/<table>.parquet``.

    The path may be a single Parquet file or a folder of files (for example one
    partitioned by snapshot date, as written by the ingest job).
    """
    return os.path.join(root, f"{table}.parquet")


SNAPSHOT_DATE = "snapshot_date"


def read_raw(spark: SparkSession, root: str, table: str, since=None, until=None) -> DataFrame:
    """All rows of one table as uploaded, repeats included, with the declared schema.

    ``since`` and ``until`` (timestamps, inclusive) restrict ``snapshot_ts``;
    the bounds reach the Parquet scan, and on tables partitioned by
    ``snapshot_date`` (as the ingest job writes them) whole days are pruned.
    """
    schema = schema_of(table)
    df = spark.read.schema(schema).parquet(table_path(root, table))
    ts = F.col("snapshot_ts")
    if since is not None:
        df = df.where(ts >= F.lit(since))
        if SNAPSHOT_DATE in df.columns:
            df = df.where(F.col(SNAPSHOT_DATE) >= F.to_date(F.lit(since)))
    if until is not None:
        df = df.where(ts <= F.lit(until))
        if SNAPSHOT_DATE in df.columns:
            df = df.where(F.col(SNAPSHOT_DATE) <= F.to_date(F.lit(until)))
    return df.select(*schema.fieldNames())


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop exact repeated rows of a telemetry table.

    A full-row ``distinct()`` is planned as a hash aggregate with partial
    (map-side) aggregation, so each task drops the repeats it holds before the
    shuffle.  ``dropDuplicates`` on the key columns would give the same rows
    (rows equal on :data:`~fleetlens.schemas.DEDUP_KEYS` are copies), but it
    carries the other columns through ``first()``, which forces a sort-based
    aggregate for string and array columns and measured two to three times
    slower.
    """
    return df.distinct()


def read_telemetry(spark: SparkSession, root: str, table: str, deduplicate: bool = True) -> DataFrame:
    """Scan a telemetry table with its declared schema, exact repeats removed.

    Every operator in :mod:`fleetlens.operators` assumes its inputs hold no
    exact repeats; pass ``deduplicate=False`` for tables already cleaned by
    :func:`fleetlens.sources.ingest.ingest_snapshots`.
    """
    df = read_raw(spark, root, table)
    return distinct_rows(df, table) if deduplicate else df


class Telemetry:
    """Lazy accessor for the telemetry tables stored below one folder.

    Optionally only rows within a time window, or of the snapshots in ``polls``.
    """

    def __init__(self, spark: SparkSession, root: str, deduplicate: bool = True, since=None, until=None,
                 polls: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.deduplicate = deduplicate
        self.since, self.until = since, until
        self.polls = polls

    def __getitem__(self, table: str) -> DataFrame:
        df = self.raw(table)
        return distinct_rows(df, table) if self.deduplicate else df

    def raw(self, table: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, table, self.since, self.until)
        return rows if self.polls is None else rows.join(self.polls, ["instance_id", "snapshot_ts"], "left_semi")

    def columns(self, table: str, *cols: str) -> DataFrame:
        """Distinct rows of only the key columns and ``cols``.

        Rows equal on the key are copies, so this gives the same rows as
        removing repeats first and projecting after, but the scan reads and the
        shuffle carries only these columns (long statement texts stay behind).
        """
        keys = [k for k in DEDUP_KEYS[table]] or schema_of(table).fieldNames()
        wanted = keys + [c for c in cols if c not in keys]
        return self.raw(table).select(*wanted).distinct()
