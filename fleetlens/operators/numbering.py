"""Consecutive numbering of rows in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: list[str], start: int | Column = 1, id_col: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Give rows consecutive ids ``start, start+1, ...`` in the given ascending order (NULLs last), without gaps.

    The rows are range-partitioned and sorted within partitions; each row's
    place inside its partition comes from ``monotonically_increasing_id`` and
    each partition's offset from a prefix sum over the per-partition counts
    (one row per partition, so that table is small by construction).  The
    numbered rows are checkpointed first so that recomputation cannot move
    a row between partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in order]
    tagged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    first = start if isinstance(start, Column) else F.lit(start)
    ident = (first + F.coalesce(F.col("_offset"), F.lit(0)) + local).cast("bigint")
    return numbered.select(ident.alias(id_col), *df.columns)
