"""Streaming upkeep of maintained tables: the audit trail and per-program counts.

Each change has a ``change_id``.  Spark's streaming de-duplication keeps the
ids it has seen in its state, so a change that arrives again, in the same or in
a later micro-batch, is not applied again.  Both tables are only appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import maintenance
from fleetlens.sources.sinks import table_exists
from fleetlens.streaming.suppression import use_keyed_state


def new_changes(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The stream of change files arriving in ``source_dir``, each change once."""
    use_keyed_state(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).dropDuplicates(["change_id"])


class AuditTrail:
    """Audit rows with serial ids in change order, kept up to date from a change stream.

    The changes are stored by time range, an hour by default.  The id of a row
    is the number of rows in all ranges before its own, plus its place in its
    range.  So a change that comes late takes its place there: later ids move
    up by the new count of that one range, and no stored row is written again.
    """

    def __init__(self, spark: SparkSession, root: str, order: list[str], change_schema: T.StructType,
                 key: str = "id", subject: str = "employee_id", unit: str = "hour"):
        self.spark = spark
        self.root = root
        self.order = [*dict.fromkeys(["changed_at", *order, "change_id"])]
        self.change_schema = change_schema
        self.key = key
        self.subject = subject
        self.unit = unit
        self.schema = T.StructType([T.StructField(subject, T.LongType()), T.StructField("operation", T.StringType()),
                                    *[change_schema[c] for c in self.order], T.StructField("day", T.DateType())])

    def run(self, source_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Start to add the changes that arrive in ``source_dir``."""
        changes = new_changes(self.spark, source_dir, self.change_schema, files_per_batch)
        rows = maintenance.audit_rows(changes, self.key).select(
            F.col("_changed").cast("bigint").alias(self.subject), F.col("op").alias("operation"), *self.order,
            F.to_date("changed_at").alias("day"))
        return rows.writeStream.option("checkpointLocation", checkpoint_dir).partitionBy("day").format("parquet").start(self.root)

    def current(self) -> DataFrame:
        """``id``, the changed key, ``operation`` and ``changed_at`` of every change so far."""
        if not table_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema).select(
                F.lit(0).cast("bigint").alias("id"), self.subject, "operation", "changed_at")
        rows = self.spark.read.schema(self.schema).parquet(self.root) \
            .withColumn("range", F.coalesce(F.unix_micros(F.date_trunc(self.unit, "changed_at").cast("timestamp")),
                                            F.lit(2**63 - 1)))
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n")) \
            .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
        place = F.row_number().over(Window.partitionBy("range").orderBy(*[F.col(c).asc_nulls_last() for c in self.order]))
        return rows.withColumn("place", place).join(offsets, "range") \
            .select((F.col("offset") + F.col("place")).alias("id"), self.subject, "operation", "changed_at")


class CountTable:
    """A table of per-key counts kept in step with inserts and deletes from a change stream.

    Spark's state holds the sum of all deltas of each key.  A micro-batch
    appends the new sums of the keys that it touched, with its number; the
    latest one of a key counts.  A batch that runs again after a failure
    appends the same sums once more, which changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, key: str, count_col: str, group_key: str):
        self.spark = spark
        self.root = root
        self.initial = initial
        self.key, self.count_col, self.group_key = key, count_col, group_key

    def run(self, source_dir: str, schema: T.StructType, checkpoint_dir: str,
            files_per_batch: int | None = None) -> StreamingQuery:
        """Start to apply the changes that arrive in ``source_dir``."""
        deltas = maintenance.count_deltas(new_changes(self.spark, source_dir, schema, files_per_batch), self.group_key)
        return deltas.writeStream.option("checkpointLocation", checkpoint_dir).outputMode("update").foreachBatch(
            lambda sums, number: sums.withColumn("batch", F.lit(number)).write.mode("append").parquet(self.root)).start()

    def current(self) -> DataFrame:
        """The table with all changes so far."""
        if not table_exists(self.spark, self.root):
            return self.initial
        sums = self.spark.read.parquet(self.root).groupBy(self.group_key).agg(F.max_by("delta", "batch").alias("delta"))
        return maintenance.apply_count_deltas(self.initial, sums, self.key, self.count_col, self.group_key)
