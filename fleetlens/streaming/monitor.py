"""The continuous anomaly monitor, as two streaming queries.

Snapshot rows arrive as files; the collector writes a snapshot's ``snapshots``
row after the other tables, so a key is analysed once its ``snapshots`` row
has arrived.

1. The *analysis* takes the snapshot keys of a micro-batch, reads the other
   tables' rows for just those keys (the batch's time range is pushed down to
   the Parquet scan, then a semi join keeps the keys), runs the eight rules and
   the severity gate, and appends the events and the poll errors to a folder.
   A batch that runs again after a failure appends them again.
2. The *log* reads that folder as a stream, removes repeats of events, also
   those that were appended twice, with Spark's keyed state, and appends lines
   of UTF-8 JSON.  Poll errors are never suppressed.

A late snapshot can turn a line into a repeat.  The log then gets one more line,
equal to the first but with ``"withdrawn": true``; no file is written again.
:meth:`Monitor.current_log` has the lines that still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import anomalies
from fleetlens.schemas import schema_of
from fleetlens.sources import sinks
from fleetlens.sources.telemetry import Telemetry
from fleetlens.streaming.suppression import EVENT_SCHEMA, emission_changes, remaining_events, use_keyed_state

K = ["instance_id", "snapshot_ts"]


def batch_events(spark: SparkSession, root: str, snapshots: DataFrame,
                 thresholds: anomalies.Thresholds, minimum: str) -> DataFrame:
    """Gated rule events and poll errors for the snapshot rows of one micro-batch."""
    span = snapshots.agg(F.min("snapshot_ts").alias("lo"), F.max("snapshot_ts").alias("hi")).first()
    arrived = Telemetry(spark, root, since=span["lo"], until=span["hi"], polls=snapshots.select(*K))
    events = anomalies.detect_anomalies(lambda name: snapshots if name == "snapshots" else arrived.raw(name), thresholds)
    return anomalies.gate_severity(events, minimum).unionByName(anomalies.monitoring_errors(snapshots))


class Monitor:
    """One anomaly monitor: the telemetry it reads, its working folder and its log folder.

    Everything a restart needs lies below ``work_dir`` (checkpoints and found
    events) and ``log_dir``; start a monitor with the same folders to go on.
    """

    def __init__(self, spark: SparkSession, telemetry_root: str, work_dir: str, log_dir: str,
                 thresholds: anomalies.Thresholds = anomalies.Thresholds(), minimum: str = "warning",
                 repeat_seconds: float = 300):
        self.spark = spark
        self.root = telemetry_root
        self.work_dir = work_dir.rstrip("/")
        self.log_dir = log_dir.rstrip("/")
        self.thresholds = thresholds
        self.minimum = minimum
        self.repeat_seconds = repeat_seconds

    def _analyse(self, snapshots: DataFrame, _: int) -> None:
        if not snapshots.isEmpty():
            batch_events(self.spark, self.root, snapshots, self.thresholds, self.minimum) \
                .write.mode("append").parquet(f"{self.work_dir}/events")

    def start_analysis(self, snapshot_source: str, files_per_batch: int | None = None, glob: str | None = None,
                       **trigger) -> StreamingQuery:
        """Analyse the snapshot files that arrive in ``snapshot_source``; ``trigger`` as in ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(schema_of("snapshots"))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        writer = reader.parquet(snapshot_source).writeStream.foreachBatch(self._analyse)
        return _started(writer, f"{self.work_dir}/analysis", trigger)

    def start_log(self, **trigger) -> StreamingQuery:
        """Write the log lines of the events that the analysis finds."""
        use_keyed_state(self.spark)
        sinks.create_folder(self.spark, f"{self.work_dir}/events")
        events = self.spark.readStream.schema(EVENT_SCHEMA).parquet(f"{self.work_dir}/events")
        changes = emission_changes(events, self.repeat_seconds, never_suppressed=("monitoring_error",))
        lines = anomalies.log_line_json(changes.withColumnRenamed("snapshot_ts", "timestamp"), ("change",))
        withdrawn = F.concat(F.expr("substring(value, 1, length(value) - 1)"), F.lit(',"withdrawn":true}'))
        writer = lines.select(F.when(F.col("change") > 0, F.col("value")).otherwise(withdrawn).alias("value")) \
            .writeStream.format("text").option("path", self.log_dir)
        return _started(writer, f"{self.work_dir}/log", trigger)

    def catch_up(self, snapshot_source: str, **options) -> None:
        """Analyse and log all snapshots that have arrived so far, then stop."""
        self.start_analysis(snapshot_source, availableNow=True, **options).awaitTermination()
        self.start_log(availableNow=True).awaitTermination()

    def current_log(self) -> DataFrame:
        """The log lines that are not withdrawn."""
        schema = T.StructType([*sinks.LOG_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())])
        change = F.when(F.col("withdrawn"), -1).otherwise(1)
        lines = sinks.read_report(self.spark, self.log_dir, schema)
        return remaining_events(lines.withColumnRenamed("timestamp", "snapshot_ts").withColumn("change", change)) \
            .withColumnRenamed("snapshot_ts", "timestamp").select(*sinks.LOG_SCHEMA.fieldNames())


def _started(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
