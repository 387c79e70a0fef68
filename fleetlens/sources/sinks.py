"""Writers for reports, the anomaly log and appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS, "encoding": "UTF-8"}


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as JSON lines: NULL fields kept, timestamps ISO-8601 with microseconds.

    By default an existing folder is an error; pass ``mode="overwrite"`` to replace it.
    """
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report` back with its schema."""
    return spark.read.schema(schema).options(timestampFormat=ISO_MICROS).json(path)


LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("instance_id", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("details", T.StringType()),
])


def write_anomaly_log(log: DataFrame, path: str) -> None:
    """Append log lines as UTF-8 JSON objects, one per line, with ``details`` nested as an object.

    Non-ASCII text is written as is; the timestamp is ISO-8601 UTC with
    microseconds.  Appending adds new files and never rewrites old ones; lines
    that the log already has are left out, so a repeated run adds nothing.
    """
    from fleetlens.operators.anomalies import log_line_json

    lines = log_line_json(log).toDF("value")
    spark = log.sparkSession
    if table_exists(spark, path):
        lines = lines.join(spark.read.text(path), "value", "left_anti")
    lines.write.mode("append").text(path)


def read_anomaly_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log folder back; ``details`` comes back as the JSON text of the nested object."""
    return spark.read.schema(LOG_SCHEMA).options(timestampFormat=ISO_MICROS).json(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if it is not there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Bulk-append rows to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_documents(df: DataFrame, path: str, names: list[str], text: str = "document") -> None:
    """Write one UTF-8 text file for each row, in a folder named by its ``names``."""
    df.select(*names, text).write.partitionBy(*names).text(path)
