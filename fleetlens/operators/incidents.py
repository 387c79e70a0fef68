"""Incidents: runs of consecutive polls that report the same problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.anomalies import K, collected_snapshots, severity_level
from fleetlens.operators.numbering import number_in_order

PROBLEM = ["instance_id", "type", "subject"]
_SUBJECT_FIELDS = "blocked_pid string, pid string, schema string, table string"


def event_subject(type_: Column | str = "type", details: Column | str = "details") -> Column:
    """What an event is about: the blocked or running session, else the table with its schema if known."""
    t = F.col(type_) if isinstance(type_, str) else type_
    d = F.from_json(details, _SUBJECT_FIELDS)
    table = F.when(d["schema"].isNull(), d["table"]).otherwise(F.concat(d["schema"], F.lit("."), d["table"]))
    return F.when(t == "blocked_query", d["blocked_pid"]).when(t == "long_running_query", d["pid"]).otherwise(table)


def anomaly_incidents(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per longest run of consecutive successful polls with an event of the same problem.

    A problem is an instance, event type and subject.  A poll without such an
    event ends the run; failed polls do not count.  The polls of all
    instances are numbered in one global order, so neighbours of one instance
    have neighbouring numbers and no task holds all polls of an instance.
    """
    polls = number_in_order(collected_snapshots(snapshots).distinct(), K, id_col="poll")
    last = polls.groupBy("instance_id").agg(F.max("poll").alias("last_poll"))
    level = F.struct(severity_level("severity").alias("level"), "severity")
    seen = events.select(*K, "type", event_subject().alias("subject"), level.alias("worst")) \
        .groupBy(*K, "type", "subject").agg(F.max("worst").alias("worst")).join(polls, K)
    place = F.row_number().over(Window.partitionBy(*PROBLEM).orderBy("poll"))
    runs = seen.withColumn("run", F.col("poll") - place).groupBy(*PROBLEM, "run").agg(
        F.min("snapshot_ts").alias("started_at"), F.max("snapshot_ts").alias("last_seen_at"),
        F.count(F.lit(1)).alias("polls"), F.max("worst").alias("worst"), F.max("poll").alias("poll"))
    return runs.join(last, "instance_id").select(
        *PROBLEM, "started_at", "last_seen_at", "polls", F.col("worst.severity").alias("severity"),
        (F.col("poll") == F.col("last_poll")).alias("is_open"))
