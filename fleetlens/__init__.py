"""fleetlens: PostgreSQL fleet telemetry analytics on Apache Spark.

Snapshots of PostgreSQL statistics and catalog views, captured from many
servers over time, are analysed as Spark DataFrames: expensive statements,
table and cache health, unused and duplicate indexes, lock blocking, plan hot
spots, and a graded, de-duplicated anomaly log in batch or with Structured
Streaming.  Every telemetry row carries the snapshot key
``K = (instance_id, snapshot_ts)``; every join, grouping and top-k includes it.

Modules:

* :mod:`fleetlens.schemas` - declared schemas of the telemetry tables.
* :mod:`fleetlens.sources` - readers and writers (Parquet, JDBC, JSON sinks).
* :mod:`fleetlens.functions` - scalar Column expressions (percentages, sizes, grades).
* :mod:`fleetlens.operators` - DataFrame -> DataFrame reports, rules and history jobs.
* :mod:`fleetlens.plans` - analysis of captured query plans.
* :mod:`fleetlens.streaming` - Structured Streaming monitors.
* :mod:`fleetlens.jobs` - ready-made jobs that read a telemetry folder.
"""

SNAPSHOT_KEY = ("instance_id", "snapshot_ts")

__all__ = ["SNAPSHOT_KEY"]
