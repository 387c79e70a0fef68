"""Anomaly rules, the severity gate, event fingerprints and the anomaly log.

Every rule says which rows of a report are anomalies and what event each gives:
``(instance_id, snapshot_ts, type, severity, message, details)``, where
``details`` is a JSON object string with a fixed key order per type.
:func:`detect_anomalies` finds the events of the eight rules for snapshots that
were collected without error; the gate, the
fingerprint and repeat suppression (:mod:`fleetlens.operators.suppression`)
turn them into the log that :func:`anomaly_log` assembles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.expressions import short_decimal_text, size_pretty, utc_date
from fleetlens.operators import locks, reports

K = ["instance_id", "snapshot_ts"]
EVENT_COLUMNS = K + ["type", "severity", "message", "details"]
LOG_COLUMNS = ["timestamp", "instance_id", "type", "severity", "message", "details"]


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; the defaults are those of the monitoring application."""

    long_query_seconds: int = 30
    lock_wait_seconds: int = 2
    dead_tuple_ratio_pct: float = 20.0
    min_dead_tuples: int = 100
    low_cache_hit_pct: float = 90.0
    min_cache_reads: int = 100
    unused_index_min_bytes: int = 10 * 1024 * 1024
    high_index_overhead_pct: float = 50.0


# Severity names and their levels; unknown names count as info.
SEVERITY_LEVELS = {"debug": 10, "info": 20, "warning": 30, "error": 40, "critical": 50}


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    second = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400)).cast("int")
    time = F.format_string("%02d:%02d:%02d.%06dZ", F.floor(second / 3600).cast("int"), F.floor(second / 60).cast("int") % 60,
                           second % 60, F.pmod(micros, F.lit(1_000_000)))
    return F.when(micros.isNotNull(), F.concat(utc_date(ts).cast("string"), F.lit("T"), time))


def num_text(x: Column | str) -> Column:
    """A percentage as printed in messages: shortest decimal with at least one fractional digit."""
    return short_decimal_text(x)


def details_json(*fields: tuple[str, Column | str]) -> Column:
    """A JSON object string with the given keys in order; NULL values are kept as ``null``."""
    cols = [(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class Rule:
    """When a row of a report is an anomaly, and the event that it then gives."""

    condition: Column
    event: Column


def _rule(type_: str, condition: Column, severity: Column | str, message: Column, details: Column) -> Rule:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return Rule(condition, F.struct(F.lit(type_).alias("type"), sev.alias("severity"), message.alias("message"),
                                    details.alias("details")))


def events_of(rows: DataFrame, *rules: Rule) -> DataFrame:
    """The events that all ``rules`` find in one pass over ``rows``.

    Exact repeats are removed after the rules have chosen the few rows that are
    anomalies, so the rows need no de-duplication before.
    """
    hits = rows.where(reduce(or_, (r.condition for r in rules))).distinct()
    found = F.filter(F.array(*[F.when(r.condition, r.event) for r in rules]), lambda e: e.isNotNull())
    return hits.select(*K, F.inline(found))


def blocked_query(lock_wait_seconds: int = 2) -> Rule:
    """Sessions blocked at least ``lock_wait_seconds``; critical from 5 s.  A NULL wait gives no event."""
    hits = F.col("wait_seconds") >= lock_wait_seconds
    msg = F.format_string("Query PID %d is blocked by PID %d for %ds", "blocked_pid", "blocking_pid", "wait_seconds")
    details = details_json(
        ("blocked_pid", "blocked_pid"), ("blocked_user", "blocked_user"), ("blocked_query", "blocked_query"),
        ("blocking_pid", "blocking_pid"), ("blocking_user", "blocking_user"), ("blocking_query", "blocking_query"),
        ("locktype", "locktype"), ("relation", "relation"), ("wait_seconds", "wait_seconds"))
    sev = F.when(F.col("wait_seconds") >= 5, "critical").otherwise("warning")
    return _rule("blocked_query", hits, sev, msg, details)


def long_running_query(long_query_seconds: int = 30) -> Rule:
    """Non-idle sessions running at least ``long_query_seconds`` (NULL duration counts as 0)."""
    d = F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("bigint")
    hits = d >= long_query_seconds
    msg = F.format_string("Query PID %d has been running for %ds", F.col("pid"), d)
    details = details_json(
        ("pid", "pid"), ("user", "usename"), ("application", "application_name"), ("state", "state"),
        ("wait_event_type", "wait_event_type"), ("wait_event", "wait_event"), ("query", "query"),
        ("query_start", iso_utc("query_start")), ("duration_seconds", d), ("client", "client_addr"))
    sev = F.when(d >= 1, "critical").otherwise("warning")
    return _rule("long_running_query", hits, sev, msg, details)


def dead_tuples(dead_tuple_ratio_pct: float = 20.0, min_dead_tuples: int = 100) -> Rule:
    """Tables whose rounded dead-tuple ratio and dead count both reach their thresholds."""
    hits = (F.col("dead_ratio_pct") >= dead_tuple_ratio_pct) & (F.col("n_dead_tup") >= min_dead_tuples)
    msg = F.concat(F.lit("Table "), F.col("schemaname"), F.lit("."), F.col("relname"), F.lit(" has "),
                   num_text("dead_ratio_pct"), F.lit("% dead tuples"))
    details = details_json(
        ("schema", "schemaname"), ("table", "relname"), ("live_tuples", "n_live_tup"),
        ("dead_tuples", "n_dead_tup"), ("dead_ratio_pct", "dead_ratio_pct"),
        ("last_vacuum", iso_utc("last_vacuum")), ("last_autovacuum", iso_utc("last_autovacuum")),
        ("last_analyze", iso_utc("last_analyze")), ("last_autoanalyze", iso_utc("last_autoanalyze")),
        ("total_size", size_pretty("total_size_bytes")), ("total_size_bytes", "total_size_bytes"))
    return _rule("dead_tuples", hits, "warning", msg, details)


def low_table_cache_hit(low_cache_hit_pct: float = 90.0, min_cache_reads: int = 100) -> Rule:
    """Tables with enough heap reads and a heap hit below the threshold; a 0 % hit fires."""
    reads = F.coalesce(F.col("heap_blks_read"), F.lit(0))
    hits = (reads >= min_cache_reads) & (F.col("cache_hit_pct") < low_cache_hit_pct)
    msg = F.concat(F.lit("Table "), F.col("relname"), F.lit(" heap cache hit is "), num_text("cache_hit_pct"),
                   F.lit("%"))
    details = details_json(("table", "relname"), ("heap_blocks_read", reads), ("heap_blocks_hit", "heap_blks_hit"),
                           ("cache_hit_pct", "cache_hit_pct"))
    return _rule("low_table_cache_hit", hits, "warning", msg, details)


def low_index_cache_hit(low_cache_hit_pct: float = 90.0, min_cache_reads: int = 100) -> Rule:
    """Tables with enough index reads and an index hit below the threshold."""
    reads = F.coalesce(F.col("idx_blks_read"), F.lit(0))
    hits = (reads >= min_cache_reads) & (F.col("idx_cache_hit_pct") < low_cache_hit_pct)
    msg = F.concat(F.lit("Table "), F.col("relname"), F.lit(" index cache hit is "), num_text("idx_cache_hit_pct"),
                   F.lit("%"))
    details = details_json(("table", "relname"), ("index_blocks_read", reads), ("index_blocks_hit", "idx_blks_hit"),
                           ("index_cache_hit_pct", "idx_cache_hit_pct"))
    return _rule("low_index_cache_hit", hits, "warning", msg, details)


def duplicate_indexes() -> Rule:
    """One warning per group of duplicate indexes."""
    msg = F.concat(F.lit("Table "), F.col("table_label"), F.lit(" has duplicate indexes"))
    details = details_json(("table", "table_label"), ("indexes", "indexes"), ("sizes", "sizes"),
                           ("size_bytes", "size_bytes"))
    return _rule("duplicate_indexes", F.lit(True), "warning", msg, details)


def unused_large_index(unused_index_min_bytes: int = 10 * 1024 * 1024) -> Rule:
    """Indexes never scanned and at least ``unused_index_min_bytes`` large (info)."""
    hits = (F.col("idx_scan") == 0) & (F.col("index_size_bytes") >= unused_index_min_bytes)
    msg = F.concat(F.lit("Index "), F.col("indexrelname"), F.lit(" on "), F.col("schemaname"), F.lit("."),
                   F.col("relname"), F.lit(" has no scans"))
    details = details_json(("schema", "schemaname"), ("table", "relname"), ("index", "indexrelname"),
                           ("scans", "idx_scan"), ("size", "index_size"), ("size_bytes", "index_size_bytes"))
    return _rule("unused_large_index", hits, "info", msg, details)


def high_index_overhead(high_index_overhead_pct: float = 50.0) -> Rule:
    """Tables whose index overhead (rounded to one decimal) reaches the threshold (info)."""
    hits = F.col("index_overhead_pct") >= high_index_overhead_pct
    msg = F.concat(F.lit("Table "), F.col("schemaname"), F.lit("."), F.col("relname"), F.lit(" has "),
                   num_text("index_overhead_pct"), F.lit("% index overhead"))
    details = details_json(
        ("schema", "schemaname"), ("table", "relname"), ("table_size", "table_size"),
        ("table_size_bytes", "table_size_bytes"), ("indexes_size", "indexes_size"),
        ("indexes_size_bytes", "indexes_size_bytes"), ("total_size", "total_size"),
        ("total_size_bytes", "total_size_bytes"), ("index_overhead_pct", "index_overhead_pct"))
    return _rule("high_index_overhead", hits, "info", msg, details)


def collected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot keys whose poll succeeded."""
    return snapshots.where(F.col("error").isNull()).select(*K)


def detect_anomalies(table: Callable[[str], DataFrame], thresholds: Thresholds = Thresholds()) -> DataFrame:
    """All events of the eight rules, restricted to successfully collected snapshots.

    ``table`` gives the telemetry tables by name; they may hold exact repeats.
    Rules over the same table share one scan.  The events are far fewer than
    the captures they come from, so the restriction is a single semi-join
    applied after the union.
    """
    th = thresholds
    snapshots, activity = table("snapshots"), table("activity")
    events = [
        events_of(locks.blocking_pairs(table("locks"), activity), blocked_query(th.lock_wait_seconds)),
        events_of(reports.active_queries(activity, snapshots), long_running_query(th.long_query_seconds)),
        events_of(reports.table_state(table("table_stats")), dead_tuples(th.dead_tuple_ratio_pct, th.min_dead_tuples),
                  high_index_overhead(th.high_index_overhead_pct)),
        events_of(reports.cache_hit(table("table_io")), low_table_cache_hit(th.low_cache_hit_pct, th.min_cache_reads),
                  low_index_cache_hit(th.low_cache_hit_pct, th.min_cache_reads)),
        events_of(reports.duplicate_indexes(table("index_defs")), duplicate_indexes()),
        events_of(reports.index_usage(table("index_stats")), unused_large_index(th.unused_index_min_bytes)),
    ]
    return reduce(DataFrame.unionByName, events).join(collected_snapshots(snapshots), K, "left_semi")


def severity_level(severity: Column | str) -> Column:
    """Numeric level of a severity name, case-insensitive; unknown or NULL names count as info."""
    s = F.lower(F.col(severity) if isinstance(severity, str) else severity)
    out = None
    for name, level in SEVERITY_LEVELS.items():
        out = F.when(s == name, level) if out is None else out.when(s == name, level)
    return out.otherwise(SEVERITY_LEVELS["info"])


def gate_severity(events: DataFrame, minimum: str = "warning") -> DataFrame:
    """Keep events at or above ``minimum``; by default info events are dropped."""
    floor = SEVERITY_LEVELS.get(str(minimum).lower(), SEVERITY_LEVELS["info"])
    return events.where(severity_level("severity") >= floor)


def canonical_details(details: Column | str) -> Column:
    """``details`` re-serialised with keys in sorted order, so key order never changes identity.

    Parsing into a VARIANT sorts object keys; text that is not JSON is kept as is.
    """
    d = F.col(details) if isinstance(details, str) else details
    return F.coalesce(F.to_json(F.try_parse_json(d)), d)


def fingerprint(type_: Column | str = "type", severity: Column | str = "severity",
                message: Column | str = "message", details: Column | str = "details") -> Column:
    """SHA-256 identity of an event's content; the instance and time do not take part."""
    c = [F.col(x) if isinstance(x, str) else x for x in (type_, severity, message)]
    content = F.to_json(F.struct(c[0].alias("t"), c[1].alias("s"), c[2].alias("m"),
                                 canonical_details(details).alias("d")), {"ignoreNullFields": "false"})
    return F.sha2(content, 256)


def with_fingerprint(events: DataFrame) -> DataFrame:
    return events.withColumn("fingerprint", fingerprint())


def monitoring_errors(snapshots: DataFrame) -> DataFrame:
    """One error event per failed poll; these bypass the gate and repeat suppression."""
    failed = snapshots.where(F.col("error").isNotNull())
    return failed.select(*K, F.lit("monitoring_error").alias("type"), F.lit("error").alias("severity"),
                         F.col("error").alias("message"), F.lit("{}").alias("details"))


def anomaly_log(suppressed: DataFrame, errors: DataFrame) -> DataFrame:
    """Log lines: suppressed rule events plus every poll error, stamped with the snapshot time."""
    lines = suppressed.select(*EVENT_COLUMNS).unionByName(errors.select(*EVENT_COLUMNS))
    return lines.select(F.col("snapshot_ts").alias("timestamp"), "instance_id", "type", "severity", "message",
                        "details")


def log_line_json(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON text per log line: ISO-8601 UTC timestamp with microseconds, details nested as an object.

    The details text of a rule is spliced in unchanged, so its key order and
    number formatting stay as the rule wrote them; text that is not a JSON
    object is written as a JSON string instead.
    """
    head = F.to_json(F.struct(
        iso_utc("timestamp").alias("timestamp"), F.col("instance_id"), F.col("type"), F.col("severity"),
        F.col("message")), {"ignoreNullFields": "false"})
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("details")).startswith("OBJECT"), F.lit(False))
    quoted = F.regexp_extract(F.to_json(F.struct(F.col("details").alias("v")), {"ignoreNullFields": "false"}),
                              r'^\{"v":(.*)\}$', 1)
    body = F.when(is_object, F.col("details")).otherwise(quoted)
    line = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"details":'), body, F.lit("}"))
    return log.withColumn("_head", head).select(line.alias("value"), *keep)


def daily_counts(log: DataFrame) -> DataFrame:
    """Log lines per instance, UTC day, type and severity."""
    return log.groupBy("instance_id", utc_date("timestamp").alias("day"), "type", "severity") \
        .agg(F.count(F.lit(1)).alias("events"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per instance: last poll, last successful poll, poll and failure counts.

    Only maxima and distinct counts are taken, so exact repeated rows need not
    be removed first.
    """
    ok = F.col("error").isNull()
    return snapshots.groupBy("instance_id").agg(
        F.max("snapshot_ts").alias("last_ts"),
        F.max(F.when(ok, F.col("snapshot_ts"))).alias("last_ok_ts"),
        F.countDistinct("snapshot_ts").alias("polls"),
        F.countDistinct(F.when(~ok, F.col("snapshot_ts"))).alias("failed_polls"),
    )


def instance_scorecard(latest: DataFrame, log: DataFrame) -> DataFrame:
    """Poll counts and the last good poll per instance, with logged lines by severity."""
    per_sev = log.groupBy("instance_id").agg(
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "warning").alias("warning"),
        F.count_if(F.col("severity") == "error").alias("error"),
    )
    out = latest.join(per_sev, "instance_id", "left")
    return out.select("instance_id", "polls", "failed_polls", "last_ok_ts",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("critical", "warning", "error")])
