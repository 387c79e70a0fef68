from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.sources.telemetry import read_raw
from fleetlens.streaming import suppression, tables
from fleetlens.streaming.monitor import Monitor
from tests.conftest import rows_of


def folded(times, repeat):
    """The suppression rule over all times at once."""
    emitted = []
    for t in sorted(set(times)):
        if not emitted or t - emitted[-1] >= repeat:
            emitted.append(t)
    return emitted


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(-50, 400), max_size=8), max_size=8), st.integers(0, 60))
def test_history_equals_the_rule_for_any_order_and_split(batches, repeat):
    """Days hold the times of ten units here, so that chains cross many of them; each batch begins from stored bytes."""
    day, suppression.DAY = suppression.DAY, 10
    try:
        stored, changes = {}, {}
        for number, batch in enumerate(batches):
            history = suppression.History(stored, stored.__getitem__)
            for t, change in history.add(batch, repeat):
                changes[t] = changes.get(t, 0) + change
            stored |= {d: history.packed(d) for d in history.changed}
            seen = [t for b in batches[:number + 1] for t in b]
            assert sorted(t for t, n in changes.items() if n) == folded(seen, repeat)
            assert set(changes.values()) <= {0, 1}
    finally:
        suppression.DAY = day


def test_new_times_in_order_read_only_the_latest_day():
    history = suppression.History([], None)
    history.add(range(0, 5 * suppression.DAY, suppression.DAY // 50), 300_000_000)
    stored = {d: history.packed(d) for d in history.changed}
    read = []
    later = suppression.History(stored, lambda d: read.append(d) or stored[d])
    later.add([5 * suppression.DAY - 1], 300_000_000)
    assert read == [4] and later.changed == {4}


class StoredDays(dict):
    """A map state in memory that counts the values read and written."""

    calls = 0

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.calls += 1
        return self[key]

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_many_events_share_reads_and_writes_of_the_state():
    """Made-up events over two days in random order: each batch reads and writes a day once, whatever the number of events."""
    rnd, repeat, seen, changes = random.Random(4), 300_000_000, {}, {}
    part = suppression.RepeatFilter()
    part.state = StoredDays()
    for _ in range(4):
        rows = [Row(type="t", severity="s", message=m, details="{}", fingerprint=hashlib.sha256(m.encode()).hexdigest(),
                    t=rnd.randrange(suppression.DAY - 10**9, suppression.DAY + 10**9), repeat=repeat)
                for m in (f"m{rnd.randrange(200)}" for _ in range(600))]
        for row in rows:
            seen.setdefault(row.message, []).append(row.t)
        part.state.calls = 0
        for row in part.handleInputRows(("i", 0), iter(rows), None):
            changes[row.message, row.t] = changes.get((row.message, row.t), 0) + row.change
        assert part.state.calls <= 4
        assert {k for k, n in changes.items() if n} == {(m, t) for m, times in seen.items() for t in folded(times, repeat)}
        assert set(changes.values()) <= {0, 1}


def _arrive(monitor, pieces, src, numbers):
    for p in numbers:
        pieces.where(F.col("_piece") == p).drop("_piece").write.mode("append").parquet(src)
    monitor.catch_up(src, files_per_batch=2)


def test_monitor_over_arriving_snapshots_equals_backfill(spark, odd, tmp_path):
    """Snapshots arrive in four pieces, a late one and a repeated one among them; a new monitor goes on halfway."""
    src, work, log = (str(tmp_path / x) for x in ("src", "work", "log"))
    pieces = read_raw(spark, odd, "snapshots").coalesce(1).withColumn("_piece", F.pmod(F.xxhash64("snapshot_ts"), F.lit(4))).cache()
    _arrive(Monitor(spark, odd, work, log), pieces, src, (3, 2, 2))
    before = {name: os.path.getmtime(f"{log}/{name}") for name in os.listdir(log) if name.startswith("part-")}
    monitor = Monitor(spark, odd, work, log)
    _arrive(monitor, pieces, src, (0, 1))
    want = jobs.anomaly_log_frame(spark, odd)
    assert sorted(rows_of(monitor.current_log()), key=repr) == sorted(rows_of(want), key=repr)
    lines = []
    for name in os.listdir(log):
        if name.startswith("part-"):
            assert before.get(name) in (None, os.path.getmtime(f"{log}/{name}"))
            with open(f"{log}/{name}", encoding="utf-8") as file:
                lines += map(json.loads, file)
    assert before and all(isinstance(line["details"], dict) for line in lines)
    assert any(line.get("withdrawn") for line in lines)


def test_monitor_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "snapshots.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(f"{sf0001}/snapshots.parquet").repartition(2).write.parquet(str(tmp_path / "snapshots.parquet"))
    log = jobs.anomaly_monitor_stream(spark, str(tmp_path))
    assert log.count() == jobs.anomaly_log_frame(spark, sf0001).count() > 0


CHANGES = "op string, before struct<id: long>, after struct<id: long>, changed_at timestamp_ntz, change_id string, grp int"


@pytest.fixture
def changes():
    """Changes over three days in random order, some of them twice."""
    rnd, start = random.Random(5), dt.datetime(2026, 3, 2)
    rows = []
    for i in range(60):
        op = rnd.choice(["INSERT", "UPDATE", "DELETE"])
        before, after = (None if op == "INSERT" else (i,)), (None if op == "DELETE" else (i,))
        rows.append((op, before, after, start + dt.timedelta(minutes=rnd.randrange(4000)), f"c{i:02}", i % 3))
    rows += rnd.sample(rows, 15)
    rnd.shuffle(rows)
    return rows


def test_tables_kept_from_a_change_stream(spark, changes, tmp_path):
    initial = spark.createDataFrame([(0, 5), (1, None), (2, 0), (9, 7)], "id int, n long")
    schema = spark.createDataFrame([], CHANGES).schema
    src = str(tmp_path / "src")
    distinct = {r[4]: r for r in changes}.values()
    for number, part in enumerate((changes[:30], changes[30:])):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(src)
        trail = tables.AuditTrail(spark, str(tmp_path / "audit"), ["changed_at"], schema)
        counts = tables.CountTable(spark, str(tmp_path / "counts"), initial, "id", "n", "grp")
        assert number or (trail.current().count() == 0 and counts.current().count() == 4)
        for query in (trail.run(src, str(tmp_path / "audit_state"), files_per_batch=2),
                      counts.run(src, schema, str(tmp_path / "count_state"), files_per_batch=2)):
            query.processAllAvailable()
            query.stop()
    in_order = sorted(distinct, key=lambda r: (r[3], r[4]))
    assert sorted(map(tuple, trail.current().collect())) == [
        (i, (r[2] or r[1])[0], r[0], r[3]) for i, r in enumerate(in_order, 1)]
    delta = {g: sum({"INSERT": 1, "DELETE": -1}.get(r[0], 0) for r in distinct if r[5] == g) for g in range(3)}
    assert sorted(map(tuple, counts.current().collect())) == [(0, 5 + delta[0]), (1, delta[1]), (2, delta[2]), (9, 7)]
