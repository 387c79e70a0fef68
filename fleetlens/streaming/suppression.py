"""Repeat suppression kept across micro-batches, with arrival in any order.

Late events can arrive days after newer ones, and a late event can change
which later events are repeats.  So the stream does not write the events that
remain, but changes to them: a row with ``change`` 1 adds an event and one with
-1 withdraws it again.  Rows are only ever appended; :func:`remaining_events`
sums them up.

Spark's keyed state holds the times of each event (instance and content) by
day, with a mark for those that were emitted.  Most events are new or come
seldom, so a key of the state is not one event but a part of an instance's, and
each of its days is read and written once a micro-batch.  New times are put in place, and
the rule (see :mod:`fleetlens.operators.suppression`) runs again from the last
emission before them until it meets an emission that it also made before: from
there on nothing changes.  Events that come in order touch their latest day
alone.  A time that arrives again changes nothing, so a source may deliver rows
twice.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fleetlens.operators.anomalies import EVENT_COLUMNS, fingerprint
from fleetlens.operators.suppression import KEY

EVENT_SCHEMA = T.StructType([
    T.StructField("instance_id", T.StringType()), T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("details", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("change", T.IntegerType())])
CONTENT = ["type", "severity", "message", "details"]
DAY = 86_400_000_000
#: Parts in which the state keeps the events of an instance.  A checkpoint can only be read with the number it was written with.
PARTS = 4


class History:
    """Times of one event by day, each with a mark for an emission, read from and written to a store of bytes.

    ``read(day)`` gives a day's bytes, and :attr:`changed` names the days to write back.
    """

    def __init__(self, days: Iterable[int], read):
        self.days = sorted(days)
        self.read = read
        self.times: dict[int, list[int]] = {}
        self.emitted: dict[int, set[int]] = {}
        self.changed: set[int] = set()

    def load(self, day: int) -> tuple[list[int], set[int]]:
        if day not in self.times:
            known = np.frombuffer(self.read(day), np.int64) if day in self.days else np.empty(0, np.int64)
            self.times[day] = (known >> 1).tolist()
            self.emitted[day] = set((known[known & 1 == 1] >> 1).tolist())
        return self.times[day], self.emitted[day]

    def packed(self, day: int) -> bytes:
        times, emitted = self.load(day)
        return np.array([t << 1 | (t in emitted) for t in times], np.int64).tobytes()

    def add(self, times: Iterable[int], repeat: int) -> list[tuple[int, int]]:
        """Put new times in place; returns ``(time, change)`` for every emission that this adds or withdraws."""
        fresh = []
        for t in sorted(set(times)):
            known, _ = self.load(t // DAY)
            at = bisect_left(known, t)
            if at == len(known) or known[at] != t:
                known.insert(at, t)
                fresh.append(t)
                self.changed.add(t // DAY)
                if t // DAY not in self.days:
                    insort(self.days, t // DAY)
        return self._emit_again(fresh[0], fresh[-1], repeat) if fresh else []

    def _emit_again(self, first: int, last_new: int, repeat: int) -> list[tuple[int, int]]:
        last, changes = self._last_emission(first, repeat), []
        for day in self.days[bisect_left(self.days, first // DAY):]:
            # an emission that was withdrawn after the last one came less than a repeat time after it
            if last is not None and day * DAY > max(last_new, last + 2 * repeat):
                return changes
            times, emitted = self.load(day)
            for t in times[bisect_left(times, first):]:
                emits = last is None or t - last >= repeat
                if emits != (t in emitted):
                    changes.append((t, 1 if emits else -1))
                    emitted.symmetric_difference_update([t])
                    self.changed.add(day)
                elif emits and t > last_new:
                    return changes
                if emits:
                    last = t
        return changes

    def _last_emission(self, before: int, repeat: int) -> int | None:
        """The last emission before a time, if it may be close enough to make that time a repeat."""
        for day in reversed(self.days[bisect_left(self.days, (before - repeat) // DAY):bisect_left(self.days, before // DAY + 1)]):
            earlier = [t for t in self.load(day)[1] if t < before]
            if earlier:
                return max(earlier)
        return None


def packed_events(times: dict[bytes, bytes]) -> tuple[bytes, bytes, bytes]:
    """The times of many events as three values: the digests of the events, the length of each one's times, and these."""
    return b"".join(times), np.array([len(t) for t in times.values()], np.int64).tobytes(), b"".join(times.values())


def unpacked_events(digests: bytes, lengths: bytes, times: bytes) -> dict[bytes, bytes]:
    stops = np.cumsum(np.frombuffer(lengths, np.int64)).tolist()
    return {digests[32 * i:32 * i + 32]: times[start:stop] for i, (start, stop) in enumerate(zip([0, *stops], stops))}


class RepeatFilter(StatefulProcessor):
    """The changes to the remaining events of one part of an instance's."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getMapState("times", "day long", "digests binary, lengths binary, times binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        contents, new = {}, defaultdict(list)
        for row in rows:
            contents.setdefault(row.fingerprint, row)
            new[row.fingerprint].append(row.t)
        days = sorted(d[0] for d in self.state.keys()) if self.state.exists() else []
        stored: dict[int, dict[bytes, bytes]] = {}
        changed = set()

        def events_of(day: int) -> dict[bytes, bytes]:
            if day not in stored:
                stored[day] = unpacked_events(*self.state.getValue((day,))) if day in days else {}
            return stored[day]

        for event, times in new.items():
            digest, row = bytes.fromhex(event), contents[event]
            history = History(days, lambda day: events_of(day).get(digest, b""))
            for t, change in history.add(times, row.repeat):
                yield Row(instance_id=key[0], t=t, **{c: row[c] for c in CONTENT}, change=change)
            for day in history.changed:
                events_of(day)[digest] = history.packed(day)
            changed |= history.changed
        for day in changed:
            self.state.updateValue((day,), packed_events(stored[day]))

    def close(self) -> None:
        pass


def emission_changes(events: DataFrame, repeat_seconds: float = 300, never_suppressed: tuple[str, ...] = ()) -> DataFrame:
    """Changes to the remaining events of a stream of ``events``; types in ``never_suppressed`` always remain."""
    repeat = F.when(F.col("type").isin(*never_suppressed), 0).otherwise(int(round(repeat_seconds * 1_000_000)))
    keyed = events.select(*EVENT_COLUMNS, fingerprint().alias("fingerprint"), F.unix_micros("snapshot_ts").alias("t"),
                          repeat.cast("long").alias("repeat")).drop("snapshot_ts") \
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.lit(PARTS)))
    fields = "instance_id string, t long, type string, severity string, message string, details string, change int"
    return keyed.groupBy("instance_id", "part").transformWithState(RepeatFilter(), fields, "Append", "None") \
        .select("instance_id", F.timestamp_micros("t").alias("snapshot_ts"), *CONTENT, "change")


def remaining_events(changes: DataFrame) -> DataFrame:
    """The events that are not withdrawn."""
    added = F.max(F.when(F.col("change") > 0, F.struct(*CONTENT))).alias("content")
    return changes.withColumn("fingerprint", fingerprint()).groupBy(*KEY, "snapshot_ts") \
        .agg(added, F.sum("change").alias("n")).where("n > 0").select("instance_id", "snapshot_ts", "content.*")


def use_keyed_state(spark: SparkSession) -> None:
    """Keep the state of streams in RocksDB, as Spark's keyed state needs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_suppression_stream(spark: SparkSession, source_dir: str, changes_dir: str, checkpoint_dir: str,
                           repeat_seconds: float = 300, files_per_batch: int | None = None) -> StreamingQuery:
    """Start a query that writes the :func:`emission_changes` of event files arriving in ``source_dir``.

    The remaining events are ``remaining_events(spark.read.schema(CHANGE_SCHEMA).parquet(changes_dir))``.
    """
    use_keyed_state(spark)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return emission_changes(reader.parquet(source_dir), repeat_seconds).writeStream \
        .option("checkpointLocation", checkpoint_dir).format("parquet").start(changes_dir)
