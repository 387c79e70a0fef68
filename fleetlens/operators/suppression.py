"""Repeat suppression of anomaly events over stored history.

Rule: per instance and event content, visit the distinct snapshot times in
ascending order and emit at ``t`` when nothing was emitted yet or when
``t - last_emission >= repeat``.  Suppressed events do not move the clock,
so times 0, 200, 300, 400, 599, 600 (repeat 300) emit 0, 300 and 600.

The rule is a chain: after an emission at ``t`` the next one is
``next(t)``, the first event time at or after ``t + repeat``.  The emitted
times of a key are therefore the chain that starts at its first time.  A
naive fold would visit one key's whole history in one task, and a single
busy key (say, one unchanged warning repeated by an instance that polls
every second) can hold a large share of all events.  Instead:

1. ``next(t)`` is found without a per-key sort of raw events: times are cut
   into buckets of width ``repeat``; ``next(t)`` lies in bucket
   ``b(t) + 1`` if that bucket holds a time ``>= t + repeat``, else it is the
   first time of a later non-empty bucket.  The first lookup is a running
   window inside one ``(key, bucket)``; the second a ``lead`` over one row
   per non-empty bucket of a key (pre-aggregated, at most span/repeat rows).
2. An event without another one in the ``repeat`` before it is always emitted,
   whatever came earlier.  A history is cut there, and most stretches between
   two cuts are done with that.
3. Longer stretches are split into parts of a fixed length in time.  A part is
   small enough to follow all chains through it at once, which leaves one leap
   from each event to the first emission after its part.
4. The leaps are followed by pointer doubling: with ``J_k(t) = leap^(2^k)(t)``
   the set of reached events doubles each round, ``S <- S ∪ J_k(S)``, and
   ``J_{k+1} = J_k ∘ J_k``.  Every step is an equi-join on ``(key, time)``, spread
   over the cluster by time, and the number of rounds is the logarithm of the
   number of parts in a stretch.  What is reached shows where the chain enters
   each part, and so all of its emissions there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fleetlens.functions.expressions import idiv
from fleetlens.operators.anomalies import EVENT_COLUMNS, fingerprint

KEY = ["instance_id", "fingerprint"]

#: Length of a part of a history, as a multiple of ``repeat``: about three days for 300 seconds.
PART_REPEATS = 1000


def next_emission_links(times: DataFrame, repeat_micros: int) -> DataFrame:
    """For distinct ``(instance_id, fingerprint, t)``: ``nxt`` and ``starts``.

    ``nxt`` is the first ``t' >= t + repeat`` of the key, or NULL.  ``starts``
    says that the key has no time in the ``repeat`` before ``t``.
    """
    r = F.lit(repeat_micros)
    base = times.withColumn("b", idiv(F.col("t"), r))
    reals = base.select(*KEY, F.col("b").alias("bucket"), F.col("t").alias("time"), F.lit(0).alias("probe"),
                        F.lit(None).cast("bigint").alias("src"))
    probes = base.select(*KEY, (F.col("b") + 1).alias("bucket"), (F.col("t") + r).alias("time"),
                         F.lit(1).alias("probe"), F.col("t").alias("src"))
    w = Window.partitionBy(*KEY, "bucket").orderBy(F.col("time").desc(), F.col("probe").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = reals.unionByName(probes) \
        .withColumn("cand", F.last(F.when(F.col("probe") == 0, F.col("time")), ignorenulls=True).over(w)) \
        .where(F.col("probe") == 1) \
        .select(*KEY, F.col("src").alias("t"), "cand")
    firsts = base.groupBy(*KEY, "b").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    wb = Window.partitionBy(*KEY).orderBy("b")
    after = firsts.select(*KEY, "b", F.lead("b", 1).over(wb).alias("b1"),
                          F.lead("first_t", 1).over(wb).alias("f1"), F.lead("first_t", 2).over(wb).alias("f2"),
                          "first_t", F.lag("last_t").over(wb).alias("earlier"))
    fallback = F.when(F.col("b1") == F.col("b") + 1, F.col("f2")).otherwise(F.col("f1"))
    return base.join(inside, KEY + ["t"], "left").join(after, KEY + ["b"], "left") \
        .select(*KEY, "t", F.coalesce(F.col("cand"), fallback).alias("nxt"),
                ((F.col("t") == F.col("first_t")) & (F.col("earlier").isNull() | (F.col("t") - F.col("earlier") >= r)))
                .alias("starts"))


def emitted_times(times: DataFrame, repeat_seconds: float) -> DataFrame:
    """Distinct ``(instance_id, fingerprint, t)`` rows that the rule emits (``t`` in microseconds)."""
    repeat_micros = int(round(repeat_seconds * 1_000_000))
    if repeat_micros <= 0:
        return times.select(*KEY, "t").distinct()
    links = next_emission_links(times, repeat_micros).checkpoint()
    starts = links.where("starts").select(*KEY, "t")
    # links that lead to a cut are left out, as the event there is emitted anyway
    inner = links.where("nxt is not null").join(starts.withColumnRenamed("t", "nxt"), KEY + ["nxt"], "left_anti")

    def part(time: str) -> Column:
        return idiv(F.col(time), F.lit(PART_REPEATS * repeat_micros))

    parts = inner.groupBy(*KEY, part("t").alias("part")).agg(F.collect_list(F.struct("t", "nxt")).alias("links")).checkpoint()
    leaps = parts.withColumn("ends", _chain_ends("links.t", "links.nxt")) \
        .select(*KEY, F.explode(F.arrays_zip(F.col("links.t").alias("t"), F.col("ends").alias("nxt"))).alias("leap")) \
        .select(*KEY, "leap.t", "leap.nxt").where(part("t") != part("nxt"))
    entries = _reached(starts, leaps).checkpoint()
    inside = entries.groupBy(*KEY, part("t").alias("part")).agg(F.collect_list("t").alias("entries")) \
        .join(parts, KEY + ["part"]) \
        .select(*KEY, "part", F.explode(_followed("entries", "links.t", "links.nxt")).alias("t")) \
        .where(part("t") == F.col("part"))
    return entries.unionByName(inside.select(*KEY, "t"))


@F.udf(ArrayType(LongType()), useArrow=True)
def _chain_ends(times, following):
    """Where the chain from each of ``times`` leaves them."""
    ends = {}
    for t, nxt in sorted(zip(times, following), reverse=True):
        ends[t] = ends.get(nxt, nxt)
    return [ends[t] for t in times]


@F.udf(ArrayType(LongType()), useArrow=True)
def _followed(entries, times, following):
    """All that the chains from ``entries`` reach through ``times``, and where they leave them."""
    links, found = dict(zip(times, following)), []
    for t in entries:
        while t in links:
            t = links[t]
            found.append(t)
    return found


def _reached(chosen: DataFrame, jump: DataFrame) -> DataFrame:
    """``chosen`` and all events that links from them lead to, by pointer doubling."""
    jump = jump.checkpoint()
    while True:
        step = chosen.join(jump, KEY + ["t"]).select(*KEY, F.col("nxt").alias("t")).checkpoint()
        if step.isEmpty():
            return chosen
        chosen = chosen.unionByName(step)
        jump = jump.select(*KEY, "t", F.col("nxt").alias("via")) \
            .join(jump.select(*KEY, F.col("t").alias("via"), "nxt"), KEY + ["via"]).select(*KEY, "t", "nxt").checkpoint()


def suppress_repeats(events: DataFrame, repeat_seconds: float = 300) -> DataFrame:
    """Events with repeats of the same content within ``repeat_seconds`` removed, per instance.

    Equal events of one snapshot emit once; the emitted rows keep their columns.
    """
    keyed = events.select(*EVENT_COLUMNS).withColumn("fingerprint", fingerprint()) \
        .withColumn("t", F.unix_micros("snapshot_ts"))
    one_per_time = keyed.dropDuplicates(KEY + ["t"]).checkpoint()
    emitted = emitted_times(one_per_time.select(*KEY, "t"), repeat_seconds)
    return one_per_time.join(emitted, KEY + ["t"], "left_semi").select(*EVENT_COLUMNS)
