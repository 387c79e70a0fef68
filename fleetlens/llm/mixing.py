"""Mix the sources of a corpus to target shares of its words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.staging import staged
from fleetlens.llm.words import word_count

#: Documents of one range of keys within a source, about.
RANGE_ROWS = 50_000


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source_size, target, taken`` for every row: the
    document's words, those of its source, the source's budget and the words
    taken, repeats counted.  See :func:`mixing_plan` for the method.
    """
    rows = _measured(docs, id_col, text_col, source_col)
    plan = mixing_plan(rows, weights, most_epochs)
    return rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"]), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _epochs(F.col("key"))).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it; columns unchanged."""
    plan = mixing_plan(_measured(docs, id_col, text_col, source_col), weights, most_epochs)
    plan = plan.select([F.col(c).alias(f"__{c}") for c in plan.columns])
    times = _epochs(_key(docs, id_col, text_col), "__")
    return docs.join(plan, docs[source_col].eqNullSafe(plan["__plan_source"])) \
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(
            [docs[c] for c in docs.columns])


def mixing_plan(rows: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Per source: ``plan_source, source_size, target, epochs, cut``.

    The sources in ascending order, a missing one last, take the ``weights`` in
    turn and share all words by them.  No target exceeds ``most_epochs`` times
    its source; what is above goes to the others by weight.  A source gives all
    its documents ``epochs`` times, and those with a key up to ``cut`` once more.

    Each document has a hash as its key, so that the ascending order of keys is
    a random order which every run repeats.  The sum of the words up to a
    document is found in two steps: first over ranges of keys, then within the
    one range in which the budget ends.  No task sees a whole source.  Whole
    documents are taken, so a source misses its target by half a document at
    most (documents with the same id and text have one key and go together).
    """
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / RANGE_ROWS)))
    rows = rows.withColumn("range", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    ranges = staged(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    targets = _targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    targets = staged(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    upto = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumn("end", F.sum("size").over(upto)).withColumn("start", F.col("end") - F.col("size"))
    last = sums.join(targets, sums["source"].eqNullSafe(targets["plan_source"])) \
        .where("rest > 0 and start < rest").groupBy("plan_source", "rest").agg(
            F.max(F.struct("range", "start")).alias("last")).select("plan_source", "rest", "last.*")
    last = last.withColumnRenamed("range", "last_range")
    within = Window.partitionBy("plan_source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.join(last, rows["source"].eqNullSafe(last["plan_source"]) & (rows["range"] == last["last_range"])) \
        .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .groupBy("plan_source", "last_range").agg(
            F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("cut"))
    # if none of the range fits, the cut is just below it: nowhere for the lowest range
    below = F.try_subtract(F.shiftleft("last_range", 64 - bits), F.lit(1)) if bits else F.lit(None).cast("long")
    cuts = cuts.select(F.col("plan_source").alias("cut_source"), F.coalesce("cut", below).alias("cut"))
    # written, so that Spark knows its size and sends it to all tasks if it is small: a hot source then stays spread
    return staged(targets.join(cuts, targets["plan_source"].eqNullSafe(cuts["cut_source"]), "left")
                  .select("plan_source", "source_size", "target", "epochs", "cut"), "mixing_plan")


def _targets(sources: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Budgets by weight, none above its limit: a common rate per weight, or the limit if that is lower.

    In ascending order of limit per weight, the limits that are reached come
    first; the rate is what remains behind them, and is right at the first
    source whose limit it does not exceed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limited = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("limit", F.col("source_size") * float(most_epochs))
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rated = limited.withColumn("turn", F.row_number().over(order)).withColumn(
        "rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = F.when(F.col("limit") >= F.col("rate") * F.col("weight"), F.struct("turn", "rate"))
    return rated.withColumn("rate", F.min(fits).over(everything)["rate"]).select(
        F.col("source").alias("plan_source"), "source_size",
        F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), "limit")).alias("target"))


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return staged(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        _key(docs, id_col, text_col).alias("key")), "sizes")


def _key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.xxhash64(docs[id_col], docs[text_col])


def _epochs(key: Column, prefix: str = "") -> Column:
    more = F.coalesce(key <= F.col(f"{prefix}cut"), F.lit(False)).cast("long")
    return F.coalesce(F.col(f"{prefix}epochs"), F.lit(0)) + more
