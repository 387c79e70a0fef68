"""Exact duplicates, with very frequent texts split off before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.staging import staged
from fleetlens.llm.words import ascii_lower


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.001) -> DataFrame:
    """Group texts that are equal but for the case of A-Z; the largest id of a group stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    A digest with more than ``support`` of all rows would fill one shuffle
    partition.  ``freqItems`` runs the Misra-Gries algorithm, which names at
    most ``1 / support`` digests and misses none of those.  An exact count
    confirms them and finds the id that stays; the confirmed ones, so few that
    they can be broadcast, settle their copies where these are.  All other
    digests are shuffled as usual.

    A missing text counts as empty.  A missing id is below every other; rows
    that share text and id are one document, and are all kept or all dropped.
    """
    rows = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                              _digest(F.col(text_col)).alias("text_sha256")), "digests")
    suspects = rows.select("text_sha256").freqItems(["text_sha256"], support) \
        .select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = int(rows.count() * support)
    winners = rows.join(F.broadcast(suspects), "text_sha256").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > least)
    winners = F.broadcast(staged(winners, "frequent"))

    same = Window.partitionBy("text_sha256")
    others = rows.join(winners, "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"))
    return rows.join(winners, "text_sha256").select(others.columns).union(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps; columns unchanged."""
    dropped = exact_duplicates(docs, id_col, text_col, **options).where("not kept") \
        .select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")).distinct()
    same = docs[id_col].eqNullSafe(dropped["__id"]) & (_digest(docs[text_col]) == dropped["__digest"])
    return docs.join(dropped, same, "left_anti")


def _digest(text: Column) -> Column:
    return F.sha2(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), 256)
