"""Match addresses with rules for hosts and paths, by hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules(host, path, verdict)``: a rule holds for its host and all below it,
    if the page's path starts with the rule's.  Of several, the one with the
    longest host and path decides (of equally long ones that with the longer
    host); without any, the verdict is ``otherwise``.  Rows of ``rules`` with a
    missing value are left out.

    A page's host is cut to all suffixes and its path to all prefixes that a
    rule could name.  Their digests meet those of the rules by the first four
    bytes, which keeps the keys of the join short, and the whole digest then
    confirms the match.  Distinct addresses are judged once, however many pages
    have them.
    """
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("rule_verdict"))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    keyed = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), F.col("rule_verdict").alias("verdict")).alias("found"))
    keyed = keyed.withColumn("short", _short(F.col("rule_digest")))

    pages = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    hosts = F.transform(F.filter(_numbers(shapes["labels"]), lambda n: n <= F.size(F.split("host", r"\."))),
                        lambda n: F.array_join(F.slice(F.split("host", r"\."), F.size(F.split("host", r"\.")) - n + 1, n), "."))
    paths = F.transform(F.filter(_numbers(shapes["lengths"]), lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    addresses = pages.select("host", "path").distinct()
    expressions = addresses.withColumn("suffix", F.explode(hosts)).withColumn("prefix", F.explode(paths)) \
        .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
    best = expressions.withColumn("short", _short(F.col("digest"))).join(keyed, "short") \
        .where(F.col("digest") == F.col("rule_digest")) \
        .groupBy("host", "path").agg(F.max("found").alias("found"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, sorted(values))).cast("array<int>")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
