"""Quality rules: a few counts with limits, then the likelihood of a text under trusted and under raw text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mix, rolling_shingles, word_hashes
from fleetlens.llm.staging import staged

#: Words, and runs of other marks, as the terms of the language model.
TERM = re.compile(r"\w+|[^\w\s]+")
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Hashed n-grams (of one and two terms) are counted in buckets, and so many of these form one row of the model.
BLOCK = 1 << 16
#: Steps in which a difference of 1 between logarithms is stored.
STEPS = 16
#: Of so many distinct n-grams of the trusted text, one is counted.
ONE_IN = 64
#: N-grams that a task gathers before it adds them up.
GATHERED = 1 << 21
#: Length of the windows in which repeated words are counted.
WINDOW = 8

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: str) -> list[int]:
    """The counts named in :data:`STATISTICS`; all 0 for an empty text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return [len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words)]


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight which the text has twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = rolling_shingles(word_hashes(words, len(words)), WINDOW)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    starts = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.unique(starts), 1)
    np.subtract.at(covered, np.unique(starts) + WINDOW, 1)
    return int((np.cumsum(covered) > 0).sum())


def ngram_buckets(text: str, buckets: int) -> np.ndarray:
    """The bucket of every term and of every two neighbouring terms, in lower case."""
    terms = TERM.findall(text.lower())
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    pairs = mix(single[:-1] * np.uint64(3) + single[1:])
    return (np.concatenate([single, pairs]) % np.uint64(buckets)).astype(np.int64)


def bucket_count(trusted_ngrams: int) -> int:
    """A power of two with a bucket or more for each distinct n-gram of the trusted text.

    The raw counts are scaled to as many n-grams as the trusted text has.  So
    this number, not the size of the raw text, says how much strangers in the
    same bucket weigh.
    """
    return max(BLOCK, 1 << max(0, trusted_ngrams - 1).bit_length())


def likelihood_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_trusted: int = 20_000) -> Broadcast:
    """Per bucket: how much likelier its n-grams are in trusted text than in raw text, as a logarithm.

    Both are multinomials over the hashed n-grams, smoothed by one n-gram more
    in each bucket of the trusted text and as much in proportion in the raw
    one.  The raw one counts all of ``docs``.  The trusted one counts the
    documents named by ``trusted(doc_id)``, but for ``most_trusted`` of them at
    most: those whose hashed ids are smallest.

    The counts are a table with one row for each :data:`BLOCK` of buckets.  The
    result is sent to all executors with one byte for each bucket, in steps of
    1 / :data:`STEPS`; ``most_trusted`` bounds its size.
    """
    chosen = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct() \
        .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(most_trusted)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left") \
        .select("text", F.col("trusted_id").isNotNull().alias("is_trusted"))
    distinct = rows.where("is_trusted").mapInArrow(_one_in_many, "ngram long").distinct().count() * ONE_IN
    buckets = bucket_count(distinct)
    counts = staged(rows.mapInArrow(lambda b: _count(b, buckets), "block int, at array<int>, raw array<int>, target array<int>")
                    .repartition("block").mapInArrow(_add_up, "block int, raw binary, target binary, n_raw double, n_target double"),
                    "ngram_counts")
    n_raw, n_target = counts.agg(F.sum("n_raw"), F.sum("n_target")).first()
    scale = (n_target or 0) / max(1, n_raw or 0)
    ratios = counts.select("block", F.arrow_udf(lambda raw, target: pa.array(
        [_in_steps(log_ratio(_numbers(r), _numbers(t), scale)).tobytes() for r, t in zip(raw, target)]), "binary")("raw", "target"))
    table = np.zeros(buckets, np.int8)
    for block, values in ratios.collect():
        table[BLOCK * block:BLOCK * (block + 1)] = np.frombuffer(values, np.int8)
    return docs.sparkSession.sparkContext.broadcast(table)


def log_ratio(raw: np.ndarray, target: np.ndarray, scale: float) -> np.ndarray:
    """Log ratio of the two rates of each bucket; a bucket with little evidence comes close to 0."""
    return np.log((target + 1) / (raw * scale + 1))


def _in_steps(ratio: np.ndarray) -> np.ndarray:
    return np.rint(ratio * STEPS).clip(-127, 127).astype(np.int8)


def _numbers(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.float32)


def _one_in_many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams whose hash is a multiple of :data:`ONE_IN`, by which all distinct ones are counted."""
    found = np.empty(0, np.int64)
    for batch in batches:
        hashes = [found]
        for text in batch.column(0):
            of_text = ngram_buckets(text.as_py(), 1 << 62)
            hashes.append(of_text[of_text % ONE_IN == 0])
        found = np.unique(np.concatenate(hashes))
    yield pa.RecordBatch.from_arrays([pa.array(found)], ["ngram"])


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    gathered, size = [], 0
    for batch in batches:
        for text, is_trusted in zip(batch.column(0), batch.column(1)):
            gathered.append(2 * ngram_buckets(text.as_py(), buckets) + is_trusted.as_py())
            size += len(gathered[-1])
            if size >= GATHERED:
                yield _blocks(np.concatenate(gathered))
                gathered, size = [], 0
    if size:
        yield _blocks(np.concatenate(gathered))


def _blocks(found: np.ndarray) -> pa.RecordBatch:
    """One row for each block: its used buckets, and how often raw and trusted text have them."""
    found.sort()
    firsts = np.flatnonzero(np.diff(found >> 1, prepend=-1))
    used = found[firsts] >> 1
    raw, target = np.diff(firsts, append=len(found)), np.add.reduceat(found & 1, firsts)
    starts = np.flatnonzero(np.diff(used // BLOCK, prepend=-1))
    offsets = pa.array(np.append(starts, len(used)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in (used % BLOCK, raw, target)]
    return pa.RecordBatch.from_arrays([pa.array((used[starts] // BLOCK).astype(np.int32)), *lists], ["block", "at", "raw", "target"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for block, at, raw, target in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            total = sums.setdefault(block, np.zeros((2, BLOCK)))
            places = at.values.to_numpy()  # each bucket once
            total[0, places] += raw.values.to_numpy()
            total[1, places] += target.values.to_numpy()
    for block, (raw, target) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), *(pa.array([c.astype(np.float32).tobytes()]) for c in (raw, target)),
             pa.array([raw.sum()]), pa.array([target.sum()])], ["block", "raw", "target", "n_raw", "n_target"])


def judge(text: Column, ratio: Broadcast, least_score: float = -0.5, least_words: int = 20,
          most_repeated_percent: int = 30) -> Column:
    """A struct of the :data:`STATISTICS`, ``base_failed``, ``score`` and ``kept`` for a text.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of them in repeated windows.  ``score``: the mean
    of ``ratio`` (see :func:`likelihood_ratio`) over the text's n-grams, 0
    without any.  Kept are texts that do not fail and score ``least_score`` or
    more.  A missing text counts as empty.
    """

    def measure(texts: pa.Array) -> pa.Array:
        rows = [t.as_py() or "" for t in texts]
        counts = np.array([text_statistics(t) for t in rows], np.int64).reshape(-1, len(STATISTICS))
        ratios = ratio.value
        scores = np.array([ratios[found].mean(dtype=float) if len(found := ngram_buckets(t, len(ratios))) else 0.0 for t in rows], float) / STEPS
        failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated_percent * counts[:, 0])
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(scores), pa.array(~failed & (scores >= least_score))],
            [*STATISTICS, "base_failed", "score", "kept"])

    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return F.arrow_udf(measure, f"struct<{fields}, base_failed: boolean, score: double, kept: boolean>")(text.cast("string"))


def quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for every row of ``docs``."""
    ratio = likelihood_ratio(docs, trusted, id_col, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), judge(F.col(text_col), ratio, **limits).alias("judged")) \
        .select("doc_id", "judged.*")


def drop_low_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`quality` keeps; columns unchanged."""
    return docs.where(judge(F.col(text_col), likelihood_ratio(docs, trusted, id_col, text_col), **limits)["kept"])
