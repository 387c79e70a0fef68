"""Repeated lines across documents, also those that differ in one word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mix, word_hashes
from fleetlens.llm.staging import staged

#: Factor of the polynomial over a line's words, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 10) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row, with each line only where it came first.

    The order is that of ids, then of lines.  A line is dropped if an earlier
    one has the same words, or, if both have ``least_words`` or more, becomes equal when
    one word is replaced, left out or added.  The earlier one may itself have
    been dropped.  Lines without words stay.

    Lines are compared through their deletion neighbourhoods: the hashes of all
    that is left of a line without one of its words.  Two lines that differ in
    one word have such a hash in common, and each line learns the earliest with
    which it shares one; no pairs within a group are formed.  The words of both
    lines then confirm the difference.  Most lines have no such partner.  They
    are left out beforehand, as two lines with one difference agree in their
    first or in their second half.

    Ids are taken as unique: rows that repeat an id and its text are equal
    copies and keep the same lines.  A missing text stays missing, and a row
    without an id is returned as it is.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    named = docs.where("doc_id is not null and text is not null")
    lines = staged(named.mapInArrow(lambda b: _lines(b, least_words),
                                    "doc_id long, line int, words long, halves array<long>"), "lines")
    unique = staged(lines.groupBy("words").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                               F.first("halves").alias("halves")), "unique_lines")
    halves = unique.select("words", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    suspects = halves.join(shared, "half").select("first.doc_id", "first.line").distinct() \
        .groupBy("doc_id").agg(F.collect_list("line").alias("wanted"))

    variants = staged(named.join(suspects, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _variants, "variant long, role int, doc_id long, line int, content string"), "variants")
    rows = variants.select("variant", "role", F.struct("doc_id", "line").alias("place"))
    earliest = rows.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(F.when(F.col("role") == r, F.col("place"))).alias(f"m{r}") for r in range(3)])
    partner = F.when(F.col("role") == REPLACED, F.col("m0")).when(F.col("role") == SHORTENED, F.col("m2")).otherwise(F.col("m1"))
    near = rows.join(earliest.where("n > 1"), "variant").select("place", partner.alias("earlier")) \
        .where(F.col("earlier") < F.col("place")).distinct()
    contents = variants.where(F.col("role") == WHOLE).select(F.struct("doc_id", "line").alias("place"), "content")
    confirmed = near.join(contents, "place").join(
        contents.select(F.col("place").alias("earlier"), F.col("content").alias("other")), "earlier") \
        .where(F.arrow_udf(_one_word_apart, "boolean")("content", "other")).select("place").distinct()

    near_words = unique.join(confirmed, F.col("first") == F.col("place"), "left_semi").select("words", F.lit(True).alias("is_near"))
    dropped = lines.select("doc_id", "line", "words").join(unique.select("words", "first"), "words").join(near_words, "words", "left") \
        .where(F.col("is_near").isNotNull() | (F.col("first") != F.struct("doc_id", "line"))) \
        .groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    parts = F.split("text", "\n")
    rest = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return docs.join(dropped, "doc_id", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(F.array_size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


#: What a variant is: a line with a gap at a certain place, a line without one of its words, or a whole line.
REPLACED, SHORTENED, WHOLE = range(3)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the words' hashes times the powers of the base."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(hashes)), dtype=np.uint64)])


def _named(value, length, tag: int = 0):
    return mix(value + np.asarray(length, np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(tag))


def _lines(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, numbers, keys, halves, sizes = ([np.empty(0, kind)] for kind in (np.int64, np.int32, np.uint64, np.uint64, np.int32))
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            split = [line.split() for line in text.as_py().split(b"\n")]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            with_words = np.nonzero(lengths)[0]
            lengths = lengths[with_words]
            stops = np.cumsum(lengths)
            line_keys, line_halves = _line_hashes(
                word_hashes(chain.from_iterable(split), int(lengths.sum())), stops - lengths, stops, least_words)
            ids.append(np.full(len(lengths), doc_id, np.int64))
            numbers.append(with_words.astype(np.int32))
            keys.append(line_keys)
            halves.append(line_halves.ravel())
            sizes.append(np.where(lengths >= least_words, line_halves.shape[1], 0).astype(np.int32))
        offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(np.concatenate(sizes), dtype=np.int32)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(ids)), pa.array(np.concatenate(numbers)), pa.array(np.concatenate(keys).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(halves).view(np.int64)))],
            ["doc_id", "line", "words", "halves"])


def _line_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each line of a text, and four more of each line of ``least_words`` or more.

    These are of its first and its second half, as the line itself and a
    partner with a word less or more see them.
    """
    sums, back = _sums(hashes), _powers(INVERSE, len(hashes) + 1)

    def stretch(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (sums[high] - sums[low]) * back[low]  # as if the text began there

    whole = _named(stretch(starts, stops), stops - starts)
    long = stops - starts >= least_words
    starts, stops = starts[long], stops[long]
    halves = []
    for length in (stops - starts, stops - starts - 1):
        middle = length // 2
        halves += [_named(stretch(starts, starts + middle), length, 1),
                   _named(stretch(stops - (length - middle), stops), length, 2)]
    return whole, np.stack(halves, axis=1)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, roles, ids, numbers, contents = [], [], [], [], []
        for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            split = text.encode().split(b"\n")
            for number in wanted:
                line = split[number].split() if number < len(split) else []
                n = len(line)
                sums = _sums(word_hashes(line, n))
                without = _named(sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE), max(0, n - 1))
                keys += [mix(without + np.arange(1, n + 1, dtype=np.uint64)), without, _named(sums[-1:], n)]
                roles.append(np.repeat([REPLACED, SHORTENED, WHOLE], [n, n, 1]))
                ids.append(np.full(2 * n + 1, doc_id))
                numbers.append(np.full(2 * n + 1, number))
                contents += [None] * (2 * n) + [b" ".join(line).decode()]
        joined = [np.concatenate([np.empty(0, kind), *parts]).astype(kind) for kind, parts in
                  ((np.uint64, keys), (np.int32, roles), (np.int64, ids), (np.int32, numbers))]
        yield pa.RecordBatch.from_arrays([pa.array(joined[0].view(np.int64)), *map(pa.array, joined[1:]), pa.array(contents, pa.string())],
                                         ["variant", "role", "doc_id", "line", "content"])


def _one_word_apart(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two lines have a word-level edit distance of 1 at most."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        a, b = sorted((a.encode().split(), b.encode().split()), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        out.append(a[same + (len(a) == len(b)):] == b[same + 1:])
    return pa.array(out)
