"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products of whole numbers, so they are exact.  Few of them are
worked out: each vector is rotated at random and stored as a few one-bit codes,
the first of the vector itself and each further one of what the codes before it
leave over, with the vector's alignment to each code.  Against an anchor in a
few bits for each component, a code's share of the score is a count of common
bits.  By Cauchy and Schwarz the rest is at most the product of the lengths of
what is left over and of the anchor, which gives an interval that surely holds
the score.  Only a pair whose interval reaches what is still looked for is
scored, so no partner is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that are sent to all tasks at a time, about; more are mined in several rounds.
ANCHORS_AT_ONCE = 50_000
#: Rows of a task, and anchors, that are compared at a time.
ROWS, ANCHORS = 8192, 256
#: One-bit codes of a vector, and bits of a component of an anchor.
LEVELS, BITS = 4, 6

HITS = "query long, anchor long, score long, id long"


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix that is the same in every task."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]


class Codes:
    """One-bit codes of the rows of ``vectors``, their alignments, and the length of what they leave over."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        rest = vectors @ turn
        self.length = np.linalg.norm(rest, axis=1)
        self.bits, self.set, self.alignment = [], [], []
        for _ in range(LEVELS):
            signs = rest >= 0
            words = np.packbits(signs, axis=1).view(np.uint64).T.copy()
            along = np.abs(rest).mean(axis=1)
            rest = rest - np.where(signs, along[:, None], -along[:, None])
            self.bits.append(words)
            self.set.append(signs.sum(axis=1).astype(np.float32))
            self.alignment.append(along.astype(np.float32))
        self.rest = np.linalg.norm(rest, axis=1)


class Anchors:
    """Rotated anchors with components of a few bits, cut into one word of bits for each power of two."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        exact = vectors @ turn
        self.low = exact.min(axis=1)
        self.step = np.maximum((exact.max(axis=1) - self.low) / (2**BITS - 1), 1e-9)
        steps = np.rint((exact - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [np.packbits(steps >> j & 1, axis=1).view(np.uint64) for j in range(BITS)]
        rounded = self.low[:, None] + steps * self.step[:, None]
        self.total = rounded.sum(axis=1)
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(exact - rounded, axis=1)

    def intervals(self, part: slice, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of these anchors (rows) with coded vectors (columns), and how far they can be off."""
        low, step, total = (v[part, None].astype(np.float32) for v in (self.low, self.step, self.total))
        estimate = np.zeros((len(low), len(codes.length)), np.float32)
        for bits, ones, along in zip(codes.bits, codes.set, codes.alignment):
            common = np.zeros(estimate.shape, np.uint32)
            for j, plane in enumerate(self.planes):
                for word, of_row in zip(plane[part].T, bits):
                    common += np.bitwise_count(word[:, None] & of_row).astype(np.uint32) << np.uint32(j)
            estimate += along * (2 * (low * ones + step * common) - total)
        length = np.outer(self.length[part], codes.rest) + np.outer(self.error[part], codes.length)
        rounding = 1e-4 * np.outer(self.length[part], codes.length) + 1
        return estimate, (length + rounding).astype(np.float32)


def highest(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query; ties by the smaller id, and repeats count once."""
    order = np.lexsort((ids, -score, query))
    q, s, i = query[order], score[order], ids[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (s[1:] != s[:-1]) | (i[1:] != i[:-1])
    order, q = order[new], q[new]
    starts = np.flatnonzero(np.diff(q, prepend=-1))
    return order[np.arange(len(q)) - np.repeat(starts, np.diff(starts, append=len(q))) < k]


def search(batches: Iterator[pa.RecordBatch], anchors: dict, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` highest scores that a task's rows have with each query.

    ``anchors`` has ``id, label, vector`` for each anchor, and for each query
    its anchor's place (``anchor``) and the scores that it takes, ``least`` to
    ``most``.  Queries of one anchor follow each other.
    """
    vectors, width = anchors["vector"], anchors["vector"].shape[1]
    turn = rotation(width)
    coded = Anchors(vectors, turn)
    of_query, least, most = anchors["anchor"], anchors["least"].copy(), anchors["most"]
    hits = np.empty((3, 0), np.int64)
    for ids, labels, rows in _blocks(batches, width):
        codes = Codes(rows, turn)
        found = [hits]
        for start in range(0, len(vectors), ANCHORS):
            part = slice(start, start + ANCHORS)
            estimate, off = coded.intervals(part, codes)
            fits = (anchors["label"][part, None] == labels) == same_label
            fits &= anchors["id"][part, None] != ids
            first, last = np.searchsorted(of_query, (start, start + ANCHORS))
            reached = np.zeros(fits.shape, bool)
            lower, upper = estimate - off, estimate + off
            for turn_of in _turns(of_query[first:last]):
                query = first + turn_of
                at = of_query[query] - start
                reached[at] |= (upper[at] >= least[query, None]) & (lower[at] <= most[query, None])
            a, r = np.nonzero(fits & reached)
            score = np.einsum("ij,ij->i", vectors[a + start], rows[r])
            # every query of the anchor that takes the score
            begin, end = np.searchsorted(of_query, a + start), np.searchsorted(of_query, a + start, "right")
            for step in range(int((end - begin).max(initial=0))):
                query = np.minimum(begin + step, len(of_query) - 1)
                takes = (begin + step < end) & (score >= least[query]) & (score <= most[query])
                found.append(np.stack([query[takes], score[takes], ids[r[takes]]]))
        hits = np.concatenate(found, axis=1)
        hits = hits[:, highest(*hits, k)]
        # whoever has k already takes no lower score from now on
        counts = np.bincount(hits[0], minlength=len(of_query))
        full = np.flatnonzero(counts == k)
        least[full] = hits[1][np.cumsum(counts)[full] - 1]
    yield pa.RecordBatch.from_arrays([pa.array(hits[0]), pa.array(anchors["id"][of_query[hits[0]]]), *map(pa.array, hits[1:])],
                                     ["query", "anchor", "score", "id"])


def _turns(of_query: np.ndarray) -> Iterator[np.ndarray]:
    """The first query of each anchor, then the second of each that has one, and so on."""
    starts = np.flatnonzero(np.diff(of_query, prepend=-1))
    place = np.arange(len(of_query)) - np.repeat(starts, np.diff(starts, append=len(of_query)))
    for turn in range(int(place.max(initial=-1)) + 1):
        yield np.flatnonzero(place == turn)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2), width)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` names.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products.  For each of them come the ``negatives`` rows of
    another label with the highest scores of those that have
    ``least_percent`` percent of the positive's score or more, but not more than
    all of it.  Ties go to the smaller id.  Vectors hold whole numbers; a
    shorter one is filled up with zeros.  Rows without an id, a label or a
    vector, or with a missing component, take no part.  Ids should be unique: of
    several anchors with one id the smallest row counts, and other rows with an
    anchor's id are no partners of it.
    """
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<long>").alias("vector"), is_anchor.alias("is_anchor")) \
        .where("id is not null and label is not null and forall(vector, x -> x is not null)")
    longest, count = clean.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    width = max(64, -(-(longest or 0) // 64) * 64)
    anchors = clean.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rounds = max(1, -(-count // ANCHORS_AT_ONCE))
    vectors = clean.select("id", "label", "vector")
    found = [_mine_round(vectors, anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == i), width,
                         positives, negatives, least_percent) for i in range(rounds)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _mine_round(vectors: DataFrame, anchors: DataFrame, width: int, positives: int, negatives: int,
                least_percent: int) -> DataFrame:
    spark = vectors.sparkSession
    table = anchors.orderBy("id").toArrow().combine_chunks()
    lists = table.column("vector").combine_chunks()
    sent = {"id": table.column("id").to_numpy(), "label": table.column("label").to_numpy(), "vector": _matrix(lists, width)}
    every = np.arange(len(sent["id"]))
    bounds = np.iinfo(np.int64)
    closest = _search(vectors, {**sent, "anchor": every, "least": np.full(len(every), bounds.min),
                                "most": np.full(len(every), bounds.max)}, True, positives)
    closest = closest.orderBy("query", F.desc("score"), "id").toArrow()
    score = closest.column("score").to_numpy()
    # the least whole score with that many percent; none fits a negative one
    wanted = {**sent, "anchor": closest.column("query").to_numpy(), "least": -(-score * least_percent // 100), "most": score}
    partners = spark.createDataFrame(closest.append_column("at", pa.array(np.arange(len(score)))).select(["at", "id", "score"])) \
        .toDF("query", "positive_id", "positive_score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return _search(vectors, wanted, False, negatives).withColumn("rank", F.row_number().over(order)) \
        .join(partners, "query").select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))


def _search(vectors: DataFrame, queries: dict, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest scores of each query over all rows."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return vectors.mapInArrow(lambda batches: search(batches, shared.value, same_label, k), HITS).distinct() \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
