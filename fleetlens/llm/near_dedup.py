"""Near-duplicate documents by min-max hashing, with links confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.shingles import MinMaxHasher, band_keys, shingle_set
from fleetlens.llm.staging import staged

#: Shingles hashed at a time; bounds the memory of a task.
CHUNK = 500_000
#: Rows and differing shingles on one side of a block of leftover nodes, about.
BLOCK_ROWS = 2000
BLOCK_ELEMENTS = 2_000_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    percent: int = 85, permutations: int = 50, band_rows: int = 4) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size
    of the document's set, the smallest id that its links reach, and whether
    that is its own.  With the default signature (100 values from 50
    permutations, 25 bands of 4), a pair at the threshold misses every band
    once in a hundred million times.

    Documents with equal sets are one node.  The nodes of a band's bucket are
    first compared with the most central one only, which links nearly all that
    belong together.  Those left over are then tested against the rest of the
    group, in blocks and by their differences from the centre (see
    :func:`_block_links`), so no link that a bucket holds is lost and no pairs
    are written out but those that connect.

    Texts that are missing or without words have size 0 and stay on their own.
    Rows that share an id share their component.  Rows without an id are
    returned with their own missing id as component, and are kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    hasher = MinMaxHasher(permutations)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _set_batches(batches, width):
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = np.zeros((len(sets), 2 * permutations // band_rows), np.uint64)
            if full:
                bands[full] = band_keys(hasher.signatures([sets[i] for i in full]), band_rows)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                _lists(bands.reshape(-1), np.full(len(sets), bands.shape[1]))], ["doc_id", "n_shingles", "set_key", "bands"])

    signed = staged(docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    classes = staged(classes.select("set_key", "node", "copies", "first.n_shingles", "first.bands"), "classes")

    buckets = classes.select(F.explode("bands").alias("bucket"), "node")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = staged(buckets.join(shared, "bucket"), "buckets")
    links = _confirmed_links(buckets, docs, width, percent)
    components = connected_components(links)

    moved = classes.join(components, "node", "left").where("copies > 1 or component is not null") \
        .select("set_key", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles", "set_key").join(moved, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without those that :func:`near_duplicates` does not keep; columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col, **options).where("not kept").select("doc_id").distinct()
    dropped = dropped.withColumnRenamed("doc_id", "__dropped")
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")


def _confirmed_links(buckets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all nodes which similar pairs within a bucket connect."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _set_batches(batches, width):
            yield pa.RecordBatch.from_arrays(
                [ids, _lists(np.concatenate(sets), np.array([len(s) for s in sets]))], ["node", "shingles"])

    nodes = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(docs.join(nodes, "doc_id", "left_semi").mapInArrow(gather, "node long, shingles array<long>"), "sets")
    degrees = buckets.groupBy("node").agg(F.sum("n").alias("degree"))
    centres = buckets.join(degrees, "node").groupBy("bucket").agg(
        F.max(F.struct("degree", "node"))["node"].alias("centre"))
    pairs = buckets.join(centres, "bucket").where("node <> centre").select("centre", "node").distinct()
    compared = staged(
        pairs.join(sets, "node").join(
            sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")
        .mapInArrow(lambda batches: _compare(batches, percent), COMPARED), "compared")

    open_groups = compared.groupBy("centre").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("left"),
        F.sum(F.size("difference")).alias("elements"))
    parts = F.ceil(F.greatest(F.col("elements") / BLOCK_ELEMENTS, F.col("n") / BLOCK_ROWS))
    open_groups = open_groups.where("n > 1 and left > 0").select("centre", parts.cast("int").alias("parts"))
    rest = compared.join(open_groups, "centre")
    own, every = F.pmod(F.hash("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = rest.where("not linked").withColumn("row", own).withColumn("col", every).withColumn("asks", F.lit(True)) \
        .union(rest.withColumn("row", every).withColumn("col", own).withColumn("asks", F.lit(False)))
    more = blocks.groupBy("centre", "row", "col").applyInArrow(
        lambda block: _block_links(block, percent), "a long, b long")
    return compared.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b")).union(more)


COMPARED = "centre long, node long, centre_size long, size long, common long, linked boolean, difference array<long>"


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each node's set with its centre's; also give the shingles that only one of the two has."""
    for batch in batches:
        nodes, centres = _arrays(batch.column("shingles")), _arrays(batch.column("centre_shingles"))
        sizes = np.array([[len(c), len(n), len(np.intersect1d(c, n, assume_unique=True))]
                          for c, n in zip(centres, nodes)], np.int64).reshape(-1, 3)
        linked = _similar(sizes[:, 2], sizes[:, 0] + sizes[:, 1], percent)
        differences = [np.setxor1d(c, n, assume_unique=True) for c, n in zip(centres, nodes)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("centre"), batch.column("node"), *map(pa.array, sizes.T.copy()), pa.array(linked),
             _lists(np.concatenate([np.empty(0, np.uint64), *differences]), np.array([len(d) for d in differences], int))],
            ["centre", "node", "centre_size", "size", "common", "linked", "difference"])


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Edges that connect the linked sets of a block: those that ask, with all others.

    With ``m(X)`` as the number of the centre's shingles that X lacks and
    ``d`` as the size of what the differences of X and Y have in common,
    ``|X & Y| = |centre| - m(X) - m(Y) + d``.  So the small differences decide,
    by one matrix product.
    """
    block = block.combine_chunks()
    asks = block.column("asks").to_numpy()
    nodes, sizes = block.column("node").to_numpy(), block.column("size").to_numpy()
    present = block.column("common").to_numpy()
    differences = _arrays(block.column("difference").combine_chunks())
    left, right = np.nonzero(asks)[0], np.nonzero(~asks)[0]
    if not len(left) or not len(right):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    sides = [(np.concatenate([differences[i] for i in side]),
              np.repeat(np.arange(len(side)), [len(differences[i]) for i in side])) for side in (left, right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 1024):
        piece = shared[start:start + 1024]
        tables = []
        for (values, rows), side in zip(sides, (left, right)):
            at = np.minimum(np.searchsorted(piece, values), len(piece) - 1)
            hit = piece[at] == values
            table = np.zeros((len(side), len(piece)), np.float32)
            table[rows[hit], at[hit]] = 1
            tables.append(table)
        overlap += tables[0] @ tables[1].T
    centre = block.column("centre_size")[0].as_py()
    common = present[left][:, None] + present[right][None] - centre + overlap.astype(np.int64)
    links = _similar(common, sizes[left][:, None] + sizes[right][None], percent)
    labels, top = nodes.copy(), np.iinfo(np.int64).max
    while True:
        before = labels.copy()
        labels[right] = np.minimum(labels[right], np.where(links, labels[left][:, None], top).min(0))
        labels[left] = np.minimum(labels[left], np.where(links, labels[right][None], top).min(1))
        if (before == labels).all():
            break
    moved = labels != nodes
    return pa.table({"a": nodes[moved], "b": labels[moved]})


def _similar(common, total, percent: int):
    """Whether sets of ``total`` elements together have ``percent`` of their union in common."""
    return 100 * common >= percent * (total - common)


def _set_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of the documents, in pieces of about :data:`CHUNK` shingles."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
        start, sets, held = 0, [], 0
        for i, text in enumerate(texts):
            sets.append(shingle_set(text.as_py(), width))
            held += len(sets[-1])
            if held >= CHUNK or i + 1 == len(texts):
                yield ids.slice(start, len(sets)), sets
                start, sets, held = i + 1, [], 0


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given lengths over 64-bit values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of an Arrow column as views of its values."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
