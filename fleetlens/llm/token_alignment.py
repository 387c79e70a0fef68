"""Align the tokens of two tokenizers over the same texts, and count which of them go together.

Both tokenizers cut the same bytes.  Where a token of either ends, the text is
cut into groups; every token of the one in a group is linked with every token
of the other.  A pair of token ids counts once for each document that links it.
The pair with the highest count says which token of the second vocabulary
stands for one of the first: the usual start for moving embeddings or
distilling a model across vocabularies.

Neither tokenizer ever joins a space to what stands before it, so a text falls
apart into segments, mostly words.  A task encodes each distinct segment of
some megabytes of text once.

Counting spills outside of memory.  Each piece of the corpus (a *chunk*) writes
its pairs as runs: the first id's radix says into which one, and a run is in
the order of the first id, then the second, compressed with zstd.  All runs of
a radix are merged with a heap, which adds up each pair and, as all pairs of a
first id follow each other, finds the highest count of each.  The counts then
go back to the runs they came from, and so to the documents.  A run has a pair
once, however many documents hold it, so frequent tokens do not pile up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe import byte_characters, share_tokenizer
from fleetlens.llm.staging import staged

#: Characters of text, or rows, that a chunk gathers before it is written; one longer text is a chunk of its own.
CHUNK_CHARACTERS = 8_000_000
CHUNK_ROWS = 1 << 16
#: Characters that are encoded with one call.
CALL_CHARACTERS = 1 << 16
#: Documents for each radix, about; keeps the runs that are merged together at some tens of megabytes.
RADIX_ROWS = 50_000

#: Before a space that follows anything but white space, both tokenizers always cut.
CUT = re.compile(r"(?<=[^\s▁])(?= )")
UNEVEN = re.compile(r"[\s▁] ")
#: A segment put before all others, as the second tokenizer adds a space to the start of a text.
FIRST = " a"

STATISTICS = ["n_a", "n_b", "n_groups", "n_links"]
CHUNKS = ("chunk long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in STATISTICS)
          + ", groups_sha256 array<string>, links binary, radix int, run binary")


class Segments:
    """Distinct segments of a chunk, encoded by both tokenizers and aligned."""

    def __init__(self, texts: list[str], pair: TokenizerPair):
        sizes, ids_a, ids_b, valid = pair.encode(texts)
        ends = np.cumsum(sizes)
        ends_a, ends_b = np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        owner = np.searchsorted(ends, cuts)
        count = len(texts)
        self.valid = valid
        self.n_a = np.bincount(owner[group_a], minlength=count)
        self.n_b = np.bincount(owner[group_b], minlength=count)
        self.n_groups = np.bincount(owner, minlength=count)
        self._link(pair, ids_a, group_a, ids_b, group_b, owner, count)
        self.labels = _group_labels(pair, ids_a, group_a, ids_b, group_b, self.n_a + self.n_b)

    def _link(self, pair, ids_a, group_a, ids_b, group_b, owner, count) -> None:
        """The links of segment ``i`` are ``pairs[starts[i]:starts[i + 1]]``, each so often as ``times`` says."""
        a, times_a = np.unique(group_a.astype(np.int64) << 32 | pair.slots[ids_a], return_counts=True)
        b, times_b = np.unique(group_b.astype(np.int64) << 32 | ids_b, return_counts=True)
        groups = len(owner)
        width = np.bincount(b >> 32, minlength=groups)
        first = np.cumsum(width) - width
        repeats = width[a >> 32]
        left = np.repeat(np.arange(len(a)), repeats)
        right = _ranges(first[a >> 32], repeats)
        self.pairs = (a[left] & 0xFFFFFFFF) * pair.count_b + (b[right] & 0xFFFFFFFF)
        self.times = times_a[left] * times_b[right]
        self.widths = np.bincount(owner[a[left] >> 32], minlength=count)
        self.starts = np.cumsum(self.widths) - self.widths
        self.n_links = _sums(self.times, np.append(self.starts, len(self.times)))


class TokenizerPair:
    """A byte-level BPE file (first) and a piece model with byte fallback (second), and the bytes of their tokens."""

    def __init__(self, byte_bpe: str, piece_model: str, radices: int):
        with open(byte_bpe, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        as_byte = {chr(c): b for b, c in {**{b: b for b in range(256)}, **byte_characters()}.items()}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("first", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.count_b = self.second.get_piece_size()
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.second.id_to_piece(i)) for i in range(self.count_b))]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.skip_a, self.skip_b = len(self._first(FIRST)), len(self._second(FIRST))
        # ids in the order of their radix; all pairs of one first id stay together
        self.radix_width = -(-len(self.bytes_a) // radices)
        ids = np.arange(len(self.bytes_a))
        self.slots = ids % radices * self.radix_width + ids // radices
        self.labels = [f"{i}{end}" for ids, ends in ((len(self.bytes_a), ",|"), (self.count_b, ",;"))
                       for end in ends for i in range(ids)]

    def _first(self, text: str) -> list[int]:
        return self.first.encode_ordinary(text)

    def _second(self, text: str) -> list[int]:
        return self.second.encode(text[1:])

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of each segment, the ids of both tokenizers one after the other, and which segments have any.

        A segment whose bytes one of the tokenizers changes has no ids and counts as empty.
        """
        sizes, valid = np.zeros(len(segments), np.int64), np.zeros(len(segments), bool)
        ids_a, ids_b = [], []
        todo = [(i, j) for i, j in _calls(segments)][::-1]
        while todo:
            i, j = todo.pop()
            text = "".join(segments[i:j])
            data = text.encode()
            a, b = self._first(FIRST + text)[self.skip_a:], self._second(FIRST + text)[self.skip_b:]
            if b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b)):
                sizes[i:j] = [len(data)] if j == i + 1 else [len(s.encode()) for s in segments[i:j]]
                valid[i:j] = True
                ids_a.append(np.array(a, np.int64))
                ids_b.append(np.array(b, np.int64))
            elif j - i > 1:
                todo += [((i + j) // 2, j), (i, (i + j) // 2)]
        return sizes, _joined(ids_a), _joined(ids_b), valid


#: How byte-level BPE of this family cuts a text into words.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _calls(segments: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of segments to encode together; one that ends in white space is the last of its range."""
    start, size = 0, 0
    for i, segment in enumerate(segments):
        size += len(segment)
        if size >= CALL_CHARACTERS or segment[-1].isspace() or segment[-1] == "▁":
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(segments):
        yield start, len(segments)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each slice between neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _ranges(starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``widths[i]`` numbers, one after the other."""
    return np.repeat(starts - (np.cumsum(widths) - widths), widths) + np.arange(int(widths.sum()))


def _group_labels(pair: TokenizerPair, ids_a, group_a, ids_b, group_b, tokens: np.ndarray) -> list[str]:
    """``a1,a2|b1;`` for the groups of each segment."""
    size_a = len(pair.bytes_a)
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    codes = np.concatenate([ids_a + last_a * size_a, 2 * size_a + ids_b + last_b * pair.count_b])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    labels = list(map(pair.labels.__getitem__, codes[order].tolist()))
    ends = np.cumsum(tokens).tolist()
    return ["".join(labels[i:j]) for i, j in zip([0, *ends], ends)]


def segments_of(text: str) -> list[str]:
    """A text, with a space before it, cut before each space that follows a word; without that first space."""
    if text[0] != " " and not UNEVEN.search(text):
        return text.split(" ")
    return [s[1:] for s in CUT.split(" " + text)]


def align_batches(batches: Iterator[pa.RecordBatch], names: tuple[str, str], radices: int) -> Iterator[pa.RecordBatch]:
    """One row for each chunk with its documents and links, and one for each of its runs."""
    pair = _tokenizers(*names, radices)
    number = TaskContext.get().partitionId() << 32
    for ids, texts in _chunks(batches):
        yield from _align_chunk(number, ids, texts, pair)
        number += 1


@lru_cache(maxsize=1)
def _tokenizers(byte_bpe: str, piece_model: str, radices: int) -> TokenizerPair:
    return TokenizerPair(SparkFiles.get(byte_bpe), SparkFiles.get(piece_model), radices)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_CHARACTERS or len(ids) == CHUNK_ROWS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _align_chunk(number: int, ids: list, texts: list[str], pair: TokenizerPair) -> Iterator[pa.RecordBatch]:
    table: dict[str, int] = {}
    parts = [np.array([table.setdefault(s, len(table)) for s in segments_of(t)] if t else [], np.int32) for t in texts]
    segments = Segments([" " + s for s in table], pair)
    bounds = np.cumsum([0, *map(len, parts)])
    used = np.concatenate(parts)
    whole = _sums(~segments.valid[used], bounds) == 0
    statistics = [_sums(getattr(segments, name)[used], bounds) * whole for name in STATISTICS]
    digests = [hashlib.sha256("".join(map(segments.labels.__getitem__, p.tolist()))[:-1].encode()).hexdigest()
               if ok and len(p) else "" for p, ok in zip(parts, whole)]

    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    used, document = used[whole[document]], document[whole[document]]
    widths = segments.widths[used]
    at = _ranges(segments.starts[used], widths)
    records = segments.pairs[at] * CHUNK_ROWS + np.repeat(document, widths)
    order = np.argsort(records)
    records, times = records[order], segments.times[at][order]
    firsts = np.flatnonzero(np.diff(records, prepend=-1))
    records, times = records[firsts], np.add.reduceat(times, firsts) if len(firsts) else times
    starts = np.flatnonzero(np.diff(records // CHUNK_ROWS, prepend=-1))
    pairs, holders = records[starts] // CHUNK_ROWS, np.diff(starts, append=len(records))

    links = _packed(holders, records % CHUNK_ROWS, times)
    yield _rows([number], [ids], *[[s.tolist()] for s in statistics], [digests], [links], [None], [None])
    radix = pairs // (pair.count_b * pair.radix_width)
    for start, end in _runs(radix):
        yield _rows([number], *[[None]] * (len(STATISTICS) + 3), [int(radix[start])],
                    [_packed(np.diff(pairs[start:end], prepend=0), holders[start:end])])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    starts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def _rows(*columns: list) -> pa.RecordBatch:
    texts, numbers = pa.list_(pa.string()), pa.list_(pa.int64())
    types = [pa.int64(), numbers, *[numbers] * len(STATISTICS), texts, pa.binary(), pa.int32(), pa.binary()]
    names = ["chunk", "doc_id", *STATISTICS, "groups_sha256", "links", "radix", "run"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, each in the fewest bytes that hold it, compressed together."""
    parts = []
    for values in columns:
        kind = np.min_scalar_type(int(values.max(initial=0)))
        parts += [np.array([len(values), kind.itemsize], "<i8").tobytes(), values.astype(kind).tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def _unpacked(data: bytes) -> list[np.ndarray]:
    data, at, columns = zstandard.ZstdDecompressor().decompress(data), 0, []
    while at < len(data):
        size, width = np.frombuffer(data, "<i8", 2, at).tolist()
        columns.append(np.frombuffer(data, f"<u{width}", size, at + 16).astype(np.int64))
        at += 16 + size * width
    return columns


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], second_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of pairs and counts: the distinct pairs, their sums, and which are highest for their first id."""
    pairs, counts, best = [], [], []
    merged = heapq.merge(*(zip(p.tolist(), c.tolist()) for p, c in runs))
    for _, of_first in groupby(merged, lambda entry: entry[0] // second_ids):
        start = len(pairs)
        for pair, count in of_first:
            if len(pairs) > start and pairs[-1] == pair:
                counts[-1] += count
            else:
                pairs.append(pair)
                counts.append(count)
        highest = max(counts[start:])
        best += [c == highest for c in counts[start:]]
    return np.array(pairs, np.int64), np.array(counts, np.int64), np.array(best, bool)


def _merged_radices(batches: Iterator[pa.RecordBatch], second_ids: int):
    """``radix, its runs as (chunk, pairs, counts), merged pairs, sums, best`` from rows in the order of the radix."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for radix, group in groupby(rows, lambda row: row[0]):
        runs = [(chunk, np.cumsum(gaps), counts) for _, chunk, run in group for gaps, counts in [_unpacked(run)]]
        yield radix, runs, merge_runs([run[1:] for run in runs], second_ids)


def _replies(batches: Iterator[pa.RecordBatch], second_ids: int) -> Iterator[pa.RecordBatch]:
    """For each run, the sums of its pairs over all runs and whether each is the highest of its first id."""
    for radix, runs, (pairs, sums, best) in _merged_radices(batches, second_ids):
        for chunk, own, _ in runs:
            at = np.searchsorted(pairs, own)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([radix], pa.int32()),
                                              pa.array([_packed(sums[at], best[at].astype(np.int64))])],
                                             ["chunk", "radix", "reply"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with the counts of their links, from chunks that have all their replies."""
    for batch in batches:
        for row in batch.to_pylist():
            sums = best = np.zeros(0, np.int64)
            if row["replies"]:
                replies = [_unpacked(r["reply"]) for r in sorted(row["replies"], key=lambda r: r["radix"])]
                sums, best = (np.concatenate(c) for c in zip(*replies))
            holders, document, times = _unpacked(row["links"])
            n_best, count_sum = np.zeros((2, len(row["doc_id"])), np.int64)
            np.add.at(n_best, document, times * np.repeat(best, holders))
            np.add.at(count_sum, document, times * np.repeat(sums, holders))
            columns = [pa.array(row[c], pa.int64()) for c in ("doc_id", *STATISTICS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_best), pa.array(count_sum),
                                              pa.array(row["groups_sha256"], pa.string())],
                                             ["doc_id", *STATISTICS, "n_best", "count_sum", "groups_sha256"])


class Alignment:
    """The aligned tokens of all ``docs``, kept as chunks and runs in the shared scratch folder.

    ``byte_bpe`` is a byte-level BPE file of the tokenizers library whose ids
    are in the order of its merges; ``piece_model`` a sentencepiece model with
    byte fallback that puts a space before a text.  The strings of special
    tokens are plain text.  A text that is missing, empty, or not given back
    byte for byte by both tokenizers has no tokens.
    """

    def __init__(self, docs: DataFrame, byte_bpe: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"):
        names = share_tokenizer(docs, byte_bpe), share_tokenizer(docs, piece_model)
        radices = max(32, docs.count() // RADIX_ROWS)
        self.pair = TokenizerPair(byte_bpe, piece_model, radices)
        self.radices = radices
        self.chunks = staged(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
                             .mapInArrow(lambda batches: align_batches(batches, names, radices), CHUNKS), "aligned")

    def _runs(self) -> DataFrame:
        return self.chunks.where("radix is not null").select("radix", "chunk", "run") \
            .repartition(self.radices, "radix").sortWithinPartitions("radix", "chunk")

    def documents(self) -> DataFrame:
        """Per row: ``doc_id``, tokens of both, groups, links, links with a highest count, sum of the counts, digest.

        ``groups_sha256`` is that of the ids as ``a1,a2|b1;a3|b2,b3``, and an empty string without tokens.
        """
        second_ids = self.pair.count_b
        replies = self._runs().mapInArrow(lambda b: _replies(b, second_ids), "chunk long, radix int, reply binary") \
            .groupBy("chunk").agg(F.collect_list(F.struct("radix", "reply")).alias("replies"))
        chunks = self.chunks.where("radix is null").drop("radix", "run")
        return chunks.join(replies, "chunk", "left").mapInArrow(
            _totals, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
            + ", n_best long, count_sum long, groups_sha256 string")

    def pairs(self) -> DataFrame:
        """``a, b, documents, best``: linked token ids, how many documents link them, and whether ``a`` has no better."""
        second_ids, width, radices = self.pair.count_b, self.pair.radix_width, self.radices

        def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, _, (pairs, sums, best) in _merged_radices(batches, second_ids):
                slots = pairs // second_ids
                a = slots % width * radices + slots // width
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (a, pairs % second_ids, sums, best))),
                                                 ["a", "b", "documents", "best"])

        return self._runs().mapInArrow(unfold, "a long, b long, documents long, best boolean")
