"""Byte-pair encoding by an automaton over tokens, and decoding by the labels of its arcs."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows handed on at a time; bounds the memory of a task.
ROWS = 256
#: Entries of a worker's memory of automaton arcs, and of either half of that of pieces.
REMEMBERED = 200_000
#: Stands for the end of a word in the table of transitions; no byte has this character.
WORD_END = "\ue000"


class Memory(dict):
    """Results of ``work`` for the pieces of text that were asked for lately.

    When :data:`REMEMBERED` pieces are in it, they become the older half and
    replace the former one.  A piece that is asked for again moves back, so
    frequent ones stay.  Long pieces are not kept.
    """

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work = work
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self.work(piece)
        if len(piece) < 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


class BpeAutomaton:
    """The deterministic automaton that accepts a word's tokens only as its merges would leave them.

    It begins with one state from which every character leads back to itself.
    The merges are added in their order.  The one of ``a`` and ``b`` does two
    things: it takes the arc ``b`` away from the state after ``a``, and it adds
    an arc ``ab`` wherever ``a`` could be read; the state that it leads to is the
    one after ``b`` as it was at that moment.  So each token has one state, and an
    arc depends on older arcs only.

    Of all ways to cut a word into tokens, the automaton accepts exactly one.
    To read a word character by character, the labels of all arcs are compiled
    into a table of transitions, whose states tell which tokens end at the
    character just read.  Whether one of these is an arc of the state where it
    begins is worked out from the merges once, and then looked up: a full table
    of that would have the square of the vocabulary's size.
    """

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.parts = {}
        self.removed: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(pairs):
            left, right = self.ids[a], self.ids[b]
            self.removed[left, right] = time
            self.parts[self.ids[a + b]] = (time, left, right)
        self.arcs: dict[tuple[int, int], bool] = {}
        self.table = ahocorasick.Automaton()
        self.end = WORD_END if suffix else ""
        labels = {t[:-len(suffix)] + WORD_END if suffix and t.endswith(suffix) else t: i for t, i in self.ids.items()}
        for label, token in labels.items():
            if label not in ("", WORD_END):
                self.table.add_word(label, (token, len(label)))
        self.table.make_automaton()
        self.symbols = set(labels)

    def follows(self, state: int, token: int) -> bool:
        """Whether the state after ``state`` has an arc ``token``."""
        arc = state, token
        known = self.arcs.get(arc)
        if known is None:
            if len(self.arcs) >= REMEMBERED:
                self.arcs.clear()
            known = self.arcs[arc] = self._arc(state, token, len(self.removed))
        return known

    def _arc(self, state: int, token: int, time: int) -> bool:
        """Whether that arc existed before the merge number ``time``."""
        while True:
            if self.removed.get((state, token), time) < time:
                return False
            made, left, right = self.parts.get(token, (-1, 0, 0))
            born, _, end = self.parts.get(state, (-1, 0, 0))
            if made < 0 and born < 0:
                return True
            if born > made:
                state, time = end, born
            else:  # a token of two equal parts is cut off from the left, so its own merge counts too
                token, time = left, made + (left == right)

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word; characters without a token are left out."""
        if not (self.symbols.issuperset(word[:-1]) and word[-1] + self.end in self.symbols):
            kept = [c for c in word[:-1] if c in self.symbols]
            if word[-1] + self.end in self.symbols:
                kept.append(word[-1] + self.end)
            if not kept:
                return []
            text = "".join(kept)
        else:
            text = word + self.end
        size, arcs, follows = len(text), self.arcs, self.follows
        # the longest token at each place is often the right one
        out, read, state = [], 0, None
        for _, (token, length) in self.table.iter_long(text):
            if state is not None and not (arcs[arc] if (arc := (state, token)) in arcs else follows(*arc)):
                break
            out.append(token)
            read += length
            state = token
        if read == size:
            return out
        last, starts = [0] * (size + 1), [-1] * (size + 1)
        starts[0] = 0
        for place, (token, length) in self.table.iter(text):
            end = place + 1
            if starts[end] < 0:  # the longest token comes first
                start = end - length
                if start == 0 or starts[start] >= 0 and (
                        arcs[arc] if (arc := (last[start], token)) in arcs else follows(*arc)):
                    last[end], starts[end] = token, start
        out, end = [], size
        while end > 0:
            out.append(last[end])
            end = starts[end]
        return out[::-1]


class WordTokenizer:
    """A tokenizer file with word-level BPE: lower-cased NFC text, cut by its pattern, bytes as characters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        labels = {i: t for t, i in [*self.model["vocab"].items(), *self.special.items()]}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.characters = byte_characters()
        self.known = Memory(self._encode_piece)

    @cached_property
    def automaton(self) -> BpeAutomaton:
        """Compiled by the first text to encode: decoding needs the labels only."""
        return BpeAutomaton(self.model)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        out = []
        for part in self.cut_special.split(text) if self.cut_special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                # letter by letter: the form of a final sigma doesn't depend on its place
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out += map(self.known.__getitem__, self.pieces.findall(part.lower()))
        return b"".join(out)

    def _encode_piece(self, piece: str) -> bytes:
        return np.array(self.automaton.encode(piece.encode().decode("latin-1").translate(self.characters)), "<u4").tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The labels of the ids in each list, with a space between them."""
        labels = self.labels.take(ids.flatten())
        if labels.null_count:
            raise KeyError("an id has no token")
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(1, np.int32), ends])), labels), " ")


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte: itself, or one from 256 on for the others in turn."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer(name: str) -> WordTokenizer:
    """The tokenizer of a file that ``addFile`` gave to the workers; built once for each."""
    return WordTokenizer(SparkFiles.get(name))


def encode_batches(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids`` from batches of ids and texts."""
    coder = tokenizer(name)
    for batch in _pieces(batches):
        parts = [coder.encode(t or "") for t in batch.column(1).to_pylist()]
        offsets = np.cumsum([0] + [len(p) // 4 for p in parts]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids)], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, decoded`` from batches of ids and token ids."""
    coder = tokenizer(name)
    for batch in _pieces(batches):
        texts = coder.decode(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "ids", "decoded"])


def share_tokenizer(df: DataFrame, path: str) -> str:
    """Give the tokenizer file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row; a missing or empty text has no ids."""
    name = share_tokenizer(docs, path)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(lambda batches: encode_batches(batches, name), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for rows of :func:`encode`; an id that the file lacks is an error."""
    name = share_tokenizer(encoded, path)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, name), "doc_id long, ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of :func:`decode` for those of :func:`encode`, with one Python worker for both."""
    name = share_tokenizer(docs, path)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, name), name), "doc_id long, ids array<int>, decoded string")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
