"""Languages of a text: the mixture of languages that explains its words best.

Each language is a distribution over hashed letter triples, learned from
labelled documents.  A text is taken as a mixture: each word was written in one
of its languages, and expectation-maximisation finds the shares.  It begins
with all languages and takes away the least used one as long as the penalised
likelihood does not fall, so a text gets a second language only when its words
call for it.  All texts of a batch are worked out together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashed letter triples of a model.
BUCKETS = 1 << 16
#: Characters that are worked on together.
SLICE = 1_000_000
#: Rounds of expectation-maximisation for each set of languages.
ROUNDS = 6
TINY = np.float32(1e-30)
UNKNOWN = "und"
MIXTURE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def word_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, which are runs of letters, as the buckets of their letter triples.

    The first and the last letter of a word have a space beside them.  Returns
    the bucket for the triple around each letter, where each word begins among
    them, and how many words each text has.
    """
    lower = [t.lower() for t in texts]
    joined = f" {' '.join(lower)} ".encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(joined, "<u4")
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    hashed = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77) ^ points[2:] * np.uint32(0xC2B2AE3D)
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    begins = letter[1:-1] & ~letter[:-2]
    before = np.concatenate([[0], np.cumsum(begins)])
    ends = np.cumsum([len(t) + 1 for t in lower]) - 1
    inside = letter[1:-1]
    return hashed[inside], np.flatnonzero(begins[inside]), np.diff(before[ends], prepend=0)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class LanguageModel:
    """``names`` of the learned languages, ascending, and for each the log-probability of every bucket."""

    def __init__(self, names: list[str], weights: np.ndarray):
        self.names = names
        self.weights = weights

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have words, and the share of each language (rows) in these."""
        triples, begins, words = word_triples(texts)
        has_words = words > 0
        if not self.names or not has_words.any():
            return np.zeros(len(texts), bool), np.zeros((len(self.names), 0))
        fits = np.stack([np.add.reduceat(w[triples], begins) for w in self.weights])
        return has_words, mixtures(fits, words[has_words])


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          most_per_language: int = 1000) -> LanguageModel:
    """Learn every language that ``labelled`` names.

    Reads ``most_per_language`` rows of each language at most: those whose
    hashed ids are smallest.  Rows without an id, a text or a language are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where("lang is not null and id is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = rows.select("lang", "id", place.alias("place")).where(F.col("place") <= most_per_language) \
        .select("lang", "id").distinct()
    counts = rows.join(F.broadcast(chosen), ["lang", "id"]).select("lang", "text") \
        .mapInArrow(_count_triples, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = counts.column("lang").to_pylist()
    names = sorted(set(languages))
    place_of = {name: i for i, name in enumerate(names)}
    table = np.full((len(names), BUCKETS), 0.5)
    table[[place_of[name] for name in languages], counts.column("bucket").to_numpy()] += counts.column("n").to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(word_triples([text.as_py()])[0], minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(total[used])], ["lang", "bucket", "n"])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row.

    ``languages`` are those that the text is found to be written in, each with
    its share of the words, the largest first; ``lang_pred`` is the first and
    ``score`` its share.  A text that is missing or has no letter is ``und``
    with a score of 0, and so is every text if the model has no language.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            has_words, shares = model.shares(texts)
            found = iter(shares.T)
            mixed = [_ranked(model.names, next(found)) if has else [] for has in has_words]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([m[0]["lang"] if m else UNKNOWN for m in mixed], pa.string()),
                pa.array([m[0]["share"] if m else 0.0 for m in mixed], pa.float64()), pa.array(mixed, MIXTURE)],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def _ranked(names: list[str], shares: np.ndarray) -> list[dict]:
    order = np.argsort(-shares, kind="stable")
    return [{"lang": names[i], "share": min(1.0, float(shares[i]))} for i in order if shares[i] > 0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Rows whose texts have :data:`SLICE` characters together; a longer text comes with those before it."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE or i == batch.num_rows:
                yield batch.column(0).slice(start, i - start), texts
                start, size, texts = i, 0, []


def mixtures(fits: np.ndarray, words: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Share of each language (rows) in each text (columns).

    ``fits`` has the log-likelihood of every word (columns) in each language,
    and ``words`` says how many words each text has, one at least.  A language
    costs ``penalty`` times the logarithm of the text's word count plus one.
    """
    languages, texts = len(fits), len(words)
    likely = np.exp(fits - fits.max(axis=0))
    shares, score = _maximised(likely, words, np.full((languages, texts), np.float32(1 / languages)))
    allowed = np.ones((languages, texts), bool)
    active = np.arange(texts)
    for _ in range(languages - 1):
        trial = allowed[:, active]
        trial[np.where(trial, shares[:, active], np.inf).argmin(axis=0), np.arange(len(active))] = False
        begin = np.where(trial, shares[:, active] + np.float32(1e-3), np.float32(0))
        fewer, value = _maximised(likely, words[active], begin / begin.sum(axis=0))
        better = value + penalty * np.log(words[active] + 1.0) >= score[active]
        kept, active = np.repeat(better, words[active]), active[better]
        if not len(active):
            break
        shares[:, active], score[active], allowed[:, active] = fewer[:, better], value[better], trial[:, better]
        likely = likely if kept.all() else likely[:, kept]
    return shares


def _maximised(likely: np.ndarray, words: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some rounds of expectation-maximisation, and the log-likelihood that they give each text."""
    starts = np.cumsum(words) - words
    for _ in range(ROUNDS):
        parts = likely * np.repeat(shares, words, axis=1)
        parts /= parts.sum(axis=0) + TINY
        shares = np.add.reduceat(parts, starts, axis=1) / words.astype(np.float32)
    total = (likely * np.repeat(shares, words, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(total + TINY), starts, dtype=float)
