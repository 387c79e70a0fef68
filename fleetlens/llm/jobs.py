"""Ready-made corpus jobs ``(spark, folder) -> DataFrame`` over the tables of one folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, exact_dedup, hard_negatives, language, line_dedup, main_text, mixing, near_dedup,
                           passage_dedup, secret_scan, token_alignment, url_filter)
from fleetlens.llm import quality as rules
from fleetlens.sources.telemetry import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: sets of 3-word shingles that are 85 percent alike."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return _table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for all ``documents``."""
    return rules.quality(_table(spark, root, "documents"), trusted_documents(spark, root))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each of the ``documents``."""
    return mixing.mixture(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in ``documents``, with the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default the word-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all ``documents``; token counts and digests of the ids and of the decoded texts."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    name = bpe.share_tokenizer(docs, tokenizer_path())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bpe.decode_batches(bpe.encode_batches(batches, name), name):
            ids, ends = batch.column(1), batch.column(1).offsets.to_numpy()
            values = ids.values.to_numpy().astype("<u4", copy=False)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(ends[1:] - ends[:-1], pa.int64()),
                pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])]),
                pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in batch.column(2)])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, the spans, and a digest of those of the base rules."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["rule"] < len(secret_scan.BASE_RULES))
    counts = [_of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


#: Host, path and verdict of the address rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule holds for the address of each of the ``pages``, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, root, "pages"), rules)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each of the ``pages``."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with each line, or one that differs in a word, only where it came first."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` nearly repeat from an earlier one."""
    return passage_dedup.shared_passages(_table(spark, root, "documents"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer go together in each of the ``documents``."""
    return token_alignment.Alignment(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                     tokenizer_path("piece_bpe_32k.model")).documents()


def negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for each hundredth of the ``embeddings`` and its closest rows of the same label.

    Every seventh label is wrong by one on purpose, and components are whole
    numbers of 1/256, so that scores are exact.
    """
    rows = _table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    clean = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine(clean, F.col("vec_id") % 100 == 0)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each of the ``documents``, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
