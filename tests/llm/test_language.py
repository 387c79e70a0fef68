from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs, language


@pytest.fixture(scope="module")
def found(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    return jobs.languages(spark, sf001).join(langs, "doc_id").cache()


def test_accuracy_on_held_out_documents(found):
    held_out = found.where("held_out and lang is not null and text rlike '[a-zA-Z]{3}'")
    right, all_rows = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert all_rows > 200 and right >= 0.98 * all_rows


def test_two_languages_in_one_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn(docs)
    of = {r.lang: r.text for r in docs.where("length(text) > 3000").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    mixed = of["de"][:1500] + " " + of["fr"][:900]
    rows = spark.createDataFrame([(1, mixed), (2, of["es"])], "doc_id long, text string")
    first, second = language.identify(rows, model).orderBy("doc_id").collect()
    assert [m.lang for m in first.languages] == ["de", "fr"] and 0.5 < first.score < 0.75
    assert [m.lang for m in second.languages] == ["es"] and second.score == 1


def test_odd_texts(spark):
    docs = spark.createDataFrame([
        (1, "ein wort und noch ein wort", "de", 0), (2, "one word and one more word", "en", 0), (3, None, "en", 0),
        (4, "12 !? \n", "en", 0), (5, "", None, 0), (None, "word", "en", 0), (2, "one word and one more word", "en", 0),
        (6, "und ein wort " * 100_000, None, 0), (7, "x", None, 0)], "doc_id long, text string, lang string, share int")
    model = language.learn(docs)
    assert model.names == ["de", "en"]
    got = language.identify(docs, model).collect()
    assert len(got) == 9
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert by_id[1] == by_id[6] == ("de", 1.0) and by_id[2] == by_id[None] == ("en", 1.0)
    assert by_id[3] == by_id[4] == by_id[5] == ("und", 0.0)
    assert language.identify(docs.limit(0), model).count() == 0
    unlearned = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, unlearned).collect()} == {"und"}


def test_mixture_finds_the_most_likely_shares():
    """Against all shares of two languages on a fine grid."""
    fits = np.log(np.random.default_rng(3).uniform(0.05, 1, (2, 400)).astype(np.float32))
    share = language.mixtures(fits, np.array([400]), penalty=0)[0, 0]
    grid = np.linspace(0.001, 0.999, 999)
    likely = np.exp(fits)
    values = [np.log(g * likely[0] + (1 - g) * likely[1]).sum() for g in grid]
    reached = np.log(share * likely[0] + (1 - share) * likely[1]).sum() if 0 < share < 1 else values[0 if share == 0 else -1]
    assert reached > max(values) - 1
