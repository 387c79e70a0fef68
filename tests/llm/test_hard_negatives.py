from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives, jobs


def mined_one_by_one(rows, is_anchor):
    """Every anchor against every row."""
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = []
    for k in np.flatnonzero([is_anchor(i) for i in ids]):
        score = vectors @ vectors[k]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            close = [j for j in order if labels[j] != labels[k] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found += [(int(ids[k]), int(ids[p]), rank, int(ids[j]), int(score[p]), int(score[j]))
                      for rank, j in enumerate(close[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_embeddings_equal_all_comparisons(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
            for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()
            if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    want = mined_one_by_one(rows, lambda i: i % 100 == 0)
    assert want and sorted(map(tuple, jobs.negatives(spark, path).collect())) == want


@pytest.mark.parametrize("width,spread", [(3, 4), (64, 300), (130, 40)])
def test_several_rounds_ties_and_widths(spark, monkeypatch, width, spread):
    """Clustered vectors with many equal scores, more anchors than fit one round, and blocks of a few rows."""
    rnd = np.random.default_rng(width)
    centres = rnd.integers(-spread, spread + 1, (5, width))
    rows = [(i, int(rnd.integers(4)), (centres[i % 5] + rnd.integers(-2, 3, width)).tolist()) for i in range(400)]
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 30)
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x")).repartition(3)
    got = hard_negatives.mine(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == mined_one_by_one(rows, lambda i: i % 5 == 0)


def test_intervals_hold_the_exact_score():
    rnd = np.random.default_rng(1)
    rows, anchors = rnd.integers(-256, 256, (500, 128)), rnd.integers(-256, 256, (20, 128))
    anchors[0], rows[0] = 0, 0
    turn = hard_negatives.rotation(128)
    estimate, off = hard_negatives.Anchors(anchors, turn).intervals(slice(0, 20), hard_negatives.Codes(rows, turn))
    exact = anchors @ rows.T
    assert (np.abs(exact - estimate) <= off).all()
    lengths = np.outer(np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1))
    assert np.median(off[1:, 1:] / lengths[1:, 1:]) < 0.25


def test_missing_values_repeated_rows_and_empty_table(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 4]), (2, 2, [3, 3]), (2, 2, [3, 3]), (3, None, [9, 9]), (4, 1, None), (5, 2, [1, None]),
            (None, 2, [3, 4]), (6, 2, [5]), (7, 2, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = hard_negatives.mine(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 25, 21)]
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine(df, F.col("vec_id") == 99).count() == 0
