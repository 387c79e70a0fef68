"""Operators that compare documents with each other, against brute force on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.llm import exact_dedup, mixing, near_dedup
from fleetlens.llm.shingles import MinMaxHasher, shingle_set


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_copies(rng, groups, copies, words=90):
    """Made-up texts: copies of one text with ever more words replaced or left out."""
    texts = []
    for g in range(groups):
        base = [f"g{g}w{i}" for i in rng.permutation(words)]
        for _ in range(copies):
            copy = list(base)
            for place in rng.choice(words, int(rng.integers(0, 7)), replace=False):
                copy[place] = f"n{rng.integers(10**9)}" if rng.random() < 0.6 else ""
            texts.append(" ".join(copy))
    return texts


def components(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return [len(s) for s in sets], label


@pytest.mark.parametrize("blocks", [2000, 7])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", blocks)
    texts = near_copies(np.random.default_rng(blocks), 3, 40)
    texts += [None, "", " \n", "one", "ONE", "two words", "a b c", "A  b\tc", "x " * 5000, "x " * 4999]
    sizes, label = components(texts, 3, 85)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (sizes[i], label[i], label[i] == i) for i in range(len(texts))}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_min_max_values_estimate_similarity():
    a = shingle_set(" ".join(f"w{i}" for i in range(1000)).encode(), 1)
    b = shingle_set(" ".join(f"w{i}" for i in range(250, 1250)).encode(), 1)
    x, y = MinMaxHasher(2000).signatures([a, b])
    assert abs((x == y).mean() - 0.6) < 0.03


def test_exact_duplicates_equal_a_plain_grouping(spark):
    texts = ["hot"] * 60 + ["Hot"] * 40 + ["É", "é", None, "", "a", "A", "b"] + [f"t{i}" for i in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "hot", "x"), (None, "hot", "x"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[lower(t)].append(i)
    expected = sorted(
        (i or -1, max((x for x in groups[lower(t)] if x is not None), default=-1), len(groups[lower(t)]),
         hashlib.sha256(lower(t).encode()).hexdigest()) for i, t, _ in rows)
    for support in (0.1, 0.001):
        got = exact_dedup.exact_duplicates(docs, support=support).collect()
        assert sorted((r.doc_id or -1, -1 if r.keep_id is None else r.keep_id, r.group_size, r.text_sha256) for r in got) == \
            sorted((-1 if i is None else i or -1, k, n, s) for i, k, n, s in expected)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def targets_by_hand(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            return out | {s: left * weight[s] / total for s in open_}
        for s in above:
            out[s] = float(most * sizes[s])
            left -= out[s]
        open_ -= above
    return out


@pytest.mark.parametrize("rows_per_range", [50_000, 40])
def test_mixture_meets_its_targets(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(mixing, "RANGE_ROWS", rows_per_range)
    rng = np.random.default_rng(1)
    names = ["a", "b", "c", "d", "é", None, "Z", "empty"]
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))) or None, str(n) if n else None, 1.0)
            for i, n in enumerate(rng.choice(np.array(names[:-1], object), 900, p=[.5, .1, .1, .1, .1, .05, .05]))]
    rows.append((900, None, "empty", 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = targets_by_hand(sizes, (5, 2, 1), 3)
    got = mixing.mixture(docs).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        source = rows[r.doc_id][2]
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.source_size == sizes[source]
        assert abs(r.target - expected[source]) < 1e-6 and r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 31, source
    assert sorted(got) == sorted(mixing.mixture(docs.repartition(5)).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixture(docs.limit(0)).count() == 0 and mixing.mix(docs.limit(0)).count() == 0
