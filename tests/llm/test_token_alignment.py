from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import jobs
from fleetlens.llm.bpe import byte_characters
from fleetlens.llm.token_alignment import Alignment

# texts made up for the test
TEXTS = ["", None, " ", "  ", "a ", " a", "a  b", "a \n b\n\n  c", "▁", "a▁ b c", "a\x00 b", "<|endoftext|> <s> <0x41>",
         "日本語 のテキスト 🙂", "=" * 3000, " " * 500 + "x", "a\x1c b !\x1c c", "a\xa0 b   c", "\n", "tab\t tab", "x" * 20000,
         "don't  can't", "﻿hi é", "the same words", "the same words"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_one_by_one(rows, files):
    """Groups by walking along both token lists of each whole text; then counts over all pairs."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    as_byte = {chr(c): b for b, c in {**{b: b for b in range(256)}, **byte_characters()}.items()}
    groups = {}
    for doc_id, text in rows:
        groups[doc_id] = []
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(as_byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        i = j = end_a = end_b = 0
        group = [], []
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a += len(bytes_a[i])
                group[0].append(a[i])
                i += 1
            else:
                end_b += len(bytes_b[j])
                group[1].append(b[j])
                j += 1
            if end_a == end_b:
                groups[doc_id].append(group)
                group = [], []
    links = {d: Counter((p, q) for a, b in g for p in a for q in b) for d, g in groups.items()}
    counts = Counter(pair for of_doc in links.values() for pair in of_doc)
    highest = defaultdict(int)
    for (p, _), n in counts.items():
        highest[p] = max(highest[p], n)
    per_doc = {}
    for d, found in groups.items():
        line = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        per_doc[d] = (d, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[d].values()),
                      sum(n for pair, n in links[d].items() if counts[pair] == highest[pair[0]]),
                      sum(n * counts[pair] for pair, n in links[d].items()),
                      hashlib.sha256(line.encode()).hexdigest() if found else "")
    return per_doc, {(*pair, n, n == highest[pair[0]]) for pair, n in counts.items()}


def test_odd_texts_and_pairs(spark, files):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, chunk string").repartition(3)
    alignment = Alignment(docs, *files)
    per_doc, pairs = aligned_one_by_one(rows, files)
    assert {r[0]: tuple(r) for r in alignment.documents().collect()} == per_doc
    assert {tuple(r) for r in alignment.pairs().collect()} == pairs


def test_all_documents(spark, odd, files):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = jobs.token_links(spark, odd).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r) for r in got} == aligned_one_by_one(rows, files)[0]


def test_rows_without_id_repeated_rows_and_empty_table(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    got = Alignment(docs, *files).documents().collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 1]
    assert {(r.n_links, r.count_sum) for r in got} == {(got[0].n_links, 3 * got[0].n_links)}
    assert Alignment(docs.limit(0), *files).documents().count() == 0
