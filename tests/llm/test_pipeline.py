from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from tokenizers import Tokenizer


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(i)))
        result = spark.read.parquet(str(tmp_path / str(i)))
        sizes.append(result.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == columns, name
            docs = result
    original, good, distinct, apart, mixed, encoded = sizes
    assert original > good > distinct > apart > 0 and encoded == mixed > 0
    # the mix takes documents whole and three times at most, and every one of them is encoded
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert max(taken.values()) <= 3
    assert Counter(r.doc_id for r in result.select("doc_id").collect()) == taken
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in result.collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
    assert corpus_pipeline.run(spark, sf0001).count() == encoded
