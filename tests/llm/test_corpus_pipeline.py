"""The corpus pipeline end to end over a table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from paddock.llm import byte_bpe


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert not docs.where("text RLIKE 'token = \"[0-9a-f]{20,}'").count()


def test_run_gives_decodable_tokens(spark, odd):
    texts = byte_bpe.decode(corpus_pipeline.run(spark, odd)).select("text", "n_chars").collect()
    assert texts and all(len(r.text) == r.n_chars for r in texts)
