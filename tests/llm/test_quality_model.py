"""Quality model on held-out labels."""

from __future__ import annotations

import numpy as np

from paddock.llm import quality_model


def test_frequent_words_have_vectors_of_their_own(spark):
    """Context sums of invented words, against a loop over their neighbours."""
    texts = ["one two three", "two one", "three", None, "one two two"]
    table = quality_model.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    key = lambda w: int(quality_model.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0])
    assert sorted(map(key, ("one", "two", "three"))) == table.own.tolist()
    for word in ("one", "two", "three"):
        total = np.zeros(quality_model.WIDTH)
        for words in [(t or "").split() for t in texts]:
            for i, w in enumerate(words):
                for j in range(max(0, i - 2), min(len(words), i + 3)):
                    for n in range(quality_model.NON_ZEROS if w == word and i != j else 0):
                        h = key(words[j])
                        total[(h >> 8 * n) % quality_model.WIDTH] += 1 - 2 * (h >> 40 + n & 1)
        row = int(table.rows(np.array([key(word)], np.uint64))[0])
        assert np.allclose(table.vectors[row], total / np.linalg.norm(total), atol=1e-6)


def test_held_out_accuracy_and_calibration(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_model.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    y, s = np.array([r.quality for r in rows]), np.array([r.score for r in rows])
    good, bad = s[y == 1], s[y == 0]
    assert len(bad) > 50 and (good[:, None] > bad[None]).mean() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert abs(s.mean() - y.mean()) < 0.03


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b"), (3, "w " * 50000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_model.quality_scores(docs, none).collect()] == [0.5] * 5
    one = spark.createDataFrame([(3, 1), (3, None), (9, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality_model.quality_scores(docs, one).collect())
    assert quality_model.quality_scores(docs.limit(0), none).collect() == []
