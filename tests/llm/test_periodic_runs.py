"""Runs of repeated words against every period tried at every place."""

from __future__ import annotations

import hashlib
import random

from paddock.llm import periodic_runs


def brute_force(words):
    """All stretches with their smallest period, by trying each period over the whole text."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)  # smaller periods come first
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts():
    """Invented texts: random ones over few words, repeated passages of many periods, nested and touching ones, and odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a " * 3000, "é x é x é x é x", "A a A a A a A a", "a\x1cb " * 8]
    for _ in range(300):
        words = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(60))
        for _ in range(rng.randrange(4)):
            part = rng.choices("abc", k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 40]))
            words += (part * 9)[: int(len(part) * rng.uniform(3, 9))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = dict(enumerate(made_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    assert set(got) == set(digests) == set(texts)
    assert sum(len(r.runs) for r in got.values()) > 300
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        runs = brute_force(words)
        assert [tuple(r) for r in got[doc_id].runs] == runs, text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got[doc_id].collapsed == collapsed.decode()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert tuple(digests[doc_id])[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(none)).collect() == []
