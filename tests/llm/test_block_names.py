"""Exact duplicates against a dictionary of texts, with hot groups and texts of many blocks."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from paddock.llm import block_names


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def made_rows():
    """Invented texts over few letters, so that blocks and whole texts recur; one text has a third of all rows."""
    rng = random.Random(6)
    texts = [None, "", "a", "A", "É", "é", "aaaa", "aaaaaaaa", "aaaaaaaab", "ab" * 500, "日本" * 5]
    texts += ["".join(rng.choices(["abcd", "abce", "ABCD"], k=rng.randrange(7))) + "x" * rng.randrange(3) for _ in range(300)]
    texts += ["the same again"] * 150
    return [(i * 37 % 1009, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_equal_texts(spark):
    rows, groups = made_rows(), defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in block_names.exact_duplicates(docs, block_bytes=4).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}


def test_one_row_stays_where_ids_repeat(spark):
    rows = [(1, "Ab"), (1, "ab"), (None, "c"), (None, "C"), (None, None), (2, "")]
    got = block_names.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text_sha256, r.kept) for r in got) == sorted(
        (hashlib.sha256(t).hexdigest(), k) for t in (b"ab", b"c", b"") for k in (False, True))
    assert [r.keep_id for r in got if r.text_sha256 == hashlib.sha256(b"").hexdigest()] == [2, 2]
    assert block_names.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
