"""Near-duplicates against brute force over shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.llm import near_duplicates as nd


def shingles(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_force(rows):
    """``doc_id -> (n_shingles, component)``, all pairs compared."""
    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_rows():
    """Invented texts: families of edited copies, many of them near the threshold, and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "one Two three"), (1004, "ONE two  three\n"), (1005, "one two"),
            (1006, "a b c d e f"), (1007, "É b c d e"), (1008, "é b c d e")]
    for family in range(12):
        base = [word() for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 7 % 997, " ".join(copy)))
    return rows


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 8)  # so that groups are cut into several blocks
    rows = made_rows()
    assert len({i for i, _ in rows}) == len(rows)
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_work_on_a_large_group_grows_with_its_size(spark, monkeypatch):
    """Members sent for one group of near copies; made-up texts that differ in one word each."""
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(nd, "PIVOTS", 4)
    deal, sent, base = nd._dealt, [], [f"w{i}" for i in range(200)]
    monkeypatch.setattr(nd, "_dealt", lambda groups, where: sent.append(deal(groups, where).count()) or deal(groups, where))
    totals = []
    for n in (300, 600):
        texts = [(i, " ".join([*base[: i % 200], f"x{i}", *base[i % 200:]])) for i in range(n)]
        got = nd.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
        assert got.where("component_id = 0").count() == n
        totals.append(sum(sent))
        sent.clear()
    assert totals[1] < 3 * totals[0]


def test_one_row_stays_per_group_with_all_columns(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (None, "alone in here", 3), (9, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int").withColumns({"_key": F.lit("k"), "component": F.lit("c")})
    assert sorted(r.class_id for r in nd.drop_near_duplicates(docs).collect()) == [2, 3, 4, 5]
    assert nd.drop_near_duplicates(docs).columns == docs.columns
    unnamed = spark.createDataFrame([(None, text), (None, text.upper()), (7, "a b c d e"), (7, "A b c d e"), (None, "x y")], "doc_id long, text string")
    assert nd.drop_near_duplicates(unnamed).count() == 3
    assert nd.drop_near_duplicates(docs.where(F.lit(False))).collect() == []


def test_estimate_is_unbiased():
    import numpy as np

    rng = np.random.default_rng(1)
    for share in (0.2, 0.75, 1.0):
        n, off = 3000, []
        for _ in range(20):
            both = rng.integers(0, 2**64, int(n * share), dtype=np.uint64)
            sets = [np.concatenate([both, rng.integers(0, 2**64, (n - len(both)) // 2, dtype=np.uint64)]) for _ in range(2)]
            bits = nd.sign(sets)[2]
            off.append(float(nd.estimate(bits[:1], bits[1:])[0]) - len(both) / (len(both) + 2 * ((n - len(both)) // 2)))
        assert abs(sum(off) / 20) < 0.03
