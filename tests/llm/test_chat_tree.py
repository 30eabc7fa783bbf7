"""Chat trees: exact round trip, shared turns written once, and a mask over assistant texts only."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from paddock.llm import chat_tree


def made_turns():
    """Invented conversations that branch after common turns, with marker look-alikes, NULLs and repeats."""
    rng = random.Random(8)
    texts = ["hi", "</turn>", "&lt; & <text>", None, "", "é😀\n", "### Assistant:", "x" * 3000]
    rows = []
    for conv in range(300):
        talk = ["hi", *[rng.choice(texts) for _ in range(rng.randrange(6))]]
        rows += [(conv, turn, "assistant" if turn % 2 else rng.choice(["user", "user", None, "<s>"]), t) for turn, t in enumerate(talk)]
    return rows + [(900, 1, "assistant", "same turn b"), (900, 1, "assistant", "same turn a"), (None, 0, "user", "no id")]


def test_round_trip_and_sharing(spark, scratch):
    rows, talks = made_turns(), defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn, role or "", text or ""))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = f"{scratch}/chat"
    got = {r.conv_id: r for r in chat_tree.formatted_digests(turns, path).collect()}
    assert set(got) == set(talks)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, talk in talks.items():
        learned = "".join(t for _, r, t in sorted(talk) if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(talk), digest("".join(f"{a}\n{b}\n" for _, a, b in sorted(talk))))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    written = spark.read.parquet(path).collect()
    for r in written:
        assert r.position == sum(a.end - a.start for a in r.ancestors)
        assert r.position + len(r.tokens) == got[r.conv_id].n_tokens
    # Within a sequence no turn is written twice below the same beginning.
    assert sum(len(r.tokens) for r in written) < 0.7 * sum(r.n_tokens for r in got.values())
    formatted = {r.conv_id: r for r in chat_tree.read_conversations(spark, path).collect()}
    for conv, talk in talks.items():
        text = "".join(f"<turn>{chat_tree.escape(r)}<text>{chat_tree.escape(t)}</turn>" for _, r, t in sorted(talk))
        assert formatted[conv].formatted == text and got[conv].formatted_chars == len(text)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_tree.formatted_digests(none, f"{scratch}/no-chat").collect() == []
