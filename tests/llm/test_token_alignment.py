"""Token alignment against a plain walk over both tokenizers' boundaries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import token_alignment

# Invented odd texts: blanks, marks that only one tokenizer takes for a space, byte fallback, special-token look-alikes.
ODD = [None, "", " ", "a", "the cat sat", "the cat sat", "the  cat\n sat", "▁x", "a▁b", "日本語 テキスト", "😀😀 ok", "<|endoftext|> </s>", "don't it's 1234",
       "\x00\x01", "é ́", "unbelievable understandings", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, "the cat 日本 sat on the mat", "\r\n\t "]


def plain(rows):
    """``doc_id -> figures``, by stepping through the text to each place where both sides end."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    groups, holders = {}, defaultdict(set)
    for doc_id, text in rows:
        spaced, found = f" {text}".encode(), []
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
             for i in two.encode(text or "") for p in [two.id_to_piece(i)]]
        if text and b"".join(t for _, t in a) == spaced == b"".join(t for _, t in b):
            while a:
                left, right, x, y = [], [], 0, 0
                while x != y or not x:
                    if x <= y:
                        left.append(a[0][0])
                        x += len(a.pop(0)[1])
                    else:
                        right.append(b[0][0])
                        y += len(b.pop(0)[1])
                found.append((left, right))
        groups[doc_id] = found
        for left, right in found:
            for pair in ((p, q) for p in left for q in right):
                holders[pair].add(doc_id)
    most = Counter()
    for (p, _), docs in holders.items():
        most[p] = max(most[p], len(docs))
    out = {}
    for doc_id, found in groups.items():
        links = [(p, q) for left, right in found for p in left for q in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        out[doc_id] = (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
                       hashlib.sha256(text.encode()).hexdigest() if found else "",
                       sum(len(holders[link]) == most[link[0]] for link in links), sum(len(holders[link]) for link in links))
    return out


def aligned(docs):
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_digests(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def test_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_LINKS", 1)
    rows = [(i, t) for i, t in enumerate(ODD)]
    got = aligned(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows)
    assert len(got) == len(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab cd"), (1, "ab cd"), (None, "ab"), (None, None)], "doc_id long, text string")
    sums = sorted((r.n_links, r.count_sum) for r in aligned(docs).collect())
    assert sums == [(0, 0), (1, 3), (2, 5), (2, 5)]
    assert aligned(docs.limit(0)).collect() == []
