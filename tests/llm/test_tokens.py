"""Tokenisation: BPE against the reference encoder, token files as an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from paddock.llm import byte_bpe, token_files

# Invented odd texts: blanks, controls, long runs, several scripts, special-token look-alikes.
ODD = [None, "", "a", "  ", "x\x1cy \x1d z", "   a", "a\u0085b", "don't it's", "a" * 5000, "ab" * 3000, "日本語 テキスト" * 50,
       "😀😀 ok", "\r\n\n  x \t", "१२३ ⅷ ½", "<|endoftext|> </w>", "é" * 300, "\x00\x01", "é ́", "Σας ΣΑΣ", "same", "same", "İ. xİ, क़. é. ok, a_."]
COLUMNS = "doc_id long, text string, n_tokens int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(None if i == 3 else 50 - i, t, i) for i, t in enumerate(ODD)], COLUMNS)


def test_bpe_matches_the_reference_encoder_and_round_trips(docs):
    ranks = {base64.b64decode(a): int(b) for a, b in
             map(bytes.split, byte_bpe.read_ranks(byte_bpe.default_rank_file()).splitlines())}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.encode(docs)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"]
    got = {r.n_tokens: r.token_ids for r in tokens.collect()}
    assert got == {i: plain.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert {r.n_tokens: r.text for r in byte_bpe.decode(tokens).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_digests_of_ids_and_decoded_texts(docs):
    plain = byte_bpe.encode(docs).collect()
    digests = {(r.doc_id, r.n_tokens): r for r in byte_bpe.token_digests(docs.select("doc_id", "text")).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for r in plain:
        found = digests[r.doc_id, len(r.token_ids)]
        assert found.ids_sha256 == sha(",".join(map(str, r.token_ids)).encode()) and found.decoded_sha256 == sha((ODD[r.n_tokens] or "").encode())


def test_empty_tables(docs, spark, scratch):
    assert byte_bpe.token_digests(docs.limit(0)).collect() == []
    path = f"{scratch}/no-tokens"
    token_files.write_token_files(docs.limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.read_documents(spark, path).collect() == []


def test_codes_give_every_position():
    rng = np.random.default_rng(3)
    ids = (rng.integers(0, 2**32, 3000, dtype=np.uint64) >> rng.integers(0, 32, 3000, dtype=np.uint64)).astype(np.uint32)
    codes = token_files.Codes(*token_files.pack_codes(ids))
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    for a, b in [(0, 3000), (511, 513), (7, 7), (1024, 2999)]:
        assert codes.read(a, b).tolist() == ids[a:b].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_token_files_match_the_tokenizer(docs, spark, scratch, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    with open(file, encoding="utf-8") as f:
        assert token_files.encodes_words(f.read()) == (name == "word_bpe_49k")
    path = f"{scratch}/{name}"
    token_files.write_token_files(docs, path, file)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    start, expected = 0, {}
    for doc_id, text in sorted(((None if i == 3 else 50 - i, t) for i, t in enumerate(ODD)), key=lambda x: x[0] or 0):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_documents(spark, path).collect()} == expected
    part = spark.read.parquet(path).orderBy("part").first()
    assert token_files.token_at(spark, path, part.part, part.n_tokens - 1) == 2


def test_end_marks_are_found_without_a_look_at_every_letter():
    """The search must cost a fraction of one that tests the character before each position."""
    import re
    import timeit

    text = "word " * 400_000
    every_letter = re.compile(r"(?<=[^\W_])([.,])")
    slow, fast = (min(timeit.repeat(lambda: pattern.sub(r" \1", text), number=1, repeat=5)) for pattern in (
        every_letter, token_files.WordEncoder.END_MARK))
    assert 2 * fast < slow
    assert token_files.WordEncoder.END_MARK.sub(r" \1", "a. b.. 1,\n_. c") == "a . b.. 1 ,\n_. c"


def test_new_ascii_words_skip_normalising_and_words_in_use_are_kept(monkeypatch):
    """A full memory forgets only words that the texts at hand lack, and ids stay those of the whole tokenizer."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    encoder, plain, whole = token_files.WordEncoder(model), token_files.TextEncoder(model), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: whole.extend(texts) or ids(texts))
    monkeypatch.setattr(token_files, "CACHE_WORDS", 12)
    # Invented texts: marks, digits and short forms within words, odd blanks, special-token look-alikes.
    for texts in (["Don't stop, it's 1234_x.", "", "<|endoftext|>a\x0bb\x0cc\td"], ["stop it's new!!! we'll've ''s", "NEW 3.5%,"]):
        assert [x.tolist() for x in encoder.encode(texts, 2)] == [x.tolist() for x in plain.encode(texts, 2)]
    assert whole == []
    assert "stop" in encoder.known and "don't" not in encoder.known
    texts = ["stop \x01 é\x1f \x7f 日本 x", "É. ÀB"]
    assert [x.tolist() for x in encoder.encode(texts, 2)] == [x.tolist() for x in plain.encode(texts, 2)]
