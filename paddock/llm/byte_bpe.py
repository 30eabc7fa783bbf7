"""Byte-level BPE encoding and decoding with padded numpy matrices.

Texts are cut into pieces by the split pattern. The distinct pieces of a slice are grouped by byte
length into matrices with one piece per row. In every round each row merges its leftmost pair of
minimum rank, which shortens all rows by one; rows without a mergeable pair leave the matrix. Pair
ranks come from an open-addressing hash table held in two arrays. Only pieces longer than
``LONG_PIECE`` bytes, for which shifting whole rows would be quadratic, go through a heap of pairs
that performs the same merges.

Encoding is a map over the texts: no shuffle, and memory bounded by the slice size and the longest text.
NULL texts encode as empty ones; repeated rows and other columns pass through unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 256
#: Characters of text handled at a time, and pieces remembered between slices.
SLICE_CHARS = 1_000_000
CACHE_PIECES = 300_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the driver; small (about 1 MB), it travels with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def default_rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, content: bytes, pattern: str = PATTERN) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
        self.split = regex.compile(pattern).findall
        self.size = max(ranks.values()) + 1
        self.token_bytes = np.empty(self.size, object)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.decimal = np.array([str(i) for i in range(self.size)], object)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self._fill_table(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.known: dict[str, np.ndarray] = {}

    def _fill_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Linear probing; all keys still homeless try the next slot together."""
        self.bits = max(8, int(len(keys) * 8).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == np.uint64(2**64 - 1))
            winners = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[winners]], self.ranks[slot[winners]] = keys[winners], ranks[winners]
            left = np.ones(len(keys), bool)
            left[winners] = False
            keys, ranks, slot = keys[left], ranks[left], (slot[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NO_PAIR`` where the vocabulary has none."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != np.uint64(2**64 - 1)))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != np.uint64(2**64 - 1))]
        return out

    def _merge_rows(self, ids: np.ndarray, where: np.ndarray, out: list) -> None:
        """Merges every row of ``ids`` to its end and stores it in ``out`` at its index in ``where``."""
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            if ids.shape[1] == 1:
                done = np.ones(len(ids), bool)
            else:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(ids)), at]
                done = best == NO_PAIR
            if done.any():
                for i, row in zip(where[done].tolist(), ids[done]):
                    out[i] = row
                if done.all():
                    return
                ids, ranks, where, at, best = ids[~done], ranks[~done], where[~done], at[~done], best[~done]
            rows, width = np.arange(len(ids)), ids.shape[1]
            ids[rows, at] = best
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            if width == 2:
                continue
            keep = np.ones(ranks.shape, bool)
            keep[rows, at] = False  # the merged pair goes; its neighbours are ranked anew
            ranks = ranks[keep].reshape(len(rows), width - 2)
            before, after = at > 0, at < width - 2
            r, c = rows[before], at[before]
            ranks[r, c - 1] = self.pair_ranks(ids[r, c - 1], ids[r, c])
            r, c = rows[after], at[after]
            ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one long piece: a heap of (rank, position) over a linked list."""
        n = len(ids)
        tokens, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = self.pair_ranks(ids[:-1], ids[1:]).tolist() + [int(NO_PAIR)]
        heap = [(r, i) for i, r in enumerate(rank_at) if r != NO_PAIR]
        heapq.heapify(heap)

        def rank(i: int) -> None:
            j = after[i]
            rank_at[i] = int(self.pair_ranks(np.array([tokens[i]]), np.array([tokens[j]]))[0]) if j < n else int(NO_PAIR)
            if rank_at[i] != NO_PAIR:
                heapq.heappush(heap, (rank_at[i], i))

        while heap:
            r, i = heapq.heappop(heap)
            if rank_at[i] != r:
                continue
            j = after[i]
            tokens[i], rank_at[j], after[i] = r, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            rank(i)
            if before[i] >= 0:
                rank(before[i])
        out, i = [], 0
        while i < n:
            out.append(tokens[i])
            i = after[i]
        return np.array(out, np.int32)

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Token ids of each piece."""
        raw = [p.encode() for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        out: list = [None] * len(raw)
        order = np.argsort(size, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(raw) else []:
            width = int(size[group[0]])
            for part in np.array_split(group, -(-len(group) * width // 4_000_000) or 1):
                ids = self.byte_ids[np.frombuffer(b"".join([raw[i] for i in part.tolist()]), np.uint8)]
                if width > LONG_PIECE:
                    for i, row in zip(part.tolist(), ids.reshape(-1, width)):
                        out[i] = self._merge_long(row)
                elif width:
                    self._merge_rows(ids.reshape(-1, width), part, out)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        pieces = [self.split(t) for t in texts]
        known = self.known
        new = list({p for ps in pieces for p in ps if p not in known})
        if len(known) + len(new) > CACHE_PIECES:
            known.clear()
            new = list({p for ps in pieces for p in ps})
        known.update(zip(new, self.encode_pieces(new)))
        return [np.concatenate([known[p] for p in ps]) if ps else np.zeros(0, np.int32) for ps in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.token_bytes[ids].tolist())


def small_lists(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``SLICE_CHARS``; NULL is empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= SLICE_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def map_tokens(docs: DataFrame, content: bytes, text: str, columns: list[tuple[str, T.DataType, Callable]]) -> DataFrame:
    """``docs`` with each of ``columns`` (name, type, function of encoder and ids) in place of ``text``."""
    kept = [c for c in docs.columns if c not in {text, *(name for name, _, _ in columns)}]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(n, t) for n, t, _ in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(content)
        for batch in batches:
            done = 0
            for texts in small_lists(batch.column(text)):
                ids = coder.encode(texts)
                part = batch.slice(done, len(texts))
                done += len(texts)
                made = [pa.array([f(coder, x) for x in ids]) for _, _, f in columns]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, kept + [n for n, _, _ in columns])

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replaces ``text``, and a column already called ``ids``, by an array of token ids; the other columns stay."""
    return map_tokens(docs, read_ranks(ranks_path or default_rank_file()), text,
                      [(ids, T.ArrayType(T.IntegerType()), lambda coder, x: x)])


def decode(tokens: DataFrame, ranks_path: str | None = None, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Replaces ``ids`` by the text they stand for; NULL ids give an empty text."""
    content, kept = read_ranks(ranks_path or default_rank_file()), [c for c in tokens.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(content)
        for batch in batches:
            texts = [coder.decode(np.array(x.as_py() or [], np.int64)).decode("utf-8", "replace") for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())], kept + [text])

    return tokens.mapInArrow(run, T.StructType([tokens.schema[c] for c in kept] + [T.StructField(text, T.StringType())]))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids and of what they decode to."""
    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    return map_tokens(docs.select("doc_id", "text"), read_ranks(ranks_path or default_rank_file()), "text", [
        ("n_tokens", T.LongType(), lambda coder, x: len(x)),
        ("ids_sha256", T.StringType(), lambda coder, x: digest(",".join(coder.decimal[x].tolist()).encode())),
        ("decoded_sha256", T.StringType(), lambda coder, x: digest(coder.decode(x)))])
