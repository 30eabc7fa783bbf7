"""Two tokenizers' tokens aligned by the bytes they cover, and how often their ids stand for each other.

All tokens of both sides are sorted by their first byte; a running maximum of their ends shows where no token reaches
across, which cuts the text into the smallest groups that both sides tile. Within a group every token of one side is
linked with every token of the other.

How many documents link a pair of ids is a figure of the whole corpus. Documents travel in parts, each with one list of its
distinct pairs and how many of its documents hold them, so only those lists are shuffled by pair; a pair that every
document holds has one row per part. The totals return to their parts the same way.

A text that is NULL, empty or spelt differently by one of the tokenizers has no tokens. Repeated rows count as documents
of their own. Memory grows with a part and with the links of its largest group.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.byte_bpe import PATTERN, small_lists
from paddock.llm.near_duplicates import stored

#: Links of the documents of a part, about; one longer document is a part of its own.
PART_LINKS = 4_000_000
SPACE = "▁"

PART_SCHEMA = ("part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "links array<int>, times array<long>, pairs array<long>, holders array<long>")


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each interval's group; a group ends where an interval starts at or behind all ends before it."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return group


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often (or with what total weight) each occurs."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights, len(found)).astype(np.int64)


class Aligner:
    """Aligns texts encoded by a byte-level BPE rank file (A) and by a sentencepiece model (B), which puts a space first."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        import sentencepiece
        import tiktoken

        tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes_a[i] = token
        self.length_a, self.length_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], object)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both sides per text, none where a side does not spell the text with a space before it."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = f" {text}"
            a, raw = self.a.encode_ordinary(spaced), spaced.encode()
            same = text and b"".join([self.bytes_a[i] for i in a]) == raw and b"".join([self.bytes_b[i] for i in b]) == raw
            yield (a, b) if same else ([], [])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its numbers of A tokens, B tokens, groups and links, and its groups in writing; then all links.

        Links come as the text's place in the list, the pair ``a << 32 | b`` and how often it occurs there.
        """
        ids = list(self.encode(texts))
        n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for x in ids for i in x[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        ends = np.concatenate([np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])])
        group = coalesced(ends - np.concatenate([self.length_a[a], self.length_b[b]]), ends)
        group_a, group_b = group[:len(a)], group[len(a):]
        text_of = np.zeros(int(group.max()) + 1 if len(group) else 0, np.int64)
        text_of[group_a] = np.repeat(np.arange(len(ids)), n_a)
        in_a, in_b = np.bincount(group_a, minlength=len(text_of)), np.bincount(group_b, minlength=len(text_of))

        # Equal ids of a group are linked once, with their numbers multiplied.
        (key_a, times_a), (key_b, times_b) = _counted(group_a * self.size + a), _counted(group_b * self.size + b)
        others = np.bincount(key_b // self.size, minlength=len(text_of))
        first, many = np.cumsum(others) - others, others[key_a // self.size]
        left = np.repeat(np.arange(len(key_a)), many)
        right = np.arange(len(left)) + np.repeat(first[key_a // self.size] - np.cumsum(many) + many, many)
        size, text = self.size, text_of[key_a[left] // self.size]
        links, times = _counted((text * size + key_a[left] % size) * size + key_b[right] % size, times_a[left] * times_b[right])
        pairs = links // size % size << 32 | links % size

        totals = [np.bincount(text_of, w, len(ids)).astype(np.int64) for w in (None, in_a * in_b)]
        return np.stack([n_a, n_b, *totals], axis=1), self._written(a, b, text_of[group], group, len(ids)), links // size**2, pairs, times

    def _written(self, a: np.ndarray, b: np.ndarray, text: np.ndarray, group: np.ndarray, texts: int) -> list[str]:
        """``a1,a2|b1;a3|b2`` per text: groups in order, each with its A ids, then its B ids."""
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        side, same = side[order], np.diff(group[order]) == 0
        mark = np.full(len(order), 2)  # what follows: "," within a side, "|" between sides, ";" between groups
        mark[:-1][same] = np.diff(side)[same]
        parts = self.written[np.concatenate([a, b])[order] + mark * self.size].tolist()
        ends = np.cumsum(np.bincount(text, minlength=texts)).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept from one task to the next."""
    return Aligner(ranks, model)


def _lists(sizes: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def align_documents(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Aligns ``docs(doc_id, text)`` and stores the result in parts, with the columns of ``PART_SCHEMA``.

    A document's row has its figures and its links: places in its part's list of pairs, and how often each occurs. One
    more row per part, the only one with ``pairs``, is that list, with the number of its documents that hold each pair.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = ranks.read(), model.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, held, links = _aligner(*files), TaskContext.get().partitionId() << 32, [], 0
        names = [c.split()[0] for c in PART_SCHEMA.split(", ")]

        def close() -> Iterator[pa.RecordBatch]:
            pairs, at = np.unique(np.concatenate([h[4] for h in held]), return_inverse=True)
            for ids, figures, digests, sizes, found, times in held:
                n, codes, at = len(ids), at[:len(found)], at[len(found):]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int64()), ids, *[pa.array(f) for f in figures.T], pa.array(digests, pa.string()),
                     _lists(sizes, codes, pa.int32()), _lists(sizes, times, pa.int64()), *[pa.nulls(n, pa.list_(pa.int64()))] * 2], names)
            holders = np.bincount(np.searchsorted(pairs, np.concatenate([h[4] for h in held])), minlength=len(pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), *[pa.nulls(1, pa.int64())] * 5, pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())),
                 pa.nulls(1, pa.list_(pa.int64())), _lists(np.array([len(pairs)]), pairs, pa.int64()),
                 _lists(np.array([len(pairs)]), holders, pa.int64())], names)

        for batch in batches:
            done = 0
            for texts in small_lists(batch.column("text")):
                figures, groups, text, found, times = aligner.align(texts)
                ids = batch.column("doc_id").slice(done, len(texts))
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                held.append((ids, figures, digests, np.bincount(text, minlength=len(texts)), found, times))
                done, links = done + len(texts), links + len(found)
                if links >= PART_LINKS:
                    yield from close()
                    part, held, links = part + 1, [], 0
        if held:
            yield from close()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PART_SCHEMA), "token_alignment")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents link the pair, and whether no other pair of its A id is in more.

    The largest count per A id is broadcast: one row per token of a vocabulary, whatever the corpus.
    """
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("documents"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _weighed(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a part with what the corpus tells about their links."""
    count, best = (np.zeros(known.num_rows, np.int64) for _ in range(2))
    count[known.column("link").to_numpy()] = known.column("documents").to_numpy()
    best[known.column("link").to_numpy()] = known.column("best").to_numpy()
    links = documents.column("links").combine_chunks()
    codes, times = links.flatten().to_numpy(), documents.column("times").combine_chunks().flatten().to_numpy()
    ends = np.cumsum(links.value_lengths().to_numpy())
    for name, values in (("n_best", best), ("count_sum", count)):
        total = np.concatenate([[0], np.cumsum(times * values[codes])])
        documents = documents.append_column(name, pa.array(total[ends] - total[np.concatenate([[0], ends[:-1]])]))
    return documents.drop_columns(["part", "links", "times"])


def alignment_digests(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Per document the size of its alignment, a digest of its groups, and how common its links are in the corpus.

    ``n_best`` counts the links whose pair is in as many documents as any pair of the same A id, ``count_sum`` sums over
    the links how many documents hold their pair. Documents without tokens have zeros and an empty digest.
    """
    aligned = align_documents(docs, ranks_path, model_path)
    listed = aligned.where("pairs IS NOT NULL").select("part", F.posexplode("pairs").alias("link", "pair"))
    counts = stored(pair_counts(aligned), "token_alignment")
    known = listed.join(counts, "pair").select(F.col("part").alias("of"), "link", "documents", "best")
    figures = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return aligned.where("pairs IS NULL").drop("pairs", "holders").groupBy("part").cogroup(known.groupBy("of")).applyInArrow(
        _weighed, f"{figures}, n_best long, count_sum long")
