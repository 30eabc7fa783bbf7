"""Quality scores: random-indexing word vectors pooled per document, then a small neural network.

1. Every word has a fixed random index vector with few non-zeros. Its word vector is the sum of the index vectors of
   the words around it, over all documents: tasks add up their own table of vectors, and Spark sums the tables in slices.
   Spark counts all words first. Those that make up more than 1 / ``OWN_WORDS`` of the corpus, fewer than ``OWN_WORDS``, have
   a vector each; the rarer ones share ``SHARED_ROWS`` by their hash, so the table is bounded for any corpus.
2. A document is the mean of its words' vectors, with its length and variety.
3. A two-layer network in numpy learns from labelled documents; a temperature, fitted on rows it has not seen, makes its
   scores probabilities. At most about ``MAX_LABELLED`` labelled documents, drawn by a hash of their id, train it.

Words are runs of one kind of character (capitals, other letters, digits, marks), so that marks glued to words count by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import SPACES, span_hashes, text_slices
from paddock.llm.near_duplicates import stored

OWN_WORDS, SHARED_ROWS = 2**15, 2**12
#: Numbers of a vector (a power of two), non-zeros of an index vector, and how far the words around a word reach.
WIDTH, NON_ZEROS, REACH = 32, 4, 2
#: Rows of the vector table that are summed together.
SLICE_ROWS = 256
MAX_LABELLED = 20_000
HIDDEN, STEPS, BATCH, RATE, DECAY = 16, 1500, 256, 0.01, 1e-4

_KIND = np.full(256, 4, np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58], _KIND[SPACES] = 1, 2, 2, 3, 0


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and where each text's words begin (one entry more than texts)."""
    kind = _KIND[raw]
    new = np.ones(len(raw), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(raw)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(raw))
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [word_hashes(raw, offsets)[0] for _, _, raw, offsets in text_slices(batch.column("text"))]
        words, counts = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


@dataclass
class WordVectors:
    """Vectors of length one (or zero): first those of the words in ``own``, in its order, then the shared ones."""

    own: np.ndarray
    vectors: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word's vector."""
        shared = len(self.own) + (hashes % np.uint64(SHARED_ROWS)).astype(np.int64)
        if not len(self.own):
            return shared
        at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        return np.where(self.own[at] == hashes, at, shared)


def word_vectors(docs: DataFrame) -> WordVectors:
    """The word vectors of ``docs(text)``."""
    texts = docs.select("text")
    counts = stored(texts.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "quality_model")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = counts.where(F.col("n") * OWN_WORDS > total).select("word").toArrow().column("word")  # fewer than OWN_WORDS
    table = WordVectors(np.sort(own.to_numpy().view(np.uint64)), np.zeros((0, WIDTH), np.float32))
    size = -(-(len(own) + SHARED_ROWS) // SLICE_ROWS) * SLICE_ROWS * WIDTH

    def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, digits = np.zeros(size), np.arange(NON_ZEROS, dtype=np.uint64)
        for batch in batches:
            for _, _, raw, offsets in text_slices(batch.column("text")):
                hashes, begins = word_hashes(raw, offsets)
                text, row = np.repeat(np.arange(len(offsets) - 1), np.diff(begins)), table.rows(hashes) * WIDTH
                # The index vector of a word lies in the bits of its hash: places, then signs.
                places = (hashes[:, None] >> digits * np.uint64(8)) % np.uint64(WIDTH)
                signs = 1.0 - 2.0 * ((hashes[:, None] >> np.uint64(40) + digits) & np.uint64(1))
                for step in range(1, REACH + 1):
                    first = np.flatnonzero(text[step:] == text[:-step])
                    for word, near in ((first, first + step), (first + step, first)):
                        sums += np.bincount((row[word][:, None] + places[near].astype(np.int64)).ravel(), signs[near].ravel(), size)
        slices = sums.astype(np.float32).reshape(-1, SLICE_ROWS * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([x.tobytes() for x in slices], pa.binary())],
                                         ["slice", "sums"])

    def add(part: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in part.column("sums"))
        return pa.table([pa.array([part.column("slice")[0].as_py()], pa.int32()), pa.array([sums.astype(np.float32).tobytes()])], ["slice", "sums"])

    schema = "slice int, sums binary"
    vectors = np.zeros((size // WIDTH, WIDTH), np.float32)
    for r in texts.mapInArrow(context_sums, schema).groupBy("slice").applyInArrow(add, schema).collect():
        vectors[r.slice * SLICE_ROWS: (r.slice + 1) * SLICE_ROWS] = np.frombuffer(r.sums, np.float32).reshape(-1, WIDTH)
    table.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return table


def pooled(docs: DataFrame, table: WordVectors) -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id, features``; a text without words has zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, raw, offsets in text_slices(batch.column("text")):
                hashes, begins = word_hashes(raw, offsets)
                words, out = table.rows(hashes), np.zeros((n, WIDTH + 3), np.float32)
                for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                    if a < b:
                        kinds, counts = np.unique(words[a:b], return_counts=True)
                        mean = counts.astype(np.float32) @ table.vectors[kinds] / (b - a)
                        out[i] = [*mean, np.log1p(b - a), len(kinds) / (b - a), np.linalg.norm(mean)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), pa.array(out.tolist(), pa.list_(pa.float32()))],
                                                 ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<float>")


@dataclass
class Network:
    """Two layers on standardised features; ``temperature`` divides the output before it becomes a probability."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fits four fifths of the rows by Adam and the temperature on the rest.

    Without labels the score is one half everywhere; with labels of one kind it is near that label.
    """
    rng = np.random.default_rng(1)
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5:]
    spread = np.maximum(x[fit].std(axis=0), 1e-6) if len(fit) else np.ones(x.shape[1])
    net = Network(x[fit].mean(axis=0) if len(fit) else np.zeros(x.shape[1]), spread,
                  [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers]
    for step in range(1, STEPS + 1 if len(fit) else 1):
        rows = rng.choice(fit, min(BATCH, len(fit)), replace=False)
        z = (x[rows] - net.centre) / net.spread
        hidden = np.tanh(z @ net.layers[0] + net.layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.layers[2] + net.layers[3][0], -30, 30))) - y[rows]) / len(rows)
        back = error[:, None] * net.layers[2] * (1 - hidden**2)
        slopes = [z.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for w, g, (m, v) in zip(net.layers, slopes, moments):
            g = g + DECAY * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.mean(np.logaddexp(0, np.where(y[held] > 0.5, -1, 1) * net.raw(x[held]) / t)) for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def held_out() -> Column:
    """Documents whose labels are never learned from: ``crc32`` of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted``; ``labels(doc_id, quality)`` teach except where held out.

    NULL and empty texts are scored like any other, from their length. Documents labelled more than once count with their
    lowest label.
    """
    rows = stored(pooled(docs, word_vectors(docs)), "quality_model")
    marks = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, MAX_LABELLED / max(1, marks.count()))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = rows.join(drawn, "doc_id").orderBy("doc_id", "features").select("features", "quality").toArrow()
    x = np.array(sample.column("features").to_pylist(), float).reshape(-1, WIDTH + 3)
    net = train_network(x, sample.column("quality").to_numpy().astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = net.score(batch.column("features").flatten().to_numpy().reshape(-1, WIDTH + 3).astype(float))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
