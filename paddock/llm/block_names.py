"""Exact duplicates by deterministic naming: blocks of text become integers, then pairs of integers do, up to one per document.

1. Every text, with A-Z lowered, is cut into blocks of ``BLOCK_BYTES``. The distinct blocks are sorted, and a block's place is
   its name. Sorting compares whole blocks, so two have the same name only if they are equal.
2. The names of neighbouring blocks form pairs, whose distinct values are sorted and named in turn. Each level halves the
   sequences, until every document has one name: its identity.

Only distinct blocks are shuffled as text, counted before the shuffle. Documents remember their blocks by 128-bit digests; a
digest that two different blocks share would stop the job instead of joining them. A name that a large share of the rows
has is looked up without gathering those rows in one task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.near_duplicates import stored
from paddock.operators.skew import frequent, lookup

BLOCK_BYTES = 4096
#: Text bytes whose blocks are counted before they leave a task.
COUNTED_BYTES = 16_000_000


def _lowered(text: str | None) -> bytes:
    """UTF-8 with A-Z lowered; other letters keep their case."""
    return (text or "").encode().lower()


def _blocks(raw: bytes, size: int) -> list[bytes]:
    """At least one block: that of an empty text is empty."""
    return [raw[i: i + size] for i in range(0, len(raw), size)] or [b""]


def _digest(block: bytes) -> tuple[int, int]:
    both = hashlib.blake2b(block, digest_size=16).digest()
    return int.from_bytes(both[:8], "little", signed=True), int.from_bytes(both[8:], "little", signed=True)


def _signed(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Per document its digest and those of its blocks."""
    pair = pa.struct([("high", pa.int64()), ("low", pa.int64())])
    for batch in batches:
        digests, blocks = [], []
        for text in batch.column("text"):
            raw = _lowered(text.as_py())
            digests.append(hashlib.sha256(raw).hexdigest())
            blocks.append([dict(zip(("high", "low"), _digest(b))) for b in _blocks(raw, block_bytes)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(blocks, pa.list_(pair))],
                                         ["doc_id", "text_sha256", "blocks"])


def _counted_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Distinct blocks of a stretch of documents with their digests and numbers."""
    def rows(found: Counter[bytes]) -> pa.RecordBatch:
        digests = [_digest(b) for b in found]
        return pa.RecordBatch.from_arrays([*[pa.array([d[i] for d in digests], pa.int64()) for i in (0, 1)], pa.array(list(found), pa.binary()),
                                           pa.array(list(found.values()), pa.int64())], ["high", "low", "block", "n"])

    found, size = Counter(), 0
    for batch in batches:
        for text in batch.column("text"):
            raw = _lowered(text.as_py())
            found.update(_blocks(raw, block_bytes))
            size += len(raw)
            if size >= COUNTED_BYTES:
                yield rows(found)
                found, size = Counter(), 0
    if found:
        yield rows(found)


def _named(things: DataFrame, keys: list[str]) -> DataFrame:
    """``things`` sorted by ``keys`` within their partitions, with their place over all partitions as ``name``."""
    return things.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``row, doc_id, text_sha256, level, name``.

    ``level`` and ``name`` together are equal for two rows exactly if their texts are equal after lowering A-Z. ``row`` is a
    number of the row's own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = texts.mapInArrow(partial(_signed, block_bytes=block_bytes),
                              "doc_id long, text_sha256 string, blocks array<struct<high:long,low:long>>")
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "block_names")
    counted = texts.mapInArrow(partial(_counted_blocks, block_bytes=block_bytes), "high long, low long, block binary, n long")
    distinct = counted.groupBy("high", "low", "block").agg(F.sum("n").alias("n"))
    names = stored(_named(distinct, ["block"]).drop("block"), "block_names")
    if names.groupBy("high", "low").count().where("count > 1").limit(1).count():
        raise ValueError("two different blocks share a digest")

    sequence = signed.select("row", F.size("blocks").alias("length"), F.posexplode("blocks").alias("at", "b")).select(
        "row", "length", "at", F.col("b.high").alias("high"), F.col("b.low").alias("low"))
    sequence = stored(lookup(sequence, names, ["high", "low"], frequent(names, "n")).select("row", "length", "at", "name"), "block_names")
    level, done = 0, None
    while True:
        ready = sequence.where("length = 1").select("row", F.lit(level).alias("level"), "name")
        done = ready if done is None else done.union(ready)
        longer = sequence.where("length > 1")
        if not longer.limit(1).count():
            return signed.drop("blocks").join(done, "row")
        second = F.col("at") % 2 == 1
        pairs = stored(longer.groupBy("row", "length", F.shiftright("at", 1).alias("at")).agg(
            F.max(F.when(~second, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right")), "block_names")  # an odd last one has no partner
        names = stored(_named(pairs.groupBy("left", "right").agg(F.count("*").alias("n")), ["left", "right"]), "block_names")
        sequence = stored(lookup(pairs, names, ["left", "right"], frequent(names, "n")).select(
            "row", F.ceil(F.col("length") / 2).cast("int").alias("length"), "at", "name"), "block_names")
        level += 1


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are after lowering A-Z; NULL counts as empty. Of equal texts the row with the largest ``doc_id``
    stays, exactly one even where ids repeat or are all NULL. ``text_sha256`` is that of the lowered text.
    """
    named = stored(document_names(docs, block_bytes), "block_names")
    groups = stored(named.groupBy("name", "level").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")),
                    "block_names")
    found = lookup(named, groups, ["name", "level"], frequent(groups, "group_size"))
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("keep.row") == F.col("row")).alias("kept"),
                        "text_sha256")
