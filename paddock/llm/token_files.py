"""Token ids in a file format that gives random access to any token.

A segment stores its ids as directly addressable codes: level 0 holds the lowest ``CHUNK_BITS`` bits of
every id, the next level holds the next bits of only those ids that need them, and so on. A bitmap per
level marks the ids that continue, and a directory of running counts finds an id's place in the next
level by one lookup and a few bit counts. No block is ever decoded to reach a token.

``write_token_files`` puts documents into ascending id order across part files of such segments, each
with an index of its documents. Files are Parquet, so any store Spark writes to can hold them; the
write is committed task by task and survives lost executors.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_BITS = 8
#: Bits that one entry of a rank directory covers.
RANK_BLOCK = 512
#: A segment is closed at the first document that ends beyond this many tokens.
SEGMENT_TOKENS = 500_000
#: Words whose ids a Python worker remembers, and characters it encodes at a time.
CACHE_WORDS = 800_000
SLICE_CHARS = 4_000_000
END_ID = 2
#: How tokenizers that put every distinct word through their merges alone split texts.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

SEGMENT_SCHEMA = ("part int, segment int, part_offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                  "chunks array<binary>, continues array<binary>, directory array<binary>")


def pack_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of non-negative ids."""
    rest, chunks, continues, directory = ids.astype(np.uint32), [], [], []
    while True:
        more = rest >> CHUNK_BITS > 0
        chunks.append((rest & (2**CHUNK_BITS - 1)).astype(np.uint8).tobytes())
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.uint32) if len(more) else more
        continues.append(np.packbits(more, bitorder="little").tobytes())
        directory.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        if not more.any():
            return chunks, continues, directory
        rest = rest[more] >> CHUNK_BITS


class Codes:
    """Reads ids of one segment by position."""

    def __init__(self, chunks: list[bytes], continues: list[bytes], directory: list[bytes]) -> None:
        self.chunks = [np.frombuffer(x, np.uint8) for x in chunks]
        self.continues = [np.frombuffer(x, np.uint8) for x in continues]
        self.directory = [np.frombuffer(x, "<u4") for x in directory]

    def _rank(self, level: int, at: int) -> int:
        """Continuing ids before position ``at`` of a level."""
        block = at // RANK_BLOCK
        bits = np.unpackbits(self.continues[level][block * RANK_BLOCK // 8: -(-at // 8)], count=at - block * RANK_BLOCK,
                             bitorder="little")
        return int(self.directory[level][block]) + int(bits.sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions ``start`` to ``stop``, touching only their own chunks."""
        out, places = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, chunk in enumerate(self.chunks):
            out[places] |= chunk[start:stop].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            if level + 1 == len(self.chunks) or start == stop:
                break
            first = start // 8
            more = np.unpackbits(self.continues[level][first: -(-stop // 8)], bitorder="little")
            more = more[start - 8 * first: stop - 8 * first].astype(bool)
            start = self._rank(level, start)
            places = places[more]
            stop = start + len(places)
        return out

    def __getitem__(self, at: int) -> int:
        return int(self.read(at, at + 1)[0])


class TextEncoder:
    """Encodes whole texts with any tokenizer of the tokenizers library. Strings of special tokens in texts are plain text."""

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        return [np.append(ids, np.uint32(end_id)) for ids in self._ids(texts)]


class WordEncoder(TextEncoder):
    """Encodes texts with a tokenizer that lowers case and never joins words across blanks, each distinct word once.

    White space only separates words for such a tokenizer, so a text's ids are its words' ids in order. A new ASCII word
    needs no normalising: its parts go straight to the tokenizer's merges. Other new words go through the whole tokenizer
    many at a time, as one text with a control character between them.
    """

    BETWEEN = "\x01"
    ASCII_SPLIT = re.compile(WORD_SPLIT.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
    #: A full stop or comma that ends a word is a word of its own for the tokenizer, too, unless it follows a combining mark.
    #: Normalising can split such a mark off a dotted I and off letters of the scripts from Hebrew on.
    #: The pattern begins with the mark itself, so that the search leaps from one to the next.
    END_MARK = re.compile(r"([.,])(?=[ \n]|\Z)(?<=[^\W_\u0130\u0590-\U0010FFFF].)")

    def __init__(self, model: str) -> None:
        super().__init__(model)
        self.between = self._ids([self.BETWEEN])[0]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        merge, others = self.tokenizer.model.tokenize, []
        for w in words:
            if w.isascii() and w.isprintable():
                self.known[w] = array("I", [token.id for part in self.ASCII_SPLIT.findall(w) for token in merge(part)]).tobytes()
            else:
                others.append(w)
        self._learn_others(others)

    def _learn_others(self, words: list[str]) -> None:
        plain = [w for w in words if self.BETWEEN not in w]
        groups = [plain[i: i + 1000] for i in range(0, len(plain), 1000)]
        for group, ids in zip(groups, self._ids([f" {self.BETWEEN} ".join(g) for g in groups])):
            ends = np.flatnonzero(ids == self.between).tolist()
            data = ids.tobytes()
            self.known.update((w, data[4 * a: 4 * b]) for w, a, b in zip(group, [0, *[e + 1 for e in ends]], [*ends, len(ids)]))
        rest = [w for w in words if self.BETWEEN in w]
        self.known.update(zip(rest, [x.tobytes() for x in self._ids(rest)]))

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        # Lowering bytes touches A-Z only; the tokenizer lowers the rest.
        lowered = [self.END_MARK.sub(r" \1", t.encode().lower().decode()) for t in texts]
        words = pc.ascii_split_whitespace(pa.array(lowered, pa.large_string()))
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self._learn(new)
        found = [self.known[w] for w in distinct]
        starts = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.uint32)))
        ids = ids.take(places.indices)
        ends, flat = ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.flatten().to_numpy()
        return [np.append(flat[a:b], np.uint32(end_id)) for a, b in zip(ends, ends[1:])]


def encodes_words(model: str) -> bool:
    """Whether a tokenizer file promises what ``WordEncoder`` relies on: lower case, white space that only separates, and words
    split as ``WORD_SPLIT`` says."""
    form = json.loads(model)
    steps = {**(form["normalizer"] or {})}.get("normalizers", [])
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    splits = {**(form["pre_tokenizer"] or {})}.get("pretokenizers", [{}])
    return (steps == [{"type": "NFC"}, blanks, {"type": "Lowercase"}] and all(t["special"] for t in form["added_tokens"])
            and splits[0] == {"type": "Split", "pattern": {"Regex": WORD_SPLIT}, "behavior": "Removed", "invert": True}
            and [(x["type"], x.get("add_prefix_space"), x.get("use_regex")) for x in splits[1:]] == [("ByteLevel", False, False)])


@lru_cache(maxsize=1)
def text_encoder(model: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(model) if encodes_words(model) else TextEncoder(model)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Writes ``docs(doc_id, text)`` as token files under ``path``, a folder that must not exist yet.

    Documents stand in ascending ``doc_id`` order, NULL ids first and repeated ids ordered by their text's hash;
    each ends with ``end_id``. Any tokenizer file will do; those that treat words one by one encode each distinct word once. NULL texts are empty and consist of that id alone. An empty table gives no segment.
    The range exchange samples only the id column's rows, before any text is encoded.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(model), TaskContext.get().partitionId()
        held, doc_ids, tokens, offset, segment = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            row = [part, segment, offset, int(ends[-1]), doc_ids, ends.tolist(), *pack_codes(np.concatenate(held))]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
            names = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            texts, ids, chars = [], [], 0
            for n, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars < SLICE_CHARS and n < batch.num_rows:
                    continue
                for i, x in zip(ids, encoder.encode(texts, end_id)):
                    held.append(x)
                    doc_ids.append(i)
                    tokens += len(x)
                    if tokens >= SEGMENT_TOKENS:
                        yield close()
                        held, doc_ids, tokens, offset, segment = [], [], 0, offset + tokens, segment + 1
                texts, ids, chars = [], [], 0
        if held:
            yield close()

    order = ["doc_id", "_text_hash"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        run, SEGMENT_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, begins = Codes(row["chunks"], row["continues"], row["directory"]), [0, *row["doc_ends"][:-1]]
                sums = [zlib.crc32(codes.read(a, b).astype("<u4").tobytes()) for a, b in zip(begins, row["doc_ends"])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["part_offset"] + b for b in begins], pa.int64()),
                    pa.array(np.subtract(row["doc_ends"], begins), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    segments = spark.read.parquet(path)
    found = segments.mapInArrow(run, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # One row per part file: their running total is the only step over all parts at once.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return found.join(parts, "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_at(spark: SparkSession, path: str, part: int, position: int) -> int:
    """The id at ``position`` within one part file; reads a single segment."""
    segment = spark.read.parquet(path).where(
        (F.col("part") == part) & (F.col("part_offset") <= position) & (F.col("part_offset") + F.col("n_tokens") > position))
    row = segment.select("part_offset", "chunks", "continues", "directory").first()
    if row is None:
        raise IndexError(f"part {part} has no token {position}")
    return Codes(row.chunks, row.continues, row.directory)[position - row.part_offset]
