"""Chat formatting as prefix trees: turns that conversations share at their start are written once.

Conversations are sorted by their turns, so those with a common beginning stand next to each other and a walk over
them visits the tree depth first. Each conversation adds only the tokens of turns that the walk has not just written. Its row
says which earlier stretches of the sequence it continues (``ancestors``: what its tokens may attend to besides those of
its own row before them) and at which position its first token stands in its own conversation; the others follow it.

The sort deals conversations into ranges of similar size, and each range is a sequence of its own that repeats the few
turns it shares with its neighbour. So a first turn that a third of all conversations have is no bottleneck.

Template: ``<turn>role<text>text</turn>`` per turn. ``&`` and ``<`` inside roles and texts become ``&amp;`` and ``&lt;``, so
no text can forge a marker, and reading back restores it exactly. Markers and texts are encoded apart from each other, so a
turn has the same tokens in every conversation and no token is half under the loss mask.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.byte_bpe import PATTERN, default_rank_file, read_ranks

LOSS_ROLE = "assistant"
TURN = re.compile(r"<turn>([^<]*)<text>([^<]*)</turn>")
INTERVALS = "array<struct<start:long,end:long>>"
TREE_SCHEMA = (f"sequence int, step long, conv_id long, ancestors {INTERVALS}, start long, position long, tokens array<int>, "
               f"loss {INTERVALS}")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    """The byte-level BPE of a rank file, kept by this Python worker from one task to the next."""
    import tiktoken

    tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


def _joined(intervals: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Neighbouring intervals made one."""
    out: list[dict[str, int]] = []
    for start, end in intervals:
        if out and out[-1]["end"] == start:
            out[-1]["end"] = end
        else:
            out.append({"start": start, "end": end})
    return out


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("tokens") or row.get("formatted") or "") + 100
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _walk(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[dict]:
    encode, tail = _encoding(ranks).encode_ordinary, _encoding(ranks).encode_ordinary("</turn>")
    sequence, step, length = TaskContext.get().partitionId(), 0, 0
    path: list[tuple[tuple[str, str], int, int]] = []  # turn, start and end of the conversation written last
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
            turns = [(t["role"], t["text"]) for t in turns.as_py()]
            shared = 0
            while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                shared += 1
            del path[shared:]
            ancestors, start, tokens, loss = [(a, b) for _, a, b in path], length, [], []
            for role, said in turns[shared:]:
                head, body = encode(f"<turn>{escape(role)}<text>"), encode(escape(said))
                if role == LOSS_ROLE:
                    loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
                tokens += head + body + tail
                path.append(((role, said), length, start + len(tokens)))
                length = start + len(tokens)
            yield {"sequence": sequence, "step": step, "conv_id": conv_id.as_py(), "ancestors": _joined(ancestors), "start": start,
                   "position": sum(b - a for a, b in ancestors), "tokens": tokens, "loss": loss}
            step += 1


def _arrow_schema(columns: str) -> pa.Schema:
    interval = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<int>": pa.list_(pa.int32()), INTERVALS: interval}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ", 1) for c in columns.split(", "))])


def write_chat_trees(turns: DataFrame, path: str, ranks_path: str | None = None) -> None:
    """Writes all conversations of ``turns(conv_id, turn, role, text)`` under ``path``, a folder that must not exist yet.

    Turns stand in order of ``turn``, then role and text where it repeats; NULL roles and texts are empty. Rows without a
    ``conv_id`` form one conversation. Files are Parquet with the columns of ``TREE_SCHEMA``; all places count tokens.
    """
    ranks = read_ranks(ranks_path or default_rank_file())
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    order = [F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])), F.col("conv_id")]
    talks.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _batches(_walk(batches, ranks), _arrow_schema(TREE_SCHEMA)), TREE_SCHEMA).write.parquet(path)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[int], list[list[int]]]]:
    """``conv_id``, all tokens and those of each text under the loss mask, from rows in their order of writing."""
    pieces: list[tuple[int, list[int], list[tuple[int, int]]]] = []  # start, tokens and loss of the stretches now visible
    sequence = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["sequence"] != sequence:
                sequence, pieces = row["sequence"], []
            visible = []
            for part in row["ancestors"]:
                for start, tokens, loss in pieces:
                    a, b = max(start, part["start"]), min(start + len(tokens), part["end"])
                    if a < b:
                        visible.append((a, tokens[a - start: b - start], [x for x in loss if a <= x[0] and x[1] <= b]))
            pieces = [*visible, (row["start"], row["tokens"], [(x["start"], x["end"]) for x in row["loss"]])]
            yield row["conv_id"], [t for p in pieces for t in p[1]], [t[a - s: b - s] for s, t, loss in pieces for a, b in loss]


def read_conversations(spark: SparkSession, path: str, ranks_path: str | None = None) -> DataFrame:
    """Every conversation as its tree spells it: ``conv_id, turns, learned, formatted, n_tokens``.

    ``turns`` are ``role, text`` read from the template, ``learned`` the texts under the loss mask, ``formatted`` the whole text.
    """
    ranks = read_ranks(ranks_path or default_rank_file())
    schema = "conv_id long, turns array<struct<role:string,text:string>>, learned array<string>, formatted string, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        arrow = pa.schema([("conv_id", pa.int64()), ("turns", turns), ("learned", pa.list_(pa.string())), ("formatted", pa.string()),
                           ("n_tokens", pa.int64())])
        spell = lambda tokens: _encoding(ranks).decode_bytes(tokens).decode()
        yield from _batches(({
            "conv_id": conv_id, "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)],
            "learned": [unescape(spell(t)) for t in learned], "formatted": text, "n_tokens": len(tokens)}
            for conv_id, tokens, learned in _conversations(batches) for text in [spell(tokens)]), arrow)

    return spark.read.parquet(path).repartition("sequence").sortWithinPartitions("sequence", "step").mapInArrow(run, schema)


def conversation_digests(read: DataFrame) -> DataFrame:
    """Per conversation of ``read_conversations`` its number of turns, lengths, and digests of all and of the learned text."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", line), ""), 256)
                       .alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "n_tokens")


def formatted_digests(turns: DataFrame, path: str) -> DataFrame:
    """Writes ``turns`` as chat trees under ``path`` and returns the digests of what reading them back gives."""
    write_chat_trees(turns, path)
    return conversation_digests(read_conversations(turns.sparkSession, path))
