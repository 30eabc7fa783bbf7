"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes the set of its 5-word shingles (A-Z lowered) and a signature: ``BANDS * ROWS``
   minima, hashed band by band, plus the minima's low ``BITS`` bits packed into a few machine words.
2. Documents with equal sets form one class and are handled once from here on.
3. Classes that share a band are candidates. Bit counts of their packed signatures estimate the
   similarity, corrected for chance agreement of low bits; clusters of plausible pairs remain.
4. Within a cluster the full sets decide: exact intersection sizes, by matrix products over shared shingles.
5. Connected components of the confirmed links name the smallest document id they reach.

Steps 3 and 4 compare members of a group with each other. A large group is cut into blocks, each a task of bounded size. A few
of its members go to all blocks and tie them together. Whoever is then linked with the same one of them needs no further
comparison; only the others go to all blocks in a second pass. So a large group of copies takes work in proportion to its
size, and a group of unlike members still has all its pairs compared. Tasks return at most one link per member.

A link at exactly the threshold escapes the bands with probability 2e-5 and the estimate with 4e-5; closer
pairs escape far more rarely, and a document usually has several links into its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.hashing import lower_ascii, mix, span_hashes, text_slices, word_spans
from paddock.operators.graphs import connected_components
from paddock.operators.skew import frequent, lookup
from paddock.session import fresh_dir

WORDS = 5
BANDS, ROWS, BITS = 40, 5, 4
THRESHOLD_PERCENT = 75
#: Estimates from here on count as plausible: four standard errors below the threshold.
PLAUSIBLE = 0.62
#: Members and shingles of a block, on average.
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 500_000
#: Members of a large group that go to all of its blocks, on average.
PIVOTS = 32
#: Words of the bitmap that spares texts the shuffle (4 MB with their positions); a power of two.
FILTER_WORDS = 2**18

_MINIMA = BANDS * ROWS
_CELLS = 64 // BITS
_SIGNATURE_WORDS = -(-_MINIMA // _CELLS)
_RNG = np.random.default_rng(5)
_FLIP = _RNG.integers(0, 2**64, _MINIMA, dtype=np.uint64)
_TIMES = _RNG.integers(0, 2**64, _MINIMA, dtype=np.uint64) | np.uint64(1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from the files."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a slice; a text of fewer words is one shingle."""
    raw = lower_ascii(raw)
    starts, ends, first = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    folded = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for j in range(WORDS):
        folded = mix(folded + words[j: j + len(folded)])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(folded[a: b - WORDS + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for j in range(a, b):
                whole = mix(whole + words[j: j + 1])
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _class_ids(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(mix(flat ^ np.uint64(0xA5A5A5A5)), begins)).view(np.int64)


def sign(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class ids, band keys and packed low bits of non-empty sets."""
    flat = np.concatenate(sets)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    minima = np.empty((_MINIMA, len(sets)), np.uint64)
    for i in range(_MINIMA):
        minima[i] = np.minimum.reduceat((flat ^ _FLIP[i]) * _TIMES[i], begins)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), axis=1)
    for r in range(ROWS):
        bands = mix(bands + minima[r::ROWS])
    packed = np.zeros((len(sets), _SIGNATURE_WORDS), np.uint64)
    for i in range(_MINIMA):
        packed[:, i // _CELLS] |= (minima[i] & np.uint64(2**BITS - 1)) << np.uint64(BITS * (i % _CELLS))
    return _class_ids(flat, begins), bands.T.view(np.int64), packed


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, row by row: agreeing cells less those that agree by chance."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differing = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - differing / _MINIMA - chance) / (1 - chance)


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, n, raw, offsets in text_slices(batch.column("text")):
            part, sets = batch.slice(row, n), shingle_sets(raw, offsets)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            # A text without words is a class of its own, in no band.
            class_ids = np.array(part.column("doc_key"), np.int64)
            bands, packed = [None] * n, [None] * n
            if len(full):
                class_ids[full], keys, bits = sign([sets[i] for i in full])
                for i, k, p in zip(full.tolist(), keys, bits):
                    bands[i], packed[i] = k, p.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(class_ids),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                ["doc_id", "doc_key", "n_shingles", "class_id", "bands", "bits"])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold only whole groups of rows with equal ``key``, from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table.column(key).to_numpy()
        cut = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if len(keys) and keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


class Forest:
    """Joined rows of a slice; every row's label is the first row it is joined with."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.label != (up := self.label[self.label])).any():
                self.label = up

    def links(self, rows: pa.Table) -> pa.RecordBatch:
        """One link from each joined row to the first of its tree, with the group they are in."""
        ids, joined = rows.column("class_id").to_numpy(), np.flatnonzero(self.label != np.arange(len(rows)))
        groups = [pa.array(rows.column(c).to_numpy()[joined]) for c in ("group", "blocks")]
        return pa.RecordBatch.from_arrays([*groups, pa.array(ids[joined]), pa.array(ids[self.label[joined]])], ["group", "blocks", "src", "dst"])


def _plausible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        keys = table.column("task").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, _SIGNATURE_WORDS)
        begin = np.searchsorted(keys, keys)  # first row of each row's group
        earlier, forest = np.arange(len(keys)) - begin, Forest(len(keys))
        upto, row = np.cumsum(earlier), 0
        while row < len(keys):
            stop = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + 100_000, "right")))
            n = earlier[row:stop]
            right = np.repeat(np.arange(row, stop), n)
            left = np.repeat(begin[row:stop] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(len(right))
            apart = forest.label[left] != forest.label[right]
            left, right = left[apart], right[apart]
            near = estimate(bits[left], bits[right]) >= PLAUSIBLE
            forest.join(left[near], right[near])
            row = stop
        yield forest.links(table)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all sets of a group with each other."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    column = np.concatenate([[0], np.cumsum(flat[1:] != flat[:-1])])
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    out, width = np.zeros((len(sets), len(sets)), np.float32), max(64, 4_000_000 // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has @ has.T
    return out


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        keys, packed = table.column("task").to_numpy(), table.column("shingles")
        forest, edges = Forest(len(keys)), [*np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in packed.slice(a, b - a)]
            sizes, common = np.array([len(s) for s in sets]), _shared(sets)
            linked = 100 * common >= THRESHOLD_PERCENT * (sizes[:, None] + sizes[None, :] - common)
            left, right = np.nonzero(np.triu(linked, 1))
            forest.join(left + a, right + a)
        yield forest.links(table)


def _dealt(groups: DataFrame, everywhere: F.Column) -> DataFrame:
    """Gives each member the ``task`` of its own block of its group, or those of all blocks; ``own`` tells which of the two."""
    own, blocks = F.pmod(F.xxhash64("class_id"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.explode(F.when(everywhere, blocks).otherwise(F.array(own)))
    return groups.select("*", (~everywhere).alias("own"), block.alias("block")).withColumn("task", F.xxhash64("group", "block")).drop("block")


def _group_links(groups: DataFrame, load: Callable[[DataFrame], DataFrame], find: Callable) -> DataFrame:
    """``src, dst`` that connect all members of each group that ``find`` links, directly or over others.

    ``groups`` has ``class_id, group, blocks, members``; ``load`` adds to its dealt rows what ``find`` compares.
    """
    def linked(dealt: DataFrame) -> DataFrame:
        # Members that are in all blocks come first in each, so trees that hold one are named alike in all of them.
        rows = load(dealt).repartition("task").sortWithinPartitions("task", "own", "class_id")
        return stored(rows.mapInArrow(find, "group long, blocks long, src long, dst long"), "near_duplicates")

    found = linked(_dealt(groups, F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("members")) < PIVOTS))
    crowds, ties = groups.where("blocks > 1"), found.where("blocks > 1").select("group", "src", "dst").distinct()
    trees = ties.groupBy("group", "dst").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "dst"))["dst"].alias("main"), F.sum("n").alias("n"))
    trees = stored(trees, "near_duplicates")
    tied = lookup(ties, trees, ["group"], frequent(trees, "n")).where("dst = main").select("group", F.col("src").alias("class_id"))
    tied = tied.union(trees.select("group", "main"))
    apart = stored(crowds.join(tied, ["group", "class_id"], "left_anti").select("group", "class_id", F.lit(True).alias("apart")), "near_duplicates")
    if apart.limit(1).count():
        marked = crowds.join(apart, ["group", "class_id"], "left")
        found = found.union(linked(_dealt(marked, F.coalesce("apart", F.lit(False))).drop("apart")))
    return found.select("src", "dst").distinct()


def _components(links: DataFrame, name: str) -> DataFrame:
    """``class_id, <name>`` of linked classes.

    A class may be linked with another hub in each of its buckets. Linking those hubs with each other instead
    leaves about one link per class and the same components. A class has no more hubs than tasks it was in.
    """
    hubs = links.withColumn("hub", F.min("dst").over(Window.partitionBy("src")))
    links = hubs.select("src", F.col("hub").alias("dst")).union(hubs.select("dst", "hub").where("dst != hub")).distinct()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    return connected_components(ends, links, "class_id").withColumnRenamed("component", name)


def _likely_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_key`` may be in ``wanted``, so that few other texts are shuffled.

    A bitmap of ``FILTER_WORDS`` 64-bit words, whatever the number of keys, is the broadcast side. Beyond some
    hundred million keys it fills up and lets all rows through; the join that follows decides either way.
    """
    def word(key: str) -> F.Column:
        return F.shiftrightunsigned(key, 6).bitwiseAND(FILTER_WORDS - 1)

    def bit(key: str) -> F.Column:
        return F.expr(f"shiftleft(1L, cast({key} & 63 AS int))")

    bitmap = wanted.groupBy(word("doc_key").alias("_word")).agg(F.bit_or(bit("doc_key")).alias("_bits"))
    return docs.join(F.broadcast(bitmap), (word("doc_key") == F.col("_word")) & (F.col("_bits").bitwiseAND(bit("doc_key")) != 0),
                     "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept, doc_key, component``.

    ``component_id`` is the smallest ``doc_id`` reachable over links (NULL ids name a component only if it has
    no other), ``kept`` tells whether that is the row's own. NULL texts and texts without words have no
    shingles and no links. ``doc_key`` is ``xxhash64(doc_id, text)``, ``component`` tells components apart even where ids do
    not. Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    signed = stored(docs.mapInArrow(_sign_batches, "doc_id long, doc_key long, n_shingles long, class_id long, "
                                                   "bands array<long>, bits binary"), "near_duplicates")
    classes = stored(signed.groupBy("class_id").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first_doc"), F.min("doc_key").alias("doc_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "near_duplicates")

    members = classes.select("class_id", F.explode("bands").alias("band")).repartition("band")
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class_id")).alias("who"))
    # Close classes share many bands: of buckets with the same members, one is enough.
    buckets = buckets.where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band"))
    candidates = members.join(buckets.select("band", "n"), "band").select(
        "class_id", F.col("band").alias("group"), F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"), F.col("n").alias("members"))
    plausible = _group_links(candidates, lambda dealt: dealt.join(classes.select("class_id", "bits"), "class_id"), _plausible_links)

    clusters = stored(_components(plausible, "cluster").join(classes.select("class_id", "doc_key", "n_shingles"), "class_id"),
                      "near_duplicates")
    sizes = stored(clusters.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("volume")), "near_duplicates")
    wanted = lookup(clusters, sizes, ["cluster"], frequent(sizes, "members")).select("doc_key", "class_id", F.col("cluster").alias("group"), F.greatest(
        F.ceil(F.col("members") / BLOCK_MEMBERS), F.ceil(F.col("volume") / BLOCK_SHINGLES)).alias("blocks"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, raw, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, n).select(["class_id", "group", "blocks", "own", "task"])
                packed = pa.array([s.tobytes() for s in shingle_sets(raw, offsets)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, packed], [*part.schema.names, "shingles"])

    def with_sets(dealt: DataFrame) -> DataFrame:
        texts = _likely_rows(docs.select("doc_key", "text"), clusters).join(dealt, "doc_key")
        return texts.select("class_id", "group", "blocks", "own", "task", "text").mapInArrow(
            sets, "class_id long, group long, blocks long, own boolean, task long, shingles binary")

    links = _group_links(wanted, with_sets, _confirmed_links).where("src != dst")

    linked = classes.select("class_id", "rows", "first_doc").join(_components(links, "component"), "class_id", "left")
    linked = linked.where("rows > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "class_id"))
    named = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = linked.join(named, "component").select("class_id", "component", "component_id")
    return signed.select("doc_id", "doc_key", "n_shingles", "class_id").join(found, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "doc_key",
        F.coalesce("component", "class_id").alias("component"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per group of near-duplicates: the one with the smallest ``doc_id``, also where ids are NULL or repeat.

    All columns stay. Exact repeats of a row leave one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")).alias("first")
    kept = near_duplicates(docs).groupBy("component").agg(first).select(F.col("first.doc_key").alias("_key"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64("doc_id", "text").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
