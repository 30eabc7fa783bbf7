"""A training mix whose sources reach target sizes, as a min-cost flow over membership patterns.

Documents may belong to several sources. Those with the same set of sources form a pattern; one aggregate gives each
pattern's words. Words then flow from patterns to the quotas of their sources. The first copy of a pattern is cheapest and
every repetition costs more, so capacity opens copy by copy. The flow fixes how many copies each pattern gives, and
for the incomplete last copy a cut on a seeded hash of the documents. Choosing documents is then a map over them.

Only sums per pattern and 4096 slices of the hash are gathered; what passes through the driver is a row per pattern. Patterns
are as many as combinations of sources in use, not as documents.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import fresh_dir

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 17
_SLICE_SHIFT = 51  # leaves 12 of 63 bits


def word_count(text: str) -> Column:
    """Words of a text column; NULL has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words each source should give: shares of the total by weight, at most ``copies`` times its size.

    Sources in order of code points, ``None`` last, take the weights in turn. What lies above a limit is shared anew.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, total = list(order), float(sum(sizes.values()))
    while left:
        unit = total / sum(weight[s] for s in left)
        full = [s for s in left if weight[s] * unit > copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in left}
        for s in full:
            targets[s] = float(copies * sizes[s])
            total -= targets[s]
        left = [s for s in left if s not in targets]
    return targets


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words taken from each pattern so that quotas are met with the fewest repetitions.

    Costs sit on the copies alone, so the cheapest augmenting path starts at a pattern with a free lower copy: a maximum
    flow per copy, each starting from the one before.
    """
    members = defaultdict(list)
    for p in patterns:
        for s in p:
            members[s].append(p)
    flow: dict[tuple, int] = defaultdict(int)
    taken, free = dict.fromkeys(patterns, 0), dict(quotas)
    for copy in range(1, copies + 1):
        for start, size in patterns.items():
            while taken[start] < copy * size:
                # Breadth first to a source with free quota; a full source can pass on what another pattern gives it.
                came, queue, end = {start: None}, deque([start]), []
                while queue and not end:
                    p = queue.popleft()
                    for s in p:
                        if ("source", s) in came:
                            continue
                        came["source", s] = p
                        if free[s] > 0:
                            end = [s]  # a source may itself be None
                            break
                        for q in members[s]:
                            if q not in came and flow[q, s] > 0:
                                came[q] = s
                                queue.append(q)
                if not end:
                    break
                end, steps = end[0], []
                s, amount = end, min(free[end], copy * size - taken[start])
                while True:
                    p = came["source", s]
                    back = came[p] if p != start else None
                    steps.append((p, s, p != start, back))
                    if p == start:
                        break
                    amount, s = min(amount, flow[p, back]), back
                for p, s, passes, back in steps:
                    flow[p, s] += amount
                    if passes:
                        flow[p, back] -= amount
                free[end] -= amount
                taken[start] += amount
    return taken


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, copies: int = MAX_COPIES) -> DataFrame:
    """One row per pattern of ``docs(sources array<string>, size long, draw long)``: what to take of it.

    ``sources, source_size, target`` (sums over its sources), ``whole`` copies of all its documents, and one more of those whose
    ``draw`` is below ``cut``; those at ``cut`` give ``rest`` words each. Documents without sources are not taken.
    """
    spark = docs.sparkSession
    slices = docs.groupBy("sources", F.shiftright("draw", _SLICE_SHIFT).alias("slice")).agg(F.sum("size").alias("words"))
    path = fresh_dir(spark, "mixing")
    slices.write.parquet(path)
    slices = spark.read.parquet(path)
    patterns = {tuple(r.sources): r.words for r in slices.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, words in patterns.items():
        for s in p:
            sizes[s] += words
    targets = source_targets(sizes, weights, copies)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, copies)
    rows = [(list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)), taken[p] // words if words else 0,
             taken[p] % words if words else 0) for p, words in patterns.items()]
    plan = spark.createDataFrame(rows, "sources array<string>, source_size long, target double, whole long, more long")

    # The slice in which the last copy ends, then the draw within it.
    order = Window.partitionBy("sources").orderBy("slice")
    ends = slices.withColumn("upto", F.sum("words").over(order)).join(F.broadcast(plan.select("sources", "more")), "sources").where(
        "more > 0 AND upto >= more AND upto - words < more").select("sources", "slice", (F.col("more") - F.col("upto") + F.col("words")).alias("more"))
    within = docs.withColumn("slice", F.shiftright("draw", _SLICE_SHIFT)).join(F.broadcast(ends), ["sources", "slice"])
    within = within.groupBy("sources", "more", "draw").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    within = within.withColumn("upto", F.sum("words").over(Window.partitionBy("sources").orderBy("draw")))
    cuts = within.where("upto >= more AND upto - words < more").select(
        "sources", F.col("draw").alias("cut"), F.expr("(more - upto + words) DIV rows").alias("rest"))
    return plan.drop("more").join(cuts, "sources", "left")


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``source_size, target`` and ``taken``, the words that the mix takes of each, repetitions counted."""
    # One row per combination of sources.
    rows = docs.join(F.broadcast(plan), "sources", "left")
    more = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.least("rest", "size")).otherwise(0)
    return rows.withColumn("taken", F.coalesce(F.col("whole") * F.col("size") + more, F.lit(0))).drop("whole", "cut", "rest")


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs(doc_id, text, source)`` as ``doc_id, sources, size, draw``; a NULL source is a source of its own."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    return docs.select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size"), draw.alias("draw"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, size, source_size, target, taken``. Texts are read once; equal rows get equal results."""
    path = fresh_dir(docs.sparkSession, "mixing")
    measured(docs).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return take(rows, plan_mix(rows)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, whole, with its own columns only.

    The one document per pattern of which the mix takes a part stays whole. Documents without words have no size and stay once.
    """
    packed = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    sized = measured(docs)
    path = fresh_dir(docs.sparkSession, "mixing")
    sized.write.parquet(path)
    plan = plan_mix(docs.sparkSession.read.parquet(path))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 1)
    rows = packed.select("row", F.array("source").alias("sources"), word_count("text").alias("size"), draw.alias("draw"))
    times = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.try_divide("taken", "size"))).cast("int")
    return take(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
