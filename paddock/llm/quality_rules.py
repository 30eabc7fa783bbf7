"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions.

Per-document counts come from built-in column functions over whole texts. Sequential covering then learns rules
that find bad documents: a rule grows condition by condition on two thirds of the labelled rows, is pruned on the
remaining third, and its rows leave before the next rule grows. Spark counts the rows per threshold in every step;
the driver sees one small table of counts at a time. The result reads as ordered Spark conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Learned rules: slices per measure of all rows and of bad ones, conditions per rule, and what a rule must reach on unseen rows.
THRESHOLDS, MAX_CONDITIONS = 32, 3
MIN_PRECISION, MIN_COVERED = 0.9, 5

#: Measures that rules may test: a count over another, so that they mean the same for any length; 0 where that is 0.
MEASURES = {
    "word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"), "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"), "words_per_line": ("n_words", "n_lines"), "capitals": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def measure(name: str) -> Column:
    """A measure of ``MEASURES`` from the struct ``counts``."""
    part, whole = MEASURES[name]
    return F.coalesce(F.try_divide(f"counts.{part}", f"counts.{whole}"), F.lit(0.0))


def _removed(text: str, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def with_counts(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """``docs`` with a struct ``name`` of counts over the whole of ``text``; NULL counts as empty.

    ``n_repeat_words`` counts the words inside any 3-word window that occurs twice or more. Windows are compared by
    a 64-bit hash; sorting them within the row finds repeats without a shuffle. Only texts with fewer distinct hashes than
    windows are sorted, by ``sort_array``: ``array_sort`` calls a lambda function for every comparison.
    """
    rows = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    # Capitals and marks are few: one pass takes them out of the text, and each kind is counted among them.
    rows = rows.withColumn("_marks", F.regexp_replace("_text", r"[^A-Z!#*$%&|<>]+", ""))
    rows = rows.withColumn("_hashes", F.when(F.size("_words") > 2, F.transform(
        F.slice("_words", F.lit(1), F.size("_words") - 2), lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))))
    rows = rows.withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(F.arrays_zip(
        F.col("_hashes").alias("hash"), F.sequence(F.lit(0), F.size("_hashes") - 1).alias("at")))))
    repeated = F.filter("_windows", lambda w, i: (w["hash"] == F.get("_windows", i + 1)["hash"]) | (
        w["hash"] == F.get("_windows", i - 1)["hash"]))
    # Windows overlap: each adds only the words after the previous window's last one.
    start = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(F.sort_array(F.transform(repeated, lambda w: w["at"])), start, lambda acc, at: F.struct(
        at.alias("at"), (acc["words"] + F.least(F.lit(3), at - acc["at"])).alias("words")), lambda acc: acc["words"])
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _removed("_marks", SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.size("_lines").cast("long").alias("n_lines"),
        _removed("_marks", "[A-Z]+").alias("n_capitals"), _removed("_marks", "!+").alias("n_exclamations"))
    return rows.withColumn(name, counts).drop("_text", "_words", "_lines", "_marks", "_hashes", "_windows")


@dataclass(frozen=True)
class Condition:
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return measure(self.measure) > self.threshold if self.above else measure(self.measure) <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that finds a row bad, 0 if none does; reads the struct ``counts``."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(matches(rule), number).otherwise(found)
    return found


def _cuts(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds to try per measure: quantiles of ``rows``, and of the bad ones alone, which a rare kind still reaches."""
    steps = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    values = [v for m in MEASURES for v in (measure(m), F.when(F.col("bad"), measure(m)))]
    found = rows.agg(*[F.percentile_approx(v, steps, 1000).alias(f"_{i}") for i, v in enumerate(values)]).first()
    return {m: sorted({*(found[2 * i] or []), *(found[2 * i + 1] or [])}) for i, m in enumerate(MEASURES)}


def _shares(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Bad and good rows per measure and slice between neighbouring cuts, in one grouped count."""
    def below(m: str, c: list[float]) -> Column:
        """How many of the ordered cuts the measure exceeds, by binary search."""
        steps = F.lit([2**i for i in reversed(range(len(c).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(F.lit(c), n + step - 1) < measure(m), n + step).otherwise(n))

    slices = [F.struct(F.lit(m).alias("measure"), below(m, c).alias("slice")) for m, c in cuts.items()]
    found = rows.select("bad", F.explode(F.array(*slices)).alias("s")).groupBy("s.measure", "s.slice").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    return {(r.measure, r.slice): (r.bad, r.good) for r in found.collect()}


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information that a condition adds about the bad rows it keeps."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _conditions(rows: DataFrame) -> list[Condition]:
    """The best condition of each measure and direction that tells bad ``rows`` from good ones, best first."""
    cuts = {m: c for m, c in _cuts(rows).items() if c}
    shares = _shares(rows, cuts) if cuts else {}
    best: dict[tuple[str, bool], tuple[float, Condition]] = {}
    for m, c in cuts.items():
        counts = [shares.get((m, i), (0, 0)) for i in range(len(c) + 1)]
        all_bad, all_good = (sum(x) for x in zip(*counts))
        bad = good = 0
        for cut, more in zip(c, counts):
            bad, good = bad + more[0], good + more[1]
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = _gain(b, g, all_bad, all_good)
                if b >= MIN_COVERED and gain > best.get((m, above), (0.0,))[0]:
                    best[m, above] = gain, Condition(m, above, cut)
    return [condition for _, condition in sorted(best.values(), key=lambda x: -x[0])]


def _pruned(rule: Rule, unseen: DataFrame) -> Rule:
    """The shortest beginning of ``rule`` that is most precise on rows it has not seen; empty if none is good enough."""
    counted = [F.struct(F.count_if(matches(rule[:n]) & F.col("bad")).alias("bad"), F.count_if(matches(rule[:n])).alias("all"))
               for n in range(1, len(rule) + 1)]
    seen = unseen.agg(F.array(*counted).alias("seen")).first().seen
    precision = {n: x["bad"] / x["all"] for n, x in enumerate(seen, 1) if x["bad"] >= MIN_COVERED}
    n = max(precision, key=precision.get, default=0)
    return rule[:n] if n and precision[n] >= MIN_PRECISION else ()


def learn(labelled: DataFrame) -> list[Rule]:
    """Ordered rules from ``labelled``: the struct ``counts``, ``bad`` (boolean) and ``fold`` (0 or 1 grow, 2 prunes).

    A rule that fails on unseen rows gives way to one that begins with the next best condition; learning ends when none is
    left. Rows without labels, or labels of one kind only, give no rule.
    """
    rules: list[Rule] = []
    while True:
        growing = labelled.where("fold < 2")
        for first in _conditions(growing):
            rule: Rule = (first,)
            while len(rule) < MAX_CONDITIONS and (more := _conditions(growing.where(matches(rule)))):
                rule += (more[0],)
            if rule := _pruned(rule, labelled.where("fold = 2")):
                break
        else:
            return rules
        rules.append(rule)
        labelled = labelled.where(~matches(rule))


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, list[Rule]]:
    """``docs`` with ``counts``, ``base_failed``, ``rule`` and ``kept``, and the rules learned from ``labels(doc_id, quality)``.

    The counts are written to the shared folder once; learning and judging read them from there. ``base_failed``
    holds for fewer than 50 words, or if repeated windows cover more than half of the words. Documents labelled more than
    once count with their lowest label. Without usable labels only the fixed conditions decide.
    """
    path = fresh_dir(docs.sparkSession, "quality_rules")
    with_counts(docs, text).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    failed = (F.col("counts.n_words") < MIN_WORDS) | (
        100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("counts.n_words"))
    labelled = rows.where(~failed).select(F.col(doc_id).alias("doc_id"), "counts").join(marks, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(3))).drop("doc_id")
    labelled_path = fresh_dir(docs.sparkSession, "quality_rules")
    labelled.write.parquet(labelled_path)
    rules = learn(docs.sparkSession.read.parquet(labelled_path))
    rule = verdict(rules)
    return rows.withColumns({"base_failed": failed, "rule": rule, "kept": ~failed & (rule == 0)}), rules


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its counts, ``base_failed``, ``kept`` and the number of the ``rule`` that rejects it (0: none)."""
    judged, _ = judge(docs.select("doc_id", "text"), labels)
    return judged.select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only, whatever their names."""
    packed = docs.select(F.struct(*docs.columns).alias("row"))
    return judge(packed, labels, "row.doc_id", "row.text")[0].where("kept").select("row.*")
