"""Secrets in texts: fixed patterns plus random strings found by two character Markov models.

The models hold transition probabilities between characters, one for random strings and one for ordinary
identifiers, both estimated by Spark from labelled samples: strings drawn from digests, and words of common code and of the
corpus joined the way names, constants and paths are. A long token is a secret when the ratio of its likelihoods favours
the random model by more than samples held out from training show for ordinary ones. Everything runs as built-in column
expressions on one pass over the texts; only the finished table of ratios (one number per pair of characters) passes
through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fixed kinds in their order: pattern of a match, and the least length of the part that counts.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
ASSIGNED_LENGTH = 6
#: Tokens that the models judge, and the characters they know; all others count as one.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Documents, on average, whose words serve in ordinary identifiers, random strings of each form, and names made of ``NAME_PARTS``.
SAMPLE_DOCUMENTS, SAMPLE_RANDOM, SAMPLE_NAMES = 1000, 3000, 30_000
#: One sample in so many is held out from training and sets the threshold.
HELD_OUT = 5
#: Parts of names in common code, file paths and links.
NAME_PARTS = """
    get set is has add remove create update delete find load save read write open close start stop run test build make parse format
    file path dir folder name type value key index list map array string number size count length width height time date year day hour
    user account group role order item product page view model controller service manager handler factory provider adapter builder
    request response header body query param result error exception message event listener callback thread process queue buffer stream
    http https html xml json yaml sql jdbc api url uri uuid utf8 base64 sha256 x86 64 32 16 8 2 1 0 v1 v2 2024 2023 01 12 100 8080
    src main java python com org net www lib usr bin etc var log opt home local share docs static assets images css js node modules
    server client database table column schema transaction connection session config settings default options properties template
    input output source target parent child root node tree graph element component container layout button text image color font style
    max min total average first last next previous current new old all any not null empty invalid valid enabled disabled for with from by
    select insert update skip locked lock timeout retry limit offset cache memory disk network socket address port host domain
    abstract base simple common internal external public private static final async sync secure encrypted authentication authorization
    linux gnu windows android mobile browser window document prototype object function method class interface package module version
    """
REPLACEMENT = "<secret>"
#: Matches whose spans are gathered at a time.
CHUNK = 256

_WIDTH = len(ALPHABET) + 1


@dataclass(frozen=True)
class RatioTable:
    """Log-likelihood ratio, random over ordinary, of each transition between two characters, and from which mean a token is random."""

    ratios: tuple[float, ...]
    random_from: float = 0.0

    def score(self, token: Column) -> Column:
        """Mean ratio over the transitions of ``token``."""
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        table = F.lit(list(self.ratios))
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        total = F.aggregate(codes, start, lambda acc, code: F.struct(code.alias("last"), (
            acc["sum"] + F.when(acc["last"] < 0, 0.0).otherwise(F.get(table, acc["last"] * _WIDTH + code))).alias("sum")))
        return total["sum"] / F.greatest(F.length(token) - 1, F.lit(1))


def train(samples: DataFrame) -> RatioTable:
    """Both models from ``samples(token, random)``: Spark counts transitions, smoothed by one each.

    The threshold lies between the scores of long ordinary and random tokens that took no part in the counts: midway between
    the highest thousandth of the former and the lowest hundredth of the latter.
    """
    code = lambda at: F.instr(F.lit(ALPHABET), F.substring("token", at, 1))
    held_out = F.pmod(F.xxhash64("token"), F.lit(HELD_OUT)) == 0
    steps = samples.where("length(token) > 1").where(~held_out).select(
        "random", "token", F.explode(F.expr("sequence(1, length(token) - 1)")).alias("at"))
    counts = steps.groupBy("random", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b")).count()
    seen = {(r.random, r.a, r.b): r["count"] for r in counts.collect()}  # at most 2 * 68 * 68 rows

    def logs(random: bool) -> list[float]:
        out = []
        for a in range(_WIDTH):
            row = [seen.get((random, a, b), 0) + 1 for b in range(_WIDTH)]
            out += [math.log(x / sum(row)) for x in row]
        return out

    table = RatioTable(tuple(r - o for r, o in zip(logs(True), logs(False))))
    scores = samples.where(held_out & F.col("token").rlike(f"^{TOKEN}$")).select("random", table.score(F.col("token")).alias("score"))
    limits = scores.agg(F.percentile_approx(F.when(~F.col("random"), F.col("score")), 0.999).alias("ordinary"),
                        F.percentile_approx(F.when(F.col("random"), F.col("score")), 0.01).alias("random")).first()
    return RatioTable(table.ratios, (limits.ordinary + limits.random) / 2 if None not in limits else 0.0)


def joined_name(parts: Column, form: Column) -> Column:
    """An identifier of the words ``parts`` in one of nine forms: camelCase, PascalCase, snake_case, CONSTANT_CASE, with-dashes,
    path/of/words, PATH/OF/WORDS, path/to/AClass, path/__special__."""
    lowered = F.transform(parts, F.lower)
    titled = F.transform(lowered, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1000)))
    pascal, first = F.array_join(titled, ""), F.lower(F.get(parts, 0))
    snake, path = F.array_join(lowered, "_"), F.array_join(lowered, "/")
    forms = F.array(F.concat(first, F.array_join(F.slice(titled, 2, 1000), "")), pascal, snake, F.upper(snake), F.array_join(lowered, "-"), path,
                    F.upper(path), F.concat_ws("/", path, pascal), F.concat(path, F.lit("/__"), first, F.lit("__")))
    return F.get(forms, F.pmod(form, F.lit(9)).cast("int"))


def labelled_samples(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``token, random``: random strings drawn from digests, and ordinary names made of common parts and of the corpus's words.

    About ``SAMPLE_DOCUMENTS`` documents are drawn by a hash of their text, the same ones in every run.
    """
    share = SAMPLE_DOCUMENTS / max(1, docs.count())
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)) + 1)
    words = drawn.select(F.filter(F.split("text", r"[^A-Za-z0-9]+"), lambda w: F.length(w).between(2, 16)).alias("words")).where("size(words) > 3")
    found = words.select("words", F.explode(F.expr("sequence(1, size(words) - 3, 4)")).alias("at"))
    found = found.select(F.slice("words", "at", 4).alias("parts"), F.xxhash64("words", "at").alias("form"))
    common, picked = F.lit(NAME_PARTS.split()), F.sequence(F.lit(1), F.pmod(F.col("id"), F.lit(4)).cast("int") + 2)
    pick = lambda at: F.get(common, F.pmod(F.xxhash64("id", at), F.lit(len(NAME_PARTS.split()))).cast("int"))
    names = spark.range(SAMPLE_NAMES).select(F.transform(picked, pick).alias("parts"), F.xxhash64("id").alias("form"))
    ordinary = found.union(names).select(joined_name(F.col("parts"), F.col("form")).alias("token"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")))
    return ordinary.union(spark.range(SAMPLE_RANDOM).select(F.explode(forms).alias("token"), F.lit(True)))


def _spans(text: Column, pattern: str, matches: Column, kind: int, counts: Callable[[Column], Column]) -> Column:
    """``start, kind, end`` of the matches that count, from the lengths of the matches and of what lies between.

    Each step of an aggregate copies what it has gathered, so spans are gathered in chunks.
    """
    gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(F.array().cast("array<string>"))
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("length"),
        F.coalesce(counts(p["match"]), F.lit(False)).alias("counts")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(step["counts"], F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    def gather(steps: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.size(steps), F.lit(CHUNK)), lambda at: F.slice(steps, at + 1, CHUNK))
        start = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")))
        found = F.aggregate(chunks, start, lambda done, chunk: F.concat(done, F.array(F.aggregate(
            chunk, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found")), add))))
        return F.flatten(F.transform(found, lambda part: part["found"]))

    return F.get(F.transform(F.array(steps), gather), 0)  # a lambda's argument is computed once


def _assigned(match: Column) -> Column:
    """The value of an assignment: what ``match`` ends with after its separator."""
    return F.regexp_extract(match, ASSIGN, 2)


def _replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new(match)`` in place of each match."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    joined = F.array_join(F.transform(pairs, lambda p: F.concat(p["gap"], F.coalesce(new(p["match"]), F.lit("")))), "")
    return F.when(text.rlike(pattern), joined).otherwise(text)


def find_secrets(docs: DataFrame, table: RatioTable, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: all spans as ``start, kind, end`` in order of start, then kind.

    Positions are code points, ends exclusive; kinds 0 to 2 are those of ``BASE_KINDS``, 3 is a random string
    outside all of them. NULL texts are empty and hold none. All columns stay but one called ``secrets``, which is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    patterns = {**BASE_KINDS, "random": TOKEN}
    counts = {kind: lambda m: m.isNotNull() for kind in patterns} | {
        "assign": lambda m: F.length(_assigned(m)) >= ASSIGNED_LENGTH, "random": lambda m: is_random(m, table)}
    found = docs.select(F.struct(*kept).alias("_row"), F.coalesce(text, F.lit("")).alias("_text")).withColumn("_free", F.col("_text"))
    # The models judge what is left of a token on either side of its fixed spans, which blanks of the same length replace.
    for kind, p in BASE_KINDS.items():
        blank = lambda m, kind=kind: F.when(counts[kind](m), F.repeat(F.lit(" "), F.length(m))).otherwise(m)
        found = found.withColumn("_free", _replaced(F.col("_free"), p, blank))
    source = {kind: "_free" if kind == "random" else "_text" for kind in patterns}
    found = found.withColumns({f"_{kind}": F.regexp_extract_all(source[kind], F.lit(p), F.lit(0)) for kind, p in patterns.items()})
    found = found.withColumns({f"_{kind}": _spans(F.col(source[kind]), p, F.col(f"_{kind}"), i, counts[kind])
                               for i, (kind, p) in enumerate(patterns.items())})
    return found.select("_row.*", F.array_sort(F.concat(*[f"_{k}" for k in patterns])).alias("secrets"))


def is_random(token: Column, table: RatioTable) -> Column:
    """Whether the models take ``token`` for a random string; plain numbers are none."""
    return token.rlike("[A-Za-z]") & (table.score(token) >= table.random_from)


def redact(text: Column, table: RatioTable) -> Column:
    """``text`` with each secret replaced; the name of an assignment stays. NULL stays NULL.

    Kinds are replaced one after the other, so a later kind never splits an earlier one.
    """
    def without_value(match: Column) -> Column:
        value = _assigned(match)
        name = F.substring(match, F.lit(1), F.length(match) - F.length(value))
        return F.when(F.length(value) >= ASSIGNED_LENGTH, F.concat(name, F.lit(REPLACEMENT))).otherwise(match)

    text = _replaced(text, ASSIGN, without_value)
    text = F.regexp_replace(F.regexp_replace(text, BASE_KINDS["access"], REPLACEMENT), BASE_KINDS["hex"], REPLACEMENT)
    return _replaced(text, TOKEN, lambda m: F.when(is_random(m, table), F.lit(REPLACEMENT)).otherwise(m))


def span_digests(found: DataFrame) -> DataFrame:
    """Per row of ``find_secrets``: ``doc_id``, counts of the fixed kinds, a digest of their spans, and all spans as text."""
    names = F.array(*[F.lit(k) for k in [*BASE_KINDS, "random"]])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
