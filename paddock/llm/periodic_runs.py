"""Passages that repeat themselves at once, such as a line printed over and over, found and collapsed to one copy.

A run is a stretch of words in which each word equals the one ``period`` words before, at least four periods and six words
long and as long as it can be. A sparse table of diagonals follows them from word to word: an earlier occurrence of the
latest words wakes the diagonal of its lag, every further word either adds to the length of an active diagonal or
ends it, and a diagonal that ends long enough emits its run at once.

Which lags a word can wake is known beforehand. A run of period p repeats any g words up to 3 p at lag p, and for g from p on
at no smaller lag. So the nearest earlier occurrence of the last g words, for g = 4, 8, 16, ..., wakes every run while prose,
where long passages rarely recur so near, wakes nearly nothing. Time per text is near linear, also for one word repeated
a million times.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.byte_bpe import small_lists

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words whose recurrence wakes the smallest lags; no longer than the shortest run less its period.
FIRST_WORDS = 4

RUN = "struct<start:long,length:long,period:long>"


def waking_lags(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and the lags they wake, in order; ``text`` numbers the text of each word."""
    n = len(words)
    name, key = np.full(n, -1), text * (int(words.max(initial=0)) + 1) + words
    at, g, places, lags = np.arange(n), 1, [], []
    while len(at):
        # Equal keys name the last g words alike; those that occur only once in their text are done.
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        name[:] = -1
        again = ~new | ~np.concatenate([new[1:], [True]])
        name[at[again]] = np.cumsum(new)[again]
        if g >= FIRST_WORDS:
            lag = np.zeros(n + 1, np.int64)
            lag[at[1:]] = np.where(new[1:], 0, at[1:] - at[:-1])
            lag[(lag > g) | (lag <= (g // 2 if g > FIRST_WORDS else 0))] = 0
            woken = np.flatnonzero((lag != 0) & (lag != np.roll(lag, 1)))
            places.append(woken)
            lags.append(lag[woken])
        at = np.flatnonzero(name[g:] >= 0) + g
        at = at[name[at - g] >= 0]
        key, g = name[at - g] * (n + 1) + name[at], 2 * g
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, lags = np.concatenate(places), np.concatenate(lags)
    order = np.lexsort((lags, places))
    return places[order], lags[order]


def find_runs(words: list[int], waking: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by start and period; ``waking`` are the places and lags that may begin one."""
    found, active, i, woken = [], {}, 0, 0  # active: words that match at each lag up to here
    while active or woken < len(waking):
        if not active:
            i = waking[woken][0]
        for lag, matches in list(active.items()):
            if i < len(words) and words[i] == words[i - lag]:
                active[lag] = matches + 1
                continue
            del active[lag]
            if matches + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((i - matches - lag, matches + lag, lag))
        while woken < len(waking) and waking[woken][0] == i:
            lag, matches = waking[woken][1], 1
            if lag not in active:
                while i - matches >= lag and words[i - matches] == words[i - matches - lag]:
                    matches += 1
                active[lag] = matches
            woken += 1
        i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period: start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def _runs_of(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    split = [t.encode().split() for t in texts]  # of bytes: at the space and the controls 9 to 13 only
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    ends = np.cumsum([len(words) for words in split])
    ids = np.fromiter((codes[w] for words in split for w in words), np.int64, int(ends[-1]))
    places, lags = waking_lags(ids, np.repeat(np.arange(len(split)), np.diff(ends, prepend=0)))
    first = np.searchsorted(places, [0, *ends]).tolist()
    for i, (words, end) in enumerate(zip(split, ends.tolist())):
        begin, a, b = end - len(words), first[i], first[i + 1]
        runs = find_runs(ids[begin:end].tolist(), list(zip((places[a:b] - begin).tolist(), lags[a:b].tolist()))) if a < b else []
        yield runs, collapse(words, runs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, runs, collapsed``.

    ``runs`` are ``start, length, period`` in words, by start, then period. ``collapsed`` is the text with the first period of
    every run only, words joined by single spaces. NULL texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            done = 0
            for texts in small_lists(batch.column("text")):
                runs, collapsed = zip(*_runs_of(texts))
                listed = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), pa.array(listed, kind),
                                                  pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs`` the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("best", F.aggregate("runs", F.lit(None).cast(RUN), better))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
