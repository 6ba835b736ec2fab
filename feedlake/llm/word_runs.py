"""Periodic runs of words: a phrase of ``period`` words that repeats without a gap, four times or more.

Every word of such a run occurs at least four times in it. So a word that is rarer than that within its segment splits
the segment, which makes others rare in turn, until nothing changes. The segments left, few in normal prose, are
scanned lag by lag. A run with period ``q`` holds three equal blocks of ``q`` words that begin at multiples of ``q``, so
each lag compares only the hashes of neighbouring blocks, and a candidate's ends are then found word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import WORD, in_small_batches

#: A run has at least this many words, and its period at least this often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Odd, so that products with it lose no bits.
BASE = 0x9E3779B97F4A7C15

Run = tuple[int, int, int]


def split_by_frequency(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of the segments in which every word occurs often enough to be part of a run.

    ``words`` holds a number for each word of many texts, one after the other, and ``texts`` the number of its text.
    """
    place, segment = np.arange(len(words)), texts
    while len(place):
        _, own, counts = np.unique(segment * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        often = counts[own] >= LEAST_REPEATS
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        if often.all() and long.all():
            break
        place, segment = place[often & long], segment[often & long]
        segment = np.cumsum((np.diff(place, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0)) - 1
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    first = place[starts]
    return first, first + np.diff(starts, append=len(place))


def scan_lags(words: np.ndarray) -> list[Run]:
    """All runs ``(start, length, period)`` of one segment.

    Lags are taken by powers of two. Multiples of a run's period fall into later groups, which pass over what a
    run with a smaller period already covers: two runs with different smallest periods never share so much.
    """
    size = len(words)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.append(np.uint64(1), np.full(size, BASE, np.uint64)), dtype=np.uint64)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(32)) * powers[:-1], dtype=np.uint64))
    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(size + 1, np.int64)  # how far a run that has begun by then reaches
    low = 1
    while low * LEAST_REPEATS <= size:
        lags = np.arange(low, min(2 * low, size // LEAST_REPEATS + 1))
        blocks = size // lags - 1  # pairs of neighbouring blocks
        lag = np.repeat(lags, blocks)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * lag
        with np.errstate(over="ignore"):
            same = (hashes[at + lag] - hashes[at]) * powers[lag] == hashes[at + 2 * lag] - hashes[at + lag]
        both = np.flatnonzero(same[:-1] & same[1:] & (lag[:-1] == lag[1:]))
        both = both[covered[at[both]] < at[both] + 3 * lag[both]]
        new = []
        for first in both[np.diff(both, prepend=-2) > 1].tolist():
            start, q = int(at[first]), int(lag[first])
            run = extend(words, start, q)
            if run and run not in found:
                found[run] = q
                new.append(run)
        for start, length in new:
            covered[start] = max(covered[start], start + length)
        np.maximum.accumulate(covered, out=covered)
        low *= 2
    return sorted((start, length, q) for (start, length), q in found.items())


def extend(words: np.ndarray, at: int, q: int) -> tuple[int, int] | None:
    """Start and length of the longest stretch around ``at`` where words ``q`` apart are identical, if it is a run."""
    stop, step = at, max(64, 4 * q)
    while stop + q < len(words):
        differ = np.flatnonzero(words[stop:min(stop + step, len(words) - q)] != words[stop + q:stop + q + step])
        if len(differ):
            stop += int(differ[0])
            break
        stop, step = min(stop + step, len(words) - q), 2 * step
    start = max(0, at - q)  # the block before is not the same, or this would not be the first one
    differ = np.flatnonzero(words[start:at] != words[start + q:at + q])
    start = start + int(differ[-1]) + 1 if len(differ) else start
    length = stop + q - start
    return (start, length) if length >= max(LEAST_WORDS, LEAST_REPEATS * q) else None


def runs_of(texts: list[list[str]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and then period."""
    found: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    if not sizes.sum():
        return found
    words = pd.factorize(np.array([word for text in texts for word in text], object))[0]
    begins = np.cumsum(sizes) - sizes
    for first, end in zip(*(part.tolist() for part in split_by_frequency(words, np.repeat(np.arange(len(texts)), sizes)))):
        text = int(np.searchsorted(begins, first, side="right")) - 1
        found[text] += [(first - int(begins[text]) + start, length, q) for start, length, q in scan_lags(words[first:end])]
    return found


def without_repeats(words: list[str], runs: list[Run]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, q in runs:
        edges[start + q] += 1
        edges[start + length] -= 1
    return " ".join(word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside)


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most repeats, compared exactly; the first one among equals."""
    return min(runs, default=None, key=cmp_to_key(lambda a, b: b[1] * a[2] - a[1] * b[2] or a[0] - b[0] or a[2] - b[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and cut each down to its first period.

    One row per input row: ``doc_id``, ``runs`` (structs ``start, length, period``, counted in words from 0, by start and
    then period), ``strongest`` (the run with the greatest length in periods, null without runs) and ``collapsed`` (the
    words left, joined by spaces). A null text counts as empty, an empty table gives an empty result, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    run = "struct<start: long, length: long, period: long>"
    word = re.compile(WORD)

    @F.pandas_udf(f"struct<runs: array<{run}>, strongest: {run}, collapsed: string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda r: r and dict(zip(("start", "length", "period"), r))
        for batch in batches:
            texts = [word.findall(text or "") for text in batch]
            found = runs_of(texts)
            yield pd.DataFrame({
                "runs": [[named(r) for r in runs] for runs in found],
                "strongest": pd.Series([named(strongest(runs)) for runs in found], dtype=object),
                "collapsed": [without_repeats(*pair) if pair[1] else " ".join(pair[0]) for pair in zip(texts, found)]})

    return in_small_batches(docs).select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` as numbers and digests, with the same treatment of nulls and empty tables.

    Returns ``doc_id``, ``n_runs``, the strongest run's ``start, length, period`` and ``exponent_milli`` (thousandths of
    its length in periods, rounded down), ``runs_sha256`` over the lines ``start,length,period`` and ``collapsed_sha256``.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
