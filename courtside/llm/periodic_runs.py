"""Finds stretches of a text that repeat the same few words over and over, and keeps one round of each.

A run is a stretch of words with a smallest period q (words q apart are the same) that holds at least
four periods and six words, and that no neighbouring word continues.  Words q apart agree along a
diagonal of the text against itself, so a run is a stretch of the diagonal at lag q:

- Seeds: runs with lags from 2^j to 2^(j+1) - 1 agree over at least 3 * 2^j words.  The text is indexed
  by all word sequences of that length.  They are at least as long as the period, so within a run the
  next occurrence of a sequence is exactly one period on, and neighbouring occurrences are all the
  pairs that are needed.
- Extension: a seed is extended both ways along its diagonal.  A table of the furthest word covered at
  each lag passes over the seeds that an earlier extension has covered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.texts import map_texts

#: Words of the shortest run, and the periods that a run holds at least.
WORDS, PERIODS = 6, 4
WORD = re.compile(r"[^ \t-\r]+")
RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered_words(texts: list[list[str]]) -> np.ndarray:
    """All words in one array, as numbers that are the same for the same word of the same text."""
    found, count = [], 0
    for words in texts:
        known: dict[str, int] = {}
        found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + count)
        count += len(known)
    return np.concatenate([*found, np.zeros(0, np.int64)])


def longer(names: np.ndarray, after: np.ndarray, shift: int) -> np.ndarray:
    """Names of the sequences that join one of ``names`` to one of ``after``, ``shift`` words later.

    Sequences have the same name where they are the same, and -1 where they occur only once.
    """
    at = np.flatnonzero(names[: max(len(names) - shift, 0)] >= 0)
    at = at[after[at + shift] >= 0]
    joined = names[at] * (int(after.max(initial=0)) + 1) + after[at + shift]
    _, name, count = np.unique(joined, return_inverse=True, return_counts=True)
    found, again = np.full(len(names), -1), count[name] > 1
    found[at[again]] = name[again]
    return found


def seeds(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of neighbouring occurrences of the same sequence, for all lags up to ``longest``."""
    names, size, least = longer(longer(words, words, 1), words, 2), 3, 1
    while least <= longest and (names >= 0).any():
        places = np.flatnonzero(names >= 0)
        places = places[np.argsort(names[places], kind="stable")]
        lags = np.diff(places)
        near = (np.diff(names[places]) == 0) & (lags >= least) & (lags < 2 * least)
        yield places[:-1][near], lags[near]
        names, size, least = longer(names, names, size), 2 * size, 2 * least


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many items two arrays have in common from their start."""
    size, done, limit = 16, 0, min(len(left), len(right))
    while done < limit:
        stop = min(done + size, limit)
        differ = left[done:stop] != right[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, size = stop, 2 * size
    return limit


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with a period up to ``longest``, by start and period."""
    found, covered = [], {}
    for places, lags in seeds(words, longest):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A seed right after another one at the same lag lies within the extension of that one.
        first = np.ones(len(places), bool)
        first[1:] = (np.diff(places) != 1) | (np.diff(lags) != 0)
        for place, lag in zip(places[first].tolist(), lags[first].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            start = place - matching(words[:place][::-1], words[: place + lag][::-1])
            stop = place + lag + matching(words[place:], words[place + lag :])
            covered[lag] = stop - lag
            if stop - start >= max(WORDS, PERIODS * lag):
                found.append((start, stop - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(texts: list[str]) -> dict:
    """Word counts, runs and texts with one round of each run, for a list of texts."""
    split = [WORD.findall(text) for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes)
    every = periodic_runs(numbered_words(split), int(sizes.max(initial=0)) // PERIODS)
    edges = np.zeros(int(sizes.sum()) + 1, np.int64)
    runs: list[list[dict]] = [[] for _ in texts]
    for start, length, period in every:
        text = int(np.searchsorted(ends, start, "right"))
        edges[start + period] += 1
        edges[start + length] -= 1
        runs[text].append({"start": start - int(ends[text] - sizes[text]), "length": length, "period": period})
    dropped = np.cumsum(edges[:-1]) > 0
    collapsed = []
    for words, stop in zip(split, ends.tolist(), strict=True):
        lost = dropped[stop - len(words) : stop]
        collapsed.append(" ".join([w for w, gone in zip(words, lost.tolist(), strict=True) if not gone] if lost.any() else words))
    return {"n_words": sizes, "runs": runs, "collapsed": collapsed}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``document`` (all columns), ``n_words``, its ``runs`` and the ``collapsed`` text of each row.

    Words are parted by ASCII white space; the collapsed text joins those it keeps by one space.  It
    drops each word that some run holds after its first period.  Null and empty texts have no words,
    no runs and an empty collapsed text.  Rows are read one by one, so repeated rows, shared or missing
    ids and other columns change nothing.  Time grows with n log n for a text of n words, and a task
    holds a few megabytes of text or the longest one.
    """
    return map_texts(docs, find_runs, f"n_words long, runs {RUNS}, collapsed string")


def run_digest(runs: Column) -> Column:
    """SHA-256 of a line ``start,length,period`` for every run."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return F.sha2(F.array_join(F.transform(runs, line), "").cast("binary"), 256)


def longest_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs with the same length the first counts, then the one with the smaller period.  Texts without
    a run have nulls in its place.
    """
    ranked = lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))
    found = collapse_runs(docs).withColumn("top", F.array_max(F.transform("runs", ranked))["run"])
    return found.select(
        "document.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        run_digest(F.col("runs")).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
