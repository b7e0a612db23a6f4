"""Removes long passages that an earlier document has, by suffix trees split by prefix.

A suffix tree over all documents is built from its root, and only where documents share text.  Its
first nodes are short prefixes, taken at places that every long passage chooses alike.  Prefixes of
a single document end there.  Below the others, suffixes are told apart down to the length of a
passage; each of the nodes there is known by its fingerprint and keeps its first document.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import BitFilter, written
from courtside.llm.texts import gather, hashed_words

#: Words of a passage, and of the prefixes that the tree starts with.
PASSAGE, PREFIX = 50, 8
FACTOR = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
WORD = re.compile(r"[^ \t-\r]+")


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of each run of ``length`` words."""
    steps = np.full(len(words), FACTOR)
    steps[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(steps))])
    back = np.full(max(len(words) - length + 1, 0), INVERSE)
    back[:1] = 1
    found = (sums[length:] - sums[: len(sums) - length]) * np.multiply.accumulate(back)
    return (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def chosen_prefixes(words: np.ndarray) -> np.ndarray:
    """For each passage, the prefix within it whose fingerprint is the least."""
    least, width = fingerprints(words, PREFIX), 1
    span = PASSAGE - PREFIX + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[: len(least) - (span - width)], least[span - width :])


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and fingerprints of its ``passages`` that also start in a document with a smaller id."""
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")

    def listed(name: str, doc_id: list[int], found: list[np.ndarray]) -> dict:
        different = [np.unique(x) for x in found]
        owners = np.repeat(np.array(doc_id, np.int64), [len(x) for x in different])
        return {name: np.concatenate(different).view(np.int64), "doc_id": owners}

    def prefixes(doc_id: list[int], text: list[str]) -> dict:
        return listed("prefix", doc_id, [chosen_prefixes(w) if len(w) >= PASSAGE else w[:0] for w in hashed_words(text)])

    nodes = gather(known, prefixes, "prefix long, doc_id long").groupBy("prefix")
    nodes = nodes.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    inner = docs.sparkSession.sparkContext.broadcast(BitFilter(nodes, "prefix", bits=26))

    def suffixes(doc_id: list[int], text: list[str]) -> dict:
        found = []
        for words in hashed_words(text):
            if len(words) >= PASSAGE:
                found.append(fingerprints(words, PASSAGE)[inner.value.may_hold(chosen_prefixes(words))])
            else:
                found.append(words[:0])
        return listed("passage", doc_id, found)

    leaves = gather(known, suffixes, "passage long, doc_id long")
    # A count takes less room in the shuffle than a second id; rows that share an id cost a look more.
    first = leaves.groupBy("passage").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A stored table has a known size: Spark sends a small one to all tasks, and may split the rows of
    # a very common passage over several tasks otherwise.
    again = leaves.join(written(first.select("passage", "first"), "passages"), "passage").where("doc_id > first")
    return again.groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))


def remove_shared(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces, of each row.

    A passage is fifty consecutive words; all words of one that an earlier document has are removed.
    Null and empty texts have no words.  Rows without an id lose nothing and take nothing from
    others, rows that share an id take nothing from each other.
    """
    rows = docs.select("doc_id", "text").hint("merge").join(shared_passages(docs), "doc_id", "left")

    def cut(doc_id: list[int], text: list[str], passages: list[list[int] | None]) -> dict:
        found = {"doc_id": doc_id, "n_words": [], "n_removed": [], "kept": []}
        for one, shared in zip(text, passages, strict=True):
            words = WORD.findall(one)
            found["n_words"].append(len(words))
            if shared and len(words) >= PASSAGE:
                (hashes,) = hashed_words([one])
                places = np.flatnonzero(np.isin(fingerprints(hashes, PASSAGE).view(np.int64), np.array(shared, np.int64)))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[places] += 1
                edges[places + PASSAGE] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            found["n_removed"].append(found["n_words"][-1] - len(words))
            found["kept"].append(" ".join(words))
        return found

    return gather(rows, cut, "doc_id long, n_words long, n_removed long, kept string")


def run_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the rest."""
    found = remove_shared(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
