"""Near-duplicate documents by a chosen-path set similarity join.

Every document walks down the same random trees.  At each node it follows the branches of a few
minwise tokens that the node chooses, so similar documents often take the same path and others
soon part.  Documents that end in one leaf are compared, first by sketches, then on full sets.
Leaves of any size stay affordable: all members meet the leaf's first document, and only who
is not yet in one component with the others is compared with everyone there, in blocks if need be.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import BitFilter, components, written
from courtside.llm.texts import hashed_words, map_texts, mixed

WORDS, PERCENT = 5, 80
#: Minwise tokens per document.
TOKENS = 128
#: Levels at which every node chooses two tokens to branch by, and nodes of 16 that still do so below.
BRANCHING, LATER = 4, 3
TURNS = np.arange(1, 3, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
#: Independent trees: a pair at the threshold misses all of them with a probability below 0.001.
TREES = 3
#: A pair is worth a look at its full sets if so many tokens agree: three deviations below 80 %.
AGREEING = 88
#: Members of a leaf up to which all pairs are listed; documents in a block of a larger one.
LEAF, BLOCK = 64, 1000

FACTORS = np.random.default_rng(5).integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: list[str], size: int) -> list[np.ndarray]:
    """Of each text, hashes of the distinct runs of ``size`` words, sorted; of all if they are fewer."""
    found = []
    for words in hashed_words(texts, lower=True):
        length = min(size, len(words))
        runs = words[: len(words) - length + 1].copy() if length else words
        for i in range(1, length):
            runs = mixed(runs) + words[i : len(words) - length + 1 + i]
        found.append(np.unique(mixed(runs)))
    return found


def minwise(known: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all hashes, the first of these."""
    high = (known >> np.uint64(32)).astype(np.uint32)
    least = [(high[i : i + 256, None] * FACTORS).min(0) for i in range(0, len(high), 256)]
    return np.min(least, axis=0) if least else np.zeros(TOKENS, np.uint32)


def leaves(tokens: np.ndarray, depth: int) -> list[np.ndarray]:
    """The leaves of all trees that each row of minwise tokens reaches.

    Each of the first nodes of a path branches, of later ones only a few do.  These make up for the
    similar documents that part there, and keep the number of leaves from growing in leaps.
    """
    tokens, rows = tokens.astype(np.uint64), np.repeat(np.arange(len(tokens)), TREES)
    nodes = np.tile(mixed(np.arange(1, TREES + 1, dtype=np.uint64)), len(tokens))
    for level in range(depth):
        branching = np.flatnonzero((level < BRANCHING) | (nodes >> np.uint64(60) < np.uint64(LATER)))
        rows = np.concatenate([rows, rows[branching]])
        nodes = mixed(np.concatenate([nodes + TURNS[0], nodes[branching] + TURNS[1]]))
        nodes = mixed(nodes ^ tokens[rows, (nodes % np.uint64(TOKENS)).astype(np.int64)])
    order = np.argsort(rows, kind="stable")
    return np.split(nodes[order], np.flatnonzero(np.diff(rows[order])) + 1)


def sketches(docs: DataFrame, words: int, depth: int) -> DataFrame:
    """What the join needs of each document: the size and a digest of its set, a sketch, its leaves."""

    def sketch(texts: list[str]) -> dict:
        sets = shingles(texts, words)
        tokens = np.stack([minwise(known) for known in sets])
        short = (mixed(tokens.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
        return {
            "n_shingles": [len(known) for known in sets],
            "digest": [xxhash.xxh3_128_digest(known.tobytes()) for known in sets],
            "sketch": [row.tobytes() for row in short],
            "leaves": [found.view(np.int64) for found in leaves(tokens, depth)],
        }

    schema = "n_shingles long, digest binary, sketch binary, leaves array<long>"
    return map_texts(docs, sketch, schema, ["doc_id"]).select("document.doc_id", "n_shingles", "digest", "sketch", "leaves")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose ``id`` is listed, and perhaps of a few more."""
    places = ids.select(F.xxhash64("id").alias("place"))
    wanted = docs.sparkSession.sparkContext.broadcast(BitFilter(places, "place"))

    def linked(batches):
        for batch in batches:
            yield batch.filter(pa.array(wanted.value.may_hold(batch.column("place").to_numpy())))

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("place"))
    return written(texts.mapInArrow(linked, texts.schema).select("doc_id", "text"), "texts")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose full sets are similar enough."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs)
    both = pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")

    def compare(batches):
        for batch in batches:
            kept, last = [], (None, None)
            for a, one, other in zip(*[batch.column(c).to_pylist() for c in ("a", "text_a", "text_b")], strict=True):
                if last[0] != a:
                    last = a, shingles([one or ""], words)[0]
                (known,) = shingles([other or ""], words)
                shared = len(np.intersect1d(last[1], known, assume_unique=True))
                kept.append(100 * shared >= percent * (len(last[1]) + len(known) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return written(both.mapInArrow(compare, pairs.select("a", "b").schema), "confirmed")


def agreeing(pairs: DataFrame) -> DataFrame:
    """The pairs whose sketches agree in enough tokens."""

    def compare(batches):
        for batch in batches:
            one, other = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, TOKENS) for c in ("one", "other")]
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(1) >= AGREEING))

    return pairs.mapInArrow(compare, pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share ``percent`` % of their
    union; a component is named by its smallest ``doc_id``.  Null, empty and blank texts have no
    shingles and are alone.  Rows without an id have no component.  Rows that repeat an id are one
    document.
    """
    count = max(docs.count(), 2)
    depth = math.ceil(math.log(count) / math.log(20))
    rows = written(sketches(docs, words, depth), "sketches")
    known = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("sketch", "leaves"), "doc_id").alias("own"))
    sets = written(first.select("id", "digest", "own.*"), "sets")
    same = known.join(sets.select("digest", "id"), "digest").where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))

    members = sets.select("id", F.explode(F.array_distinct("leaves")).alias("leaf"))
    shared = members.groupBy("leaf").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared, "leaf"), "leaves")
    stars = members.where("id != first").groupBy(F.col("id").alias("b")).agg(F.mode("first").alias("a"))
    links = confirmed(with_sketches(stars, sets), docs, words, percent)

    left = unsettled(members, components(links))
    few = left.where(F.col("n") <= LEAF).select("leaf", "id", "component")
    pairs = few.toDF("leaf", "a", "x").join(few.toDF("leaf", "b", "y"), "leaf").where("x < y").select("a", "b").distinct()
    more = confirmed(with_sketches(pairs, sets), docs, words, percent)
    crowd = crowd_links(left.where(F.col("n") > LEAF), docs, words, percent)
    found = components(links.union(more).union(crowd).union(same))
    return rows.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members and their components in leaves that hold more than one, with the leaf's size."""
    labelled = members.drop("n").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    leaf = labelled.groupBy("leaf").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    return written(labelled.join(leaf.where("low != high"), "leaf").select("leaf", "id", "component", "n"), "left")


def crowd_links(left: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components in large leaves, found on full sets without a row for each pair.

    Leaves with the same largest component form one crowd, as copies meet in many leaves.  Everyone
    outside that component is compared with everyone in the crowd, a block of each at a time.
    """
    parts = left.groupBy("leaf", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("leaf").agg(F.max_by("component", F.struct("n", "component")).alias("crowd"))
    crowds = written(left.join(largest, "leaf").select("crowd", "id", "component").distinct(), "crowds")
    blocks = crowds.groupBy("crowd").agg(
        F.ceil(F.count("*") / BLOCK).alias("all"), F.ceil(F.count_if(F.col("component") != F.col("crowd")) / BLOCK).alias("outside")
    )
    crowds, turn = crowds.join(blocks, "crowd"), F.xxhash64("id")
    asking = crowds.where("component != crowd").select(
        "*", F.lit(True).alias("asks"), F.pmod(turn, "outside").alias("row"), F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("column")
    )
    asked = crowds.select(
        "*", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("outside") - 1)).alias("row"), F.pmod(turn, "all").alias("column")
    )
    texts = texts_of(crowds.select("id"), docs).withColumnRenamed("doc_id", "id")
    rows = asking.union(asked).select("crowd", "row", "column", "id", "component", "asks").join(texts.hint("merge"), "id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks, others = block[block["asks"]], block[~block["asks"]]
        known = shingles(others["text"].fillna("").tolist(), words)
        sizes, found = np.array([len(x) for x in known]), []
        hashes, owner = np.concatenate([*known, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(known)), sizes)
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        ids, component = others["id"].to_numpy(), others["component"].to_numpy()
        for one, own, own_component in zip(shingles(asks["text"].fillna("").tolist(), words), asks["id"], asks["component"], strict=True):
            low, high = np.searchsorted(hashes, one), np.searchsorted(hashes, one, "right")
            sums = np.cumsum(high - low)
            at = np.repeat(low - sums + high - low, high - low) + np.arange(sums[-1] if len(sums) else 0)
            shared = np.bincount(owner[at], minlength=len(ids))
            alike = (100 * shared >= percent * (len(one) + sizes - shared)) & (component != own_component)
            # One link to each component is as good as all of them.
            found += [(own, ids[alike][i]) for i in np.unique(component[alike], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return written(rows.groupBy("crowd", "row", "column").applyInPandas(compare, "a long, b long"), "crowd_links")


def with_sketches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, other = sets.select("id", "sketch").toDF("a", "one"), sets.select("id", "sketch").toDF("b", "other")
    return written(agreeing(pairs.select("a", "b").join(one, "a").join(other, "b")), "pairs")


def run_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document among those that share most of their word pairs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
