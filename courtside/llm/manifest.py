"""A Merkle tree over a documents table, and the proof of every document against its root.

Documents of a language are the leaves of one tree, by id, and the languages' roots are the leaves of
the tree above them.  A node is the SHA-256 of its one or two children, written as hexadecimal text.

The leaves of a tree are dealt into blocks of neighbours.  A block derives the nodes above its own
leaves itself.  What its proofs need beyond these is a few nodes of other blocks: it lists the
coordinates of those once for all its leaves, they are fetched by one join, and each leaf's own proof
is put together from both within the block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.numbering import numbered
from courtside.session import written

#: Columns that a leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A block spans so many levels of its tree, and thus up to 4096 leaves.
LEVELS = 12
#: The tree above those of the languages, whose names start with "=" or are empty where lang is null.
TOP = "languages"
NODE = "tree string, level int, place long, size long, digest string"


def hashed(left: str, right: str) -> str:
    return sha256((left + right).encode()).hexdigest()


def leaf_digest(fields: Mapping[str, Column]) -> Column:
    """SHA-256 of a document's fields: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [fields[name].cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parents(nodes: Mapping[int, str]) -> dict[int, str]:
    """The level above some nodes, by place; the last node of a level may have no right neighbour."""
    return {i: hashed(nodes[2 * i], nodes.get(2 * i + 1, "")) for i in {place >> 1 for place in nodes}}


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """``(level, place)`` of each node that proofs of these leaves need and that the leaves don't give.

    That is the least such set: a node that two proofs share is listed once, one above any of the
    leaves never.  ``size`` is the number of all leaves of the tree.
    """
    level = 0
    while size > 1:
        siblings = np.setdiff1d(places ^ 1, places)
        yield from ((level, place) for place in siblings[siblings < size].tolist())
        places, size, level = np.unique(places >> 1), (size + 1) // 2, level + 1


def prove(
    places: list[int], digests: list[str], size: int, fetched: Mapping[int, dict[int, str]], received: list[str]
) -> tuple[str, list[str], list[str]]:
    """A tree's root, the proof of each leaf, and the root to which its ``received`` digest leads.

    ``fetched`` has the missing nodes of each level by place.  A proof holds the digests of the
    siblings on the way up, one after the other.
    """
    nodes, proofs, level = dict(zip(places, digests, strict=True)), [""] * len(places), 0
    while size > 1:
        nodes |= fetched.get(level, {})
        siblings = [nodes.get(place ^ 1, "") for place in places]
        proofs = [proof + s for proof, s in zip(proofs, siblings, strict=True)]
        steps = zip(places, siblings, received, strict=True)
        received = [hashed(s, own) if place & 1 else hashed(own, s) for place, s, own in steps]
        nodes, places, size, level = parents(nodes), [place >> 1 for place in places], (size + 1) // 2, level + 1
    return nodes[0], proofs, received


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees with these leaves; ``size`` counts the nodes of a tree's level.

    Every pass raises blocks of nodes by up to ``LEVELS`` levels, so a few passes reach all roots.
    """

    def raise_block(block: pa.Table) -> pa.Table:
        tree, level, size = (block.column(c)[0].as_py() for c in ("tree", "level", "size"))
        nodes = dict(zip(block.column("place").to_pylist(), block.column("digest").to_pylist(), strict=True))
        found = []
        for _ in range(LEVELS):
            if size > 1:
                nodes, size, level = parents(nodes), (size + 1) // 2, level + 1
                found += [(tree, level, place, size, digest) for place, digest in nodes.items()]
        columns = zip(*found, strict=True)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, block.schema, strict=True)], schema=block.schema)

    found, level = [leaves], 0
    below = leaves.where("size > 1")
    while not below.isEmpty():
        level += LEVELS
        blocks = below.groupBy("tree", F.shiftright("place", LEVELS))
        found.append(written(blocks.applyInArrow(raise_block, NODE), "nodes"))
        below = found[-1].where((F.col("level") == level) & (F.col("size") > 1))
    return reduce(DataFrame.union, found)


def prove_documents(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """The leaf of every document, its proof, and the root to which the document as received leads.

    ``received`` names, for fields that were delivered again, the column with their new value; a
    document is unchanged where ``received_root`` equals ``root``.  Returns ``doc_id``, ``leaf``,
    ``subroot`` (of its language), ``root``, ``proof`` (siblings from the leaf up to the root) and
    ``received_root``.

    Null fields are hashed as such; null ids and languages come first.  Rows that share an id are
    leaves of their own, in the order of their digests.  Texts of any length are hashed as a whole
    within the scan, and no text is shuffled.  Other columns have no part in it, and an empty table
    has no proofs.
    """
    fields = {name: docs[name] for name in FIELDS}
    again = fields | {name: docs[column] for name, column in (received or {}).items()}
    tree = F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf_digest(fields).alias("digest"), leaf_digest(again).alias("received"))
    leaves = numbered(leaves, ["tree"], ["doc_id", "digest", "received"], "place", "size")
    leaves = written(leaves.withColumns({"place": F.col("place") - 1, "level": F.lit(0)}), "leaves")

    node = [name.split()[0] for name in NODE.split(", ")]
    nodes = tree_nodes(leaves.select(node))
    roots = numbered(nodes.where("size = 1").select("tree", "digest"), [], ["tree"], "top_place", "top_size")
    roots = written(roots.withColumn("top_place", F.col("top_place") - 1), "roots")
    nodes = nodes.union(tree_nodes(roots.select(F.lit(TOP), F.lit(0), "top_place", "top_size", "digest").toDF(*node)))

    def list_missing(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for b in part.itertuples(index=False):
                own = np.arange(b.block << LEVELS, min((b.block + 1) << LEVELS, b.size))
                of = (b.owner, b.block, b.top_place, b.top_size)
                found += [(*of, b.owner, *node) for node in missing_nodes(own, b.size)]
                found += [(*of, TOP, *node) for node in missing_nodes(np.array([b.top_place]), b.top_size)]
            yield pd.DataFrame(found, columns=["owner", "block", "top_place", "top_size", "tree", "level", "place"])

    leaves = leaves.withColumn("block", F.shiftright("place", LEVELS)).withColumnRenamed("tree", "owner")
    blocks = leaves.select("owner", "block", "size").distinct().join(roots.drop("digest").withColumnRenamed("tree", "owner"), "owner")
    missing = "owner string, block long, top_place long, top_size long, tree string, level int, place long"
    lists = written(blocks.mapInPandas(list_missing, missing), "missing")
    fetched = written(lists.join(nodes.drop("size"), ["tree", "level", "place"]), "fetched")

    def prove_block(own: pa.Table, others: pa.Table) -> pa.Table:
        trees: dict[bool, dict[int, dict[int, str]]] = {True: {}, False: {}}
        for row in others.select(["tree", "level", "place", "digest"]).to_pylist():
            trees[row["tree"] == TOP].setdefault(row["level"], {})[row["place"]] = row["digest"]
        digests, count = own.column("digest").to_pylist(), own.num_rows
        # The only language's tree needs no node of another one.
        top_place, top_size = (others.column(c)[0].as_py() if others.num_rows else i for i, c in enumerate(["top_place", "top_size"]))
        places, size = own.column("place").to_pylist(), own.column("size")[0].as_py()
        subroot, lower, folded = prove(places, digests, size, trees[False], own.column("received").to_pylist())
        root, upper, folded = prove([top_place] * count, [subroot] * count, top_size, trees[True], folded)
        proofs = [a + b for a, b in zip(lower, upper, strict=True)]
        columns = [own.column("doc_id"), digests, [subroot] * count, [root] * count, proofs, folded]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof", "received_root"])

    both = leaves.groupBy("owner", "block").cogroup(fetched.groupBy("owner", "block"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return both.applyInArrow(
        prove_block, f"doc_id {id_type}, leaf string, subroot string, root string, proof string, received_root string"
    )


def verified_documents(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """``prove_documents()`` with a digest in place of each proof, and whether the document is ``verified``."""
    return prove_documents(docs, received).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"),
        F.col("received_root").alias("folded_root"),
        (F.col("received_root") == F.col("root")).alias("verified"),
    )
