import hashlib

import numpy as np
import pytest

from courtside.llm import manifest
from courtside.llm.manifest import missing_nodes, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size string, n_new long"


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def siblings(tree: list[list[str]], place: int) -> list[tuple[bool, str]]:
    """Whether the node is the right one of its pair, and its sibling or '', from the leaf up."""
    return [(bool((place >> i) & 1), "".join(level[(place >> i) ^ 1 :][:1])) for i, level in enumerate(tree[:-1])]


def plain(rows: list[tuple]) -> list[tuple]:
    """The expected result for rows of SCHEMA, by whole trees in memory."""
    leaf = lambda values: H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row[:5]), leaf((*row[:3], row[6], row[4])), row[0]))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for name in names:
        trees[name].sort(key=lambda x: x[:4])
    built = {name: levels([x[2] for x in trees[name]]) for name in names}
    top = levels([built[name][-1][0] for name in names])
    found = []
    for i, name in enumerate(names):
        for place, (_, _, own, received, doc_id) in enumerate(trees[name]):
            path = siblings(built[name], place) + siblings(top, i)
            for right, other in path:
                received = H(other, received) if right else H(received, other)
            root = top[-1][0]
            found.append((doc_id, own, built[name][-1][0], root, H(*[s for _, s in path]), received, received == root))
    return sorted(found, key=str)


def test_missing_nodes_are_those_that_no_leaf_gives():
    assert list(missing_nodes(np.array([0, 1, 4]), 6)) == [(0, 5), (1, 1)]
    assert list(missing_nodes(np.arange(7), 7)) == []
    assert list(missing_nodes(np.array([4]), 5)) == [(2, 0)]


@pytest.mark.parametrize("levels_of_block", [1, 12])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, levels_of_block):
    monkeypatch.setattr(manifest, "LEVELS", levels_of_block)
    langs = ["en"] * 11 + ["de"] * 4 + ["fr", "é", "z", None, None, None]
    rows = [(i, f"s{i % 3}", lang, i * 5, f"text é {i}", "x", i * 5 + (i % 4 == 0)) for i, lang in enumerate(langs)]
    rows += [(None, None, "en", None, None, None, None), (3, "s", "en", 1, "", "x", 1), (3, "s", "en", 1, "", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r) for r in verified_documents(docs, {"n_chars": "n_new"}).collect()), key=str)
    assert found == plain(rows)


def test_one_document_and_none(spark):
    row = (1, "s", "en", 4, "text", "x", 4)
    docs = spark.createDataFrame([row], SCHEMA)
    assert [tuple(r) for r in verified_documents(docs).collect()] == plain([row])
    assert verified_documents(docs.limit(0)).count() == 0
