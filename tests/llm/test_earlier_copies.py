import random

import numpy as np
import pytest

from courtside.llm import earlier_copies
from courtside.llm.earlier_copies import nearest_earlier, remove_earlier


def plain(rows: list[tuple]) -> list[tuple]:
    """The expected result by comparing every string of fifty bytes with all of the earlier documents."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first: dict[bytes, int] = {}
    for doc_id, text in texts:
        if doc_id is not None:
            for i in range(len(text) - 49):
                first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], doc_id))
    found = []
    for doc_id, text in texts:
        lost = [False] * len(text)
        for i in range(len(text) - 49):
            if doc_id is not None and first[text[i : i + 50]] < doc_id:
                lost[i : i + 50] = [True] * 50
        spans = sum(here and not before for before, here in zip([False, *lost], lost))
        found.append((doc_id, len(text), sum(lost), spans, bytes(b for b, gone in zip(text, lost) if not gone)))
    return sorted(found, key=str)


def corpus() -> list[tuple]:
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    common = [letters(n) for n in (40, 50, 55, 90, 400)]
    rows = [(i, "".join(draw.choice([letters(30), draw.choice(common)]) for _ in range(draw.randrange(9)))) for i in range(80)]
    rows += [(200, "a" * 300), (201, "a" * 120 + "b"), (202, "ab" * 90), (203, "b" + "ab" * 80)]
    # Odd rows: no text, an empty one, no id, the same row again, and one id with two texts.
    rows += [(300, None), (301, ""), (None, common[4]), (7, rows[7][1]), (7, common[4]), (8, common[4] + common[3])]
    return [(*row, "x", 1) for row in rows]


@pytest.mark.parametrize("at_once, common", [(1_000_000, 50_000), (97, 50_000), (1_000, 10)])
def test_equals_comparing_every_string(spark, monkeypatch, at_once, common):
    monkeypatch.setattr(earlier_copies, "AT_ONCE", at_once)
    monkeypatch.setattr(earlier_copies, "COMMON", common)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, start int").repartition(5)
    found = [(*r[:4], bytes(r.kept)) for r in remove_earlier(docs).collect()]
    assert sorted(found, key=str) == plain(rows)


def test_no_documents(spark):
    assert remove_earlier(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_earlier():
    owners = np.array([5, 3, 4, 4, 2, 9, 1, 1])
    new = np.array([True, False, False, False, False, True, False, False])
    assert nearest_earlier(owners, new).tolist() == [-1, -1, 1, 1, -1, -1, -1, -1]
