import random
import re
import time

from courtside.llm.periodic_runs import collapse_runs, find_runs, longest_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain(text: str) -> tuple[list[tuple[int, int, int]], str]:
    words = re.findall(r"[^ \t-\r]+", text)
    runs = every_run(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts_with_runs() -> list[str]:
    draw = random.Random(5)
    texts = ["", " ", "one", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 3 + "a", "x\ty\nx y x y x y x"]
    for size in (2, 3):
        for _ in range(60):
            words = []
            while len(words) < draw.randrange(1, 90):
                period = [draw.choice("abc"[:size]) for _ in range(draw.randrange(1, 12))]
                words += (period * 9)[: draw.randrange(1, 7 * len(period))]
            texts.append(" ".join(words))
    # Two rounds of a period hold the same short sequences, so only long ones tell the period.
    return [*texts, "a a a a a b a a a a a c " * 5, ("a a a a a b " * 2 + "a a a a a c ") * 4]


def test_runs_equal_those_of_every_period_and_place():
    texts = texts_with_runs()
    found = find_runs(texts)
    for text, runs, collapsed in zip(texts, found["runs"], found["collapsed"], strict=True):
        got = [(r["start"], r["length"], r["period"]) for r in runs]
        assert (got, collapsed) == plain(text), text


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "b " * 8, "x"), (3, "b " * 8, None), (3, "b " * 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.document.doc_id, r.document.runs, r.n_words, len(r.runs), r.collapsed) for r in collapse_runs(docs).collect()]
    once = [(None, "x", 8, 1, "b"), (3, None, 8, 1, "b"), (3, None, 8, 1, "b")]
    assert found == [(1, "x", 0, 0, ""), (2, "x", 0, 0, ""), *once]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_of_each_document(spark):
    text = "a b a b a b a b - c c c c c c c c"
    rows = longest_runs(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 0, 8, 2, 4000), (0, None, None, None, None)]


def test_long_texts_take_seconds():
    began = time.monotonic()
    (runs,) = find_runs(["a b c " * 300_000])["runs"]
    assert runs == [{"start": 0, "length": 900_000, "period": 3}]
    assert time.monotonic() - began < 60
