"""Quality rules over text statistics, and an isolation forest that judges what they let by.

Random splits isolate a document with unusual statistics after few steps.  The forest learns what
is usual from documents labelled as good, and labelled rows also set how short a path may be.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import SPACES, gather, hashed_words, labelled, map_texts, mixed, spread_sample
from courtside.session import written

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 50
TREES, ROWS_PER_TREE = 100, 256
#: Decimal places of a score.
DIGITS = 5
#: Share of the documents labelled as good that the threshold has to keep.
KEPT_GOOD = 0.998
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three which occurs more than once."""
    if len(words) < 4:
        return 0
    runs = mixed(mixed(words[:-2]) + words[1:-1]) + words[2:]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    covered = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[found + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def statistics(texts: list[str]) -> dict[str, np.ndarray]:
    words = hashed_words(texts)
    blank = [chr(i) for i in np.flatnonzero(SPACES)]
    columns = [
        [len(w) for w in words],
        [len(t) - sum(map(t.count, blank)) for t in texts],
        [sum(map(t.count, SYMBOLS)) for t in texts],
        [repeated_lines(t) for t in texts],
        [repeated_words(w) for w in words],
    ]
    return {name: np.array(column, np.int64) for name, column in zip(COUNTS, columns, strict=True)}


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares and means that do not depend on a text's length; roots spread the small ones."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    parts = (chars, words), (counts["n_symbols"], chars), (counts["n_dup_lines"], words), (counts["n_repeat_words"], words)
    return np.sqrt(np.stack([part / whole for part, whole in parts], axis=1))


class IsolationForest:
    """Trees of random splits; a row's score is higher the sooner they isolate it.

    The splits lie anywhere between ``low`` and ``high``, also where none of the usual rows are,
    because a statistic that is constant among these is what sets many unusual rows apart.
    """

    def __init__(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7):
        random, self.depth = np.random.default_rng(seed), int(np.log2(ROWS_PER_TREE))
        nodes = 2 ** (self.depth + 1)
        self.column, self.split = np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf)
        self.length = np.zeros((TREES, nodes))
        size = min(ROWS_PER_TREE, len(rows))
        for tree in range(TREES):
            parts = {1: (rows[random.choice(len(rows), size, replace=False)], low, high)}
            for node in range(1, nodes):
                if node not in parts:  # below a leaf: all rows go left and keep its length
                    self.length[tree, node] = self.length[tree, node // 2]
                    continue
                (part, least, most), level = parts.pop(node), node.bit_length() - 1
                self.length[tree, node] = level + mean_path(len(part))
                wide = np.flatnonzero(most > least)
                if level == self.depth or len(part) < 2 or not len(wide):
                    continue
                column = self.column[tree, node] = random.choice(wide)
                split = self.split[tree, node] = random.uniform(least[column], most[column])
                right, below, above = part[:, column] > split, most.copy(), least.copy()
                below[column] = above[column] = split
                parts |= {2 * node: (part[~right], least, below), 2 * node + 1: (part[right], above, most)}
        self.usual = mean_path(size)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for column, split, length in zip(self.column, self.split, self.length, strict=True):
            node, at = np.ones(len(rows), np.int64), np.arange(len(rows))
            for _ in range(self.depth):
                node = 2 * node + (rows[at, column[node]] > split[node])
            total += length[node]
        return np.round(2 ** (-total / TREES / max(self.usual, 1e-9)), DIGITS)


def mean_path(rows: int) -> float:
    """Steps that random splits take on average to isolate one of so many rows."""
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def fit_forest(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """The forest and the highest score that is kept; without good documents, all scores are.

    A tree isolates a few hundred rows, drawn from all good documents.  Where splits may lie, and
    the highest score, follow from every labelled document.
    """

    def count(doc_id: list[int], text: list[str], quality: list[int]) -> dict:
        counts = statistics(text)
        passed = ~fails_rules(counts)
        shares = dict(zip(FEATURES, features(counts)[passed].T, strict=True))
        return {"doc_id": np.array(doc_id)[passed], "quality": np.array(quality)[passed]} | shares

    known = labelled(docs, labels, "quality").select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
    rows = written(gather(known, count, "doc_id long, quality int, " + ", ".join(f"{c} double" for c in FEATURES)), "quality")
    good = spread_sample(rows.where("quality = 1"), TREES * ROWS_PER_TREE).select(*FEATURES).toPandas()
    if len(good) < 2:
        return None, 1.0
    ends = rows.agg(*[F.min(c) for c in FEATURES], *[F.max(c) for c in FEATURES]).first()
    low, high = np.array(ends).reshape(2, -1)
    forest = IsolationForest(good.sort_values(list(FEATURES)).to_numpy(), low, high)

    @F.pandas_udf("double")
    def score(*shares: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack(shares, axis=1)))

    # Scores have few digits, so there are never many different ones.
    tally = rows.groupBy(score(*FEATURES).alias("score")).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    tally = tally.toPandas().sort_values("score")
    # Between the good documents that must stay and the first bad one beyond them.
    least = tally["score"][tally["good"].cumsum() >= KEPT_GOOD * tally["good"].sum()].min()
    beyond = tally["score"][(tally["bad"] > 0) & (tally["score"] > least)]
    return forest, float((least + beyond.min()) / 2 if len(beyond) else tally["score"].max())


def fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each document with its counts, ``base_failed``, the ``anomaly`` score and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows get equal results.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_forest(docs, labels))

    def judge(texts: list[str]) -> dict:
        (forest, most), counts = model.value, statistics(texts)
        failed = fails_rules(counts)
        scores = forest.scores(features(counts)) if forest else np.zeros(len(texts))
        return counts | {"base_failed": failed, "anomaly": scores, "kept": ~failed & (scores <= most)}

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean"
    return map_texts(docs, judge, schema, keep)


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(docs, labels, keep=["doc_id"]).select("document.doc_id", *COUNTS, "base_failed", "kept", "anomaly")
