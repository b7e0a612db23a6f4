"""Benchmark decontamination with an FM-index over each shard of the training texts.

A shard's words become a Burrows-Wheeler transform whose symbol ranks come from a wavelet matrix.
All phrases of the benchmark are searched backwards in it at once; the suffixes found are traced
to sampled positions, and their spans are merged into what has to be removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import folded_words, map_texts, rewrite_texts, slices

WINDOW = 10
#: Benchmark text that one pass over the documents searches for; more text means more passes.
BLOCK_BYTES = 16_000_000
#: Every so many positions of a shard, the suffix order keeps the position itself.
SAMPLED = 8
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORDS = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


class WaveletMatrix:
    """Counts of any symbol before any position, one bit of the symbols at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for bit, before, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            starts = np.where(one, zeros + before[starts], starts - before[starts])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - starts


class FMIndex:
    """Finds whole numbers below ``2 ** bits`` in a row of them, by backward search."""

    def __init__(self, symbols: np.ndarray, bits: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.counts = WaveletMatrix(self.last, bits)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.position = np.where(order % SAMPLED == 0, order, -1)

    def back(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.counts.rank(symbols, rows)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every row of ``phrases`` (padded by -1 in front): row, position."""
        rows = np.arange(len(phrases))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[rows, column]
            going = symbols >= 0
            low[going], high[going] = self.back(low[going], symbols[going]), self.back(high[going], symbols[going])
            left = low < high
            rows, low, high = rows[left], low[left], high[left]
        sizes = high - low
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(rows, sizes), self.locate(at)

    def locate(self, at: np.ndarray) -> np.ndarray:
        found, steps, open_ = self.position[at], 0, np.flatnonzero(self.position[at] < 0)
        at = at[open_]
        while len(open_):
            at, steps = self.back(at, self.last[at]), steps + 1
            known = self.position[at] >= 0
            found[open_[known]] = self.position[at[known]] + steps
            at, open_ = at[~known], open_[~known]
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the rotations that start there, by doubling the length compared."""
    rank, length = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(symbols) + 1) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) > 0
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        length *= 2
        if steps.all() or length >= len(symbols):
            return order


class Phrases:
    """The windows of benchmark items, as numbers for their words."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids: dict[bytes, int] = {}
        number = lambda w: self.ids.setdefault(w, len(self.ids) + 2)  # 0 ends a shard, 1 parts runs
        windows = {}
        for item, text in items:
            words = [number(w) for w in folded_words(text or "")]
            for i in range(max(min(len(words), 1), len(words) - WINDOW + 1)):
                windows.setdefault(tuple(words[i : i + WINDOW]), set()).add(item)
        self.owners = [sorted(x) for x in windows.values()]
        self.table = np.full((len(windows), WINDOW), -1, np.int64)
        for row, window in zip(self.table, windows, strict=True):
            row[WINDOW - len(window) :] = window
        self.lengths = (self.table >= 0).sum(1)
        self.bits = (len(self.ids) + 2).bit_length()
        self.alone = np.zeros(len(self.ids) + 2, bool)
        self.alone[self.table[self.lengths == 1, -1]] = True
        self.shortest = min(self.lengths[self.lengths > 1], default=WINDOW)
        self.pairs = np.zeros(1 << 22, bool)
        both = (self.table[:, :-1] >= 0) & (self.table[:, 1:] >= 0)
        self.pairs[self.pair(self.table[:, :-1][both], self.table[:, 1:][both])] = True

    @staticmethod
    def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 1_000_003 + right) & ((1 << 22) - 1)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Positions that a phrase may cover: runs in which each two neighbours are so in a phrase."""
        linked = (words[:-1] > 1) & (words[1:] > 1)
        at = np.flatnonzero(linked)
        linked[at] = self.pairs[self.pair(words[at], words[at + 1])]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts + 1 >= self.shortest
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, starts[long], 1)
        np.add.at(marks, ends[long] + 1, -1)
        return np.flatnonzero((np.cumsum(marks[:-1]) > 0) | self.alone[words])

    def search(self, texts: list[str]) -> tuple[list[int], np.ndarray, list[set[str]]]:
        """Words of each text; whether each word of all texts, one after the other with a gap
        between texts, lies in a phrase; and the items found in each text."""
        numbers, sizes, get = [], [], self.ids.get
        for text in texts:
            words = folded_words(text)
            sizes.append(len(words))
            numbers += [get(w, 1) for w in words]
            numbers.append(1)
        words = np.array(numbers, np.int64)
        kept = self.candidates(words)
        hit, items = np.zeros(len(words) + 1, np.int64), [set() for _ in texts]
        if len(kept) and len(self.table):
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            shard = np.append(np.insert(words[kept], gaps, 1), 0)
            origin = np.append(np.insert(kept, gaps, -1), -1)
            rows, positions = FMIndex(shard, self.bits).find(self.table)
            starts = origin[positions]
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + self.lengths[rows], -1)
            text_of = np.searchsorted(np.cumsum(np.array(sizes) + 1), starts, "right")
            for row, text in np.unique(np.stack([rows, text_of]), axis=1).T:
                items[text].update(self.owners[row])
        return sizes, np.cumsum(hit)[:-1] > 0, items


def blocks(items: DataFrame) -> list[Phrases]:
    """The benchmark in blocks of bounded size, whatever it holds in total."""
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").where("item_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return [Phrases([tuple(r) for r in items.where(part == i).toLocalIterator()]) for i in range(parts)]


def merged(hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (first, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def find_benchmark(docs: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each document with ``n_words``, the word ``spans`` in benchmark windows, and their ``items``.

    A window is ten consecutive words of an item, or a whole item of fewer words.  Null and empty
    texts have no words, and null items or item ids find nothing.  Repeated documents and items are
    rows like any other.  An empty benchmark leaves every document clean.  ``spans`` are merged and
    in order, with their end exclusive.
    """
    return search_blocks(docs, blocks(items), keep)


def search_blocks(docs: DataFrame, parts: list[Phrases], keep: list[str] | None = None) -> DataFrame:
    """What find_benchmark() returns; every block is searched for in the unchanged texts."""
    context = docs.sparkSession.sparkContext
    found = docs
    names = list(docs.columns if keep is None else keep)
    passes = [context.broadcast(block) for block in parts]

    def search(phrases):
        def run(texts: list[str]) -> dict:
            sizes, hit, owners = phrases.value.search(texts)
            starts = np.cumsum([0, *(n + 1 for n in sizes)])
            spans = [merged(hit[a : a + n]) for a, n in zip(starts[:-1], sizes, strict=True)]
            return {"n_words": sizes, "spans": spans, "items": [sorted(x) for x in owners]}

        return run

    schema = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
    if len(passes) == 1:
        return map_texts(found, search(passes[0]), schema, names)
    found = docs.select(F.struct(*[docs[c] for c in names]).alias("document"), docs["text"].alias("text"))
    for i, phrases in enumerate(passes):
        found = map_texts(found, search(phrases), schema).select(
            "document.*", F.struct("n_words", "spans", "items").alias(f"found{i}")
        )
    every = [F.col(f"found{i}") for i in range(len(passes))]
    spans = F.array_sort(F.flatten(F.array(*[x["spans"] for x in every])))
    return found.select(
        "document",
        every[0]["n_words"].alias("n_words"),
        F.aggregate(spans, F.array().cast("array<struct<start: long, stop: long>>"), join_span).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[x["items"] for x in every])))).alias("items"),
    )


def join_span(spans, span):
    """The spans so far with one more that starts no earlier, joined to the last if they meet."""
    last = F.try_element_at(spans, F.lit(-1))
    longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
    meet = last["stop"] >= span["start"]
    return F.when(meet, F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(longer))).otherwise(
        F.concat(spans, F.array(span))
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in WORDS.finditer(text)]
    left, at = [], 0
    for start, stop in spans:
        left.append(text[at : places[start][0]])
        at = places[stop - 1][1]
    return "".join([*left, text[at:]])


def remove_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same documents without the passages that stand in ``items``; clean texts stay as they are."""
    parts = blocks(items)
    if len(parts) > 1:
        return cut_spans(docs, search_blocks(docs, parts))
    phrases = docs.sparkSession.sparkContext.broadcast(parts[0])

    def clean(texts: list[str]) -> list[str]:
        sizes, hit, _ = phrases.value.search(texts)
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        return [without_spans(t, merged(hit[a : a + n])) for t, a, n in zip(texts, starts[:-1], sizes, strict=True)]

    return rewrite_texts(docs, clean)


def cut_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` from ``found``, without the spans of all blocks, which are cut at once."""
    rows = found.select("document", F.col("document")["text"].alias("text"), "spans")

    def cut(batches):
        for part in slices(batches):
            pairs = zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True)
            new = [t and without_spans(t, [(s["start"], s["stop"]) for s in spans]) for t, spans in pairs]
            yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(new, pa.string())], names=["document", "text"])

    done = rows.mapInArrow(cut, rows.select("document", "text").schema)
    return done.select([F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark windows, and the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
