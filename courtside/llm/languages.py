"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, tells how likely each next byte
is.  A byte that is new to a context costs an escape and is looked up in the next shorter one.  The
language whose frozen statistics give a text the shortest code is its language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import FOLDED, gather, in_part, map_texts

#: Bytes of context.
ORDER = 3
#: Rarer sequences than this share of a language's are left out, so it has a bounded number of them.
LEAST_SHARE = 1e-6
UNKNOWN = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with those before it, as one number; texts one after the other, and their sizes."""
    raw = [b" " * ORDER + t.encode("utf-8", "surrogatepass").translate(FOLDED) for t in texts]
    letters = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    found = letters.copy()
    for i in range(1, ORDER + 1):
        found[i:] |= letters[:-i] << np.uint32(8 * i)
    sizes = np.array([len(r) for r in raw])
    inside = np.ones(len(found), bool)
    starts = np.cumsum(sizes) - sizes
    for i in range(ORDER):
        inside[starts + i] = False
    return found[inside], sizes - ORDER


class ContextTrees:
    """Code lengths of bytes in bits, in each language."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray):
        """``counts`` has a row for each number in ``keys`` and a column for each language."""
        self.languages, self.levels = languages, []
        for order in range(ORDER, -1, -1):
            known, at = np.unique(keys & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(known), len(languages)))
            np.add.at(seen, at, counts)
            contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            self.levels.append((order, known, seen, contexts, total, kinds))

    def bits(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros((len(keys), len(self.languages)))
        open_ = np.ones_like(found, bool)
        for order, known, seen, contexts, total, kinds in self.levels:
            keys = keys & np.uint32((1 << 8 * (order + 1)) - 1)
            context, there = position(contexts, keys >> np.uint32(8))
            all_, different = np.where(there, total[context], 0), np.where(there, kinds[context], 0)
            at, there = position(known, keys)
            count = np.where(there, seen[at], 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                coded = np.where(count > 0, -np.log2(count / (all_ + different)), -np.log2(different / (all_ + different)))
            found += np.where(open_ & (all_ > 0), coded, 0)
            open_ &= count == 0
        return found + 8 * open_

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The exact code length of each whole text in each language."""
        keys, sizes = grams(texts)
        known, at = np.unique(keys, return_inverse=True)
        ends = np.cumsum(sizes)
        found = np.zeros((len(texts), len(self.languages)))
        for i, bits in enumerate(self.bits(known).T):
            sums = np.concatenate([[0], np.cumsum(bits[at])])
            found[:, i] = sums[ends] - sums[ends - sizes]
        return found


def position(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, (table[at] == keys)[:, None]


def fit_languages(docs: DataFrame) -> ContextTrees | None:
    """Statistics of all texts with a language; none without any."""

    def count(text: list[str], lang: list[str]) -> dict:
        found = {"lang": [], "key": [], "n": []}
        for name in set(lang):
            keys, n = np.unique(grams([t for t, x in zip(text, lang, strict=True) if x == name])[0], return_counts=True)
            found["lang"] += [name] * len(keys)
            found["key"] += keys.tolist()
            found["n"] += n.tolist()
        return found

    rows = gather(docs.where("lang IS NOT NULL").select("text", "lang"), count, "lang string, key long, n long")
    counted = rows.groupBy("lang", "key").agg(F.sum("n").alias("n")).persist()
    sizes = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return None
    least = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, n * LEAST_SHARE)])
    kept = counted.where(F.col("n") >= least[F.col("lang")]).toPandas()
    counted.unpersist()
    languages, (keys, at) = sorted(sizes), np.unique(kept["key"].to_numpy(np.uint32), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[at, np.searchsorted(languages, kept["lang"].to_numpy(str))] = kept["n"]
    return ContextTrees(languages, keys, counts)


def identify_languages(docs: DataFrame, model: ContextTrees | None, keep: list[str] | None = None) -> DataFrame:
    """Each document with ``lang_pred`` and a ``score``, the probability that the codes imply.

    Texts that are null or have no letter are ``und`` with a score of 0, and so is every text if
    nothing was learned.  Repeated rows get equal results; equal codes go to the first language.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: list[str]) -> dict:
        if known.value is None:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        lengths = known.value.lengths(texts)
        best = lengths.argmin(1)
        shares = np.exp2(-np.minimum(lengths - lengths.min(1, keepdims=True), 1000))
        written = [any(map(str.isalpha, t)) for t in texts]
        names = [known.value.languages[i] if w else UNKNOWN for i, w in zip(best, written, strict=True)]
        return {"lang_pred": names, "score": np.where(written, 1 / shares.sum(1), 0)}

    return map_texts(docs, identify, "lang_pred string, score double", keep)


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, marked as held out, teaches nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~in_part(F.col("doc_id"), 5, 0)))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("document.doc_id", in_part(F.col("document.doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")
