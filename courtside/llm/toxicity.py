"""Toxicity from class-conditional Kneser-Ney models.

Two bigram models, of toxic and of ordinary texts, back off to single words, and from there to
counts that both classes share.  As lower orders do in such models, every expression counts once
for each different context, so passages that are copied from text to text gain no weight.  A document is
judged by the difference of its length-normalised log-likelihoods and by the expression where they
differ most, so that a long text does not bury what it says in one place.

The models are a table of expressions that grows with the corpus.  Only its most frequent ones are
sent to every executor; the others are joined with the texts that use them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import BitFilter, written
from courtside.llm.texts import gather, hashed_words, in_part, labelled, map_texts, mixed, spread_sample

#: An expression needs so many different contexts in the smaller class to get a share of its own there.
DISCOUNT = 3
#: About so many expressions, the most frequent ones, are looked up without a join.
SENT = 500_000
#: Labelled documents that the last step, a logistic curve over two numbers, is fitted on.
CURVE_ROWS = 20_000
THRESHOLD = 0.7
CONTEXT_BITS = 20
#: The word before a text's first one.
START = 0
CLASSES = ("ordinary", "toxic")


def least_counts(total: np.ndarray) -> np.ndarray:
    """The discount of each class, which is the same share of both."""
    total = np.maximum(total, 1)
    return DISCOUNT / total.min() * total


@dataclass
class ToxicityModel:
    """What each word and word pair adds to a text's log-likelihood ratio, and its own ratio.

    ``keys`` (in order) and ``weights`` hold the frequent expressions, the table ``others`` the rest,
    and ``filter`` tells which keys may be in it.  ``curve`` leads from the evidence to a score.
    """

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    others: DataFrame | None = None
    filter: BitFilter | None = None
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -20.0]))

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """A logistic regression by Newton's method, with a small penalty that keeps it finite."""
        x, self.curve = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (toxic - p) - 0.01 * self.curve
            curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
            self.curve = self.curve + np.linalg.solve(curvature, slope)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(17) | first >> np.uint64(47)) ^ second


def pair_key(first: str, second: str) -> Column:
    """The same as a column expression."""
    turned = F.shiftleft(first, 17).bitwiseOR(F.shiftrightunsigned(first, 47))
    return turned.bitwiseXOR(F.col(second))


def count_pairs(rows: DataFrame) -> DataFrame:
    """In how many different contexts each word follows each other, by class.

    A context is the word before both, as a number of ``CONTEXT_BITS``.
    """

    def list_contexts(text: list[str], toxic: list[int]) -> dict:
        words = hashed_words(text, folded=True)
        sizes = [len(w) for w in words]
        gap = np.full(2, START, np.uint64)
        numbers = np.concatenate([x for w in words for x in (gap, w)])
        at = np.arange(sum(sizes)) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        first, second = numbers[at - 1], numbers[at]
        context = (numbers[at - 2] >> np.uint64(64 - CONTEXT_BITS)) * np.uint64(2) + np.repeat(np.array(toxic, np.uint64), sizes)
        once = np.unique(mixed(pair_keys(first, second) + mixed(context + np.uint64(1))), return_index=True)[1]
        return {"first": first[once].view(np.int64), "second": second[once].view(np.int64), "context": context[once].astype(np.int32)}

    listed = gather(rows.select("text", "toxic"), list_contexts, "first long, second long, context int")
    # Dealt out by pair, contexts are told apart and counted in one shuffle; a pair has a bounded number.
    different = listed.repartition("first", "second").distinct()
    toxic = F.col("context") % 2
    return different.groupBy("first", "second").agg(F.sum(1 - toxic).alias("ordinary"), F.sum(toxic).alias("toxic"))


def is_frequent(least: dict[str, float]) -> Column:
    return (F.col("ordinary") >= least["ordinary"]) | (F.col("toxic") >= least["toxic"])


def weigh_expressions(pairs: DataFrame, total: dict[str, float]) -> DataFrame:
    """``key``, ``n`` (contexts), ``adds`` and ``ratio`` of every word and pair with a share of its own.

    A text's log-likelihood ratio is the sum of what its words and pairs add: a word its own ratio and
    that of the weight it leaves to unknown successors, a pair the difference of its ratio from both.
    """
    least = dict(zip(CLASSES, least_counts(np.array([total[c] for c in CLASSES])).tolist(), strict=True))
    sums = [F.sum(c).alias(c) for c in CLASSES]
    above = lambda c: F.greatest(F.col(c) - least[c], F.lit(0.0))
    ratio = lambda toxic, ordinary: F.log(toxic / ordinary)

    after = pairs.groupBy(F.col("second").alias("word")).agg(*sums).persist()
    known = after.agg(F.count("*").alias("size"), *[F.sum(above(c) / total[c]).alias(c) for c in CLASSES]).first()
    shared = (F.col("ordinary") + F.col("toxic") + 0.5) / (sum(total.values()) + 0.5 * known["size"])
    likely = [(above(c) / total[c] + (1 - known[c]) * shared).alias(f"likely_{c}") for c in CLASSES]
    words = after.where(is_frequent(least)).select("word", (F.col("ordinary") + F.col("toxic")).alias("n"), *likely)
    words = written(words.withColumn("ratio", ratio(F.col("likely_toxic"), F.col("likely_ordinary"))), "words")
    after.unpersist()

    before = pairs.where(F.col("first") != START).groupBy("first").agg(*[F.sum(c).alias(f"before_{c}") for c in CLASSES])
    before = before.where((F.col("before_ordinary") >= least["ordinary"]) | (F.col("before_toxic") >= least["toxic"]))
    common = pairs.where(is_frequent(least) & (F.col("first") != START)).join(before, "first")
    own = [(above(c) / F.greatest(F.col(f"before_{c}"), F.lit(1))).alias(f"own_{c}") for c in CLASSES]
    both = (F.col("ordinary") + F.col("toxic")) / (F.col("before_ordinary") + F.col("before_toxic"))
    common = written(common.select("first", "second", (F.col("ordinary") + F.col("toxic")).alias("n"), both.alias("both"), *own), "pairs")
    left = common.groupBy("first").agg(*[F.greatest(1 - F.sum(f"own_{c}"), F.lit(1e-3)).alias(f"left_{c}") for c in CLASSES])
    left = left.withColumn("left_ratio", ratio(F.col("left_toxic"), F.col("left_ordinary")))

    one = words.join(left.withColumnRenamed("first", "word"), "word", "left")
    one = one.select(F.col("word").alias("key"), "n", (F.col("ratio") + F.coalesce("left_ratio", F.lit(0.0))).alias("adds"), "ratio")
    chance = lambda c: F.col(f"own_{c}") + F.col(f"left_{c}") * (F.col("both") + F.col(f"likely_{c}")) / 2
    two = common.join(left, "first").join(words.drop("n").withColumnRenamed("word", "second"), "second")
    two = two.withColumn("pair_ratio", ratio(chance("toxic"), chance("ordinary")))
    adds = F.col("pair_ratio") - F.col("left_ratio") - F.col("ratio")
    return one.union(two.select(pair_key("first", "second").alias("key"), "n", adds.alias("adds"), "pair_ratio"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Models of all labelled texts.  Without texts of both classes, every score is next to 0."""
    rows = labelled(docs, labels, "toxic")
    pairs = count_pairs(rows).persist()
    total = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in CLASSES]).first().asDict()
    if not all(total.values()):
        pairs.unpersist()
        return ToxicityModel()
    table = written(weigh_expressions(pairs, total), "expressions")
    pairs.unpersist()
    model, size = ToxicityModel(), table.count()
    frequent = F.lit(True)
    if size > SENT:
        frequent = F.col("n") > table.agg(F.percentile_approx("n", 1 - SENT / size)).first()[0]
        model.others = table.where(~frequent).select("key", "adds", "ratio")
        model.filter = BitFilter(model.others, "key")
    sent = table.where(frequent).select("key", "adds", "ratio").toPandas().sort_values("key")
    model.keys, model.weights = sent["key"].to_numpy(np.int64), sent[["adds", "ratio"]].to_numpy(float)
    sample = weigh_texts(spread_sample(rows, CURVE_ROWS), model, ["toxic"])
    fitted = sample.select("most", "whole", "document.toxic").toPandas()
    model.fit_curve(fitted[["most", "whole"]].to_numpy(), fitted["toxic"].to_numpy())
    return model


def weigh_texts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Each document with the largest ratio of an expression, ``most``, and the mean over its words, ``whole``."""
    known = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights, model.filter))

    def weigh(texts: list[str]) -> dict:
        keys, weights, others = known.value
        words = hashed_words(texts, folded=True)
        sizes = np.array([len(w) for w in words])
        every, text = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
        beside = text[1:] == text[:-1]
        found = np.concatenate([every, pair_keys(every[:-1], every[1:])[beside]]).view(np.int64)
        text = np.concatenate([text, text[1:][beside]])
        most, adds = np.zeros(len(texts)), np.zeros(len(texts))
        there = np.zeros(len(found), bool)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            there = keys[at] == found
            adds += np.bincount(text[there], weights[at[there], 0], len(texts))
            np.maximum.at(most, text[there], weights[at[there], 1])
        result = {"most": most, "whole": adds / np.maximum(sizes, 1)}
        if others is None:
            return result
        open_ = np.flatnonzero(~there)
        open_ = open_[others.may_hold(found[open_])]
        open_ = open_[np.lexsort((found[open_], text[open_]))]
        new = np.flatnonzero(np.diff(found[open_], prepend=0).astype(bool) | (np.diff(text[open_], prepend=-1) != 0))
        shares = np.diff(new, append=len(open_)) / np.maximum(sizes, 1)[text[open_[new]]]
        ends = np.searchsorted(text[open_[new]], np.arange(1, len(texts)))
        return result | {"keys": np.split(found[open_[new]], ends), "shares": np.split(shares, ends)}

    schema = "most double, whole double"
    if model.others is None:
        return map_texts(docs, weigh, schema, keep)
    texts = docs.select("text", F.xxhash64("text").alias("text_id"))
    found = written(map_texts(texts, weigh, f"{schema}, keys array<long>, shares array<double>", ["text_id"]), "evidence")
    found = found.select("document.text_id", "most", "whole", "keys", "shares")
    open_ = found.select("text_id", F.explode(F.arrays_zip("keys", "shares")).alias("x")).select("text_id", "x.*").distinct()
    joined = open_.join(model.others.withColumnRenamed("key", "keys"), "keys").select("text_id", "ratio", F.col("shares") * F.col("adds"))
    evidence = found.select("text_id", "most", "whole").distinct().union(joined)
    evidence = evidence.groupBy("text_id").agg(F.max("most").alias("most"), F.sum("whole").alias("whole"))
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("document"), F.xxhash64("text").alias("text_id"))
    return rows.join(evidence, "text_id").select("document", "most", "whole")


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Each document with a ``score`` from 0 to 1, higher for likelier toxic ones.

    The whole text counts.  Null and empty texts hold no evidence and get the score of a text of
    unknown words.  Repeated rows get equal scores; no other column has a part in them.
    """
    most, whole, base = model.curve.tolist()
    x = F.col("most") * most + F.col("whole") * whole + base
    score = 1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))
    return weigh_texts(docs, model, list(docs.columns if keep is None else keep)).select("document", score.alias("score"))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them, marked as held out, teach the models nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_part(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        F.col("document.doc_id").alias("doc_id"),
        in_part(F.col("document.doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
