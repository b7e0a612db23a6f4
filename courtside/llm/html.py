"""Main text of web pages as a maximum-scoring subsequence.

A page is a row of words and tags.  Words in places where articles stand score positive, tags and
words elsewhere negative, and one linear scan finds the contiguous region with the highest sum.
The weights come from pages that mark their own article; they then apply to all pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import gather, map_texts

#: Elements that hold no text of the page and no elements either: all up to their end tag is theirs.
RAW = "script|style|noscript|title|textarea|iframe"
#: A quote opens a value only right after an equals sign, and only if it is closed again.
TOKEN = re.compile(
    rf"(?P<skip><!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)|<(?:[!?]|/(?![a-z]))[^>]*+>?)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|(?P<text>[^<]++|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=\"'/]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+))")
#: Elements that start a new block; all others stand inside a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block ends, as their end tags are often left out: an open paragraph always,
#: and an item, cell or row where the next one starts.
ENDED = {
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("tbody", "tfoot", "thead"), {"p", "td", "th", "tr", "tbody", "tfoot", "thead"}),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
}
#: Parts that never belong to an article, also within it, by element or by what a class, id or role
#: says: one of the words for such parts, with nothing beside it but words for places and boxes.
WIDGETS = frozenset("button select template object svg math".split())
ASIDE = WIDGETS | frozenset("nav header footer aside form dialog menu".split())
ASIDE_WORD = re.compile(r"ads?|adsbygoogle|advert\w*|banners?|sponsor\w*|promo\w*|comments?|repl(?:y|ies)|respond|sidebar|menu|nav\w*|breadcrumbs?|footer|header|cookies?|notices?|consent|newsletter|subscribe|share|sharing|social|related|popup|modal|complementary|contentinfo")
BOX_WORD = re.compile(r"\d\w*|site|page|main|top|bottom|left|right|list|section|box|wrap|wrapper|container|area|slot|block|bar|links?|buttons?|widget|unit|inner|outer|panel|items?|body|text|content|thread")
NAME_PARTS = re.compile(r"[A-Z]?[^\W_A-Z]+|[A-Z]+")
#: Elements that hold the article, whatever they are called; an article within another may be a comment.
WHOLE = frozenset("html body main h1".split())
MARKED = "article"
#: Labelled pages' features below this share are left out, so there is a bounded number of weights.
LEAST_SHARE = 1e-6
PLAIN_WORD, PLAIN_TAG = 1.0, -3.0

Token = tuple[str, int, str, int, bool]


def names_of(attributes: str) -> list[str]:
    """All names that a tag's class, id and role give it."""
    found = ATTRIBUTE.findall(attributes) if "=" in attributes else []
    return [name for key, *value in found if key.lower() in ("class", "id", "role") for name in "".join(value).split()]


@lru_cache(100_000)
def names_aside(name: str) -> bool:
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    is_word = [bool(ASIDE_WORD.fullmatch(part)) for part in parts]
    return any(is_word) and all(known or BOX_WORD.fullmatch(part) for known, part in zip(is_word, parts))


def tokens(page: str) -> list[Token]:
    """The page as (feature, words, text, block, aside): words by where they stand, and tags by name.

    ``aside`` tells whether a token belongs to a part that is left out of every article.  Time grows
    in proportion to the page, however deep its elements lie and whichever end tags it lacks.
    """
    found, block = [], 0
    # Each open element: its key, the position of the innermost block, that block's feature, and the
    # feature of the part left out that it lies in.  The key of an inline element holds its block's position.
    open_: list[tuple] = [("", 0, "", None)]
    count = Counter()

    def close(position: int) -> None:
        count.subtract(key for key, *_ in open_[position:])
        del open_[position:]

    for token in TOKEN.finditer(page):
        if token["skip"]:
            continue
        _, inner, place, aside = open_[-1]
        if token["text"]:
            text = token["text"]
            found.append((f"word {aside or place}", len(text.split()), html.unescape(text), block, aside is not None))
            continue
        name, ending = token["name"].lower(), bool(token["close"])
        inline = name not in BLOCKS
        key = (inner, name) if inline and name not in WIDGETS else name
        names = [] if ending else names_of(token["rest"])
        named = f"{name}.{names[0].lower()}" if names and not inline else name
        left_out = aside is not None
        block += not inline
        if ending:
            if count[key] > 0:
                position = len(open_) - 1
                while open_[position][0] != key:
                    position -= 1
                close(position)
        elif name not in EMPTY and not (name in ("svg", "math") and token["rest"].endswith("/")):
            while not inline and open_[open_[-1][1]][0] in ENDED.get(name, {"p"}):
                close(open_[-1][1])
            _, inner, place, aside = open_[-1]
            if aside is None and name not in WHOLE and (name != MARKED or count[MARKED] > 0):
                called = next((x for x in names if names_aside(x)), None)
                aside = f"{name}.{called.lower()}" if called else named if name in ASIDE else None
            open_.append((key, inner, place, aside) if inline else (key, len(open_), named, aside))
            count[key] += 1
            left_out = aside is not None
        found.append((f"tag {token['close']}{named}", 0, " " if name == "br" else "", block, left_out))
    return found


def score(token: Token, weights: dict[str, float]) -> float:
    feature, words, _, _, aside = token
    if aside:
        return 0.0  # it is left out of any region, so it must not part one
    if feature.startswith("tag "):
        return weights.get(feature, PLAIN_TAG)
    return words * weights.get(feature, PLAIN_WORD)


def best_region(scores: list[float]) -> slice:
    """The contiguous part with the highest sum, empty if no sum is positive."""
    best, total, start, region = 0.0, 0.0, 0, slice(0, 0)
    for i, value in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, region = total, slice(start, i + 1)
    return region


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, without what never belongs to an article."""
    row = tokens(page)
    region = best_region([score(token, weights) for token in row])
    blocks = defaultdict(list)
    for _, _, text, block, aside in row[region]:
        if not aside:
            blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, lines))


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Log-odds of each feature to stand in an article, from pages with just one marked as such."""

    def count(text: list[str]) -> dict:
        counts = defaultdict(lambda: [0, 0])
        for page in text:
            row = tokens(page)
            edges = [i for i, t in enumerate(row) if t[0].split(".")[0] in (f"tag {MARKED}", f"tag /{MARKED}")]
            if len(edges) == 2:
                for i, (feature, words, *_) in enumerate(row):
                    counts[feature][edges[0] < i < edges[1]] += words if feature.startswith("word ") else 1
        return {"feature": list(counts), "outside": [c[0] for c in counts.values()], "inside": [c[1] for c in counts.values()]}

    rows = gather(pages.select(F.col("html").alias("text")), count, "feature string, outside long, inside long")
    counted = rows.groupBy("feature").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside")).persist()
    total = counted.agg(F.sum(F.col("outside") + F.col("inside"))).first()[0] or 0
    kept = counted.where(F.col("outside") + F.col("inside") > total * LEAST_SHARE).collect()
    counted.unpersist()
    weights = {}
    for feature, outside, inside in kept:
        odds = math.log((inside + 0.5) / (outside + 0.5))
        weights[feature] = odds if feature.startswith("word ") else min(odds, 0.0)
    return weights


def extract_text(pages: DataFrame, weights: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """Each page with its main ``content``, blocks apart by an empty line; empty if there is none.

    Null and empty pages give an empty text.  Repeated rows get equal results, an empty table gives
    none.  Pages of any length are read whole.
    """
    return map_texts(pages, lambda found: {"content": [main_text(p, weights) for p in found]}, "content string", keep, "html")


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = extract_text(pages, fit_weights(pages), keep=["page_id", "url"])
    return found.select("document.*", F.col("content").alias("text"), F.char_length("content").cast("long").alias("n_chars"))
