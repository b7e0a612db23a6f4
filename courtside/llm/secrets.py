"""Secrets in texts, with multipart credentials linked within their surroundings.

Passwords in assignments, cloud access ids and long hexadecimal keys are secrets wherever they
stand.  A login name, a short password or an address alone is not.  Such weak parts are joined with
the scopes they lie in, paragraphs of the text, and count where an identifier and a secret meet.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import map_texts, rewrite_texts

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that need no company, in the order in which spans with the same start are listed.
CERTAIN = {
    "assign": re.compile(rf"(?i:password|passwd|secret|token|api_?key){VALUE}", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_VALUE = 6
#: Where a name may start, also after a prefix such as db_ or aws_.
NAME = r"(?<![^\W_])"
#: An address starts at most so many characters before its colon, so that no long run is read again and again.
LONGEST_SCHEME = 32
#: Kinds that count only as parts of a credential.
WEAK = {
    "identifier": re.compile(rf"{NAME}(?i:user(?:_?name|_?id)?|login|account|client_?id|(?<!secret_)access_?key(?:_?id)?){VALUE}", re.ASCII),
    "secret": re.compile(rf"{NAME}(?i:pass(?:phrase)?|pwd|pin|secret_?(?:access_?)?key|private_?key|(?<!access_)(?<!public_)key|auth|credentials?){VALUE}", re.ASCII),
    "endpoint": re.compile(rf"\b[a-z][a-z0-9+.]{{0,{LONGEST_SCHEME - 1}}}://[^\s\"'<>]+|{NAME}(?i:host(?:name)?|server|endpoint|url)\x20*[:=]\x20*[\w.:/-]+", re.ASCII),
}
KINDS = [*CERTAIN, *WEAK]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
SCOPE_END = re.compile(r"\n\s*\n")
REPLACEMENT = "<secret>"

Span = tuple[str, int, int]


def certain_spans(text: str) -> list[Span]:
    found = [("assign", *m.span()) for m in CERTAIN["assign"].finditer(text) if len(m[1]) >= LEAST_VALUE]
    return found + [(kind, *m.span()) for kind in ("access", "hex") for m in CERTAIN[kind].finditer(text)]


def linked_spans(text: str, certain: list[Span]) -> list[Span]:
    """Weak parts in scopes where an identifier and a secret, weak or certain, occur together."""
    if ":" not in text and "=" not in text:
        return []
    weak = [(kind, *m.span()) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    if not weak:
        return []
    ends = [m.end() for m in SCOPE_END.finditer(text)]
    scopes = defaultdict(set)
    for kind, start, _ in certain + weak:
        scopes[bisect_right(ends, start)].add(ROLES.get(kind, kind))
    taken = sorted((start, stop) for _, start, stop in certain)
    reach = [0, *accumulate((stop for _, stop in taken), max)]
    free = lambda start, stop: reach[bisect_left(taken, (stop,))] <= start
    return [(k, a, b) for k, a, b in weak if {"identifier", "secret"} <= scopes[bisect_right(ends, a)] and free(a, b)]


def secret_spans(text: str) -> list[Span]:
    """All spans as (kind, start, end) in code points, in order."""
    certain = certain_spans(text)
    return sorted(certain + linked_spans(text, certain), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each document with its ``secrets``: kind, start and end (exclusive) in code points.

    Null and empty texts have none.  Repeated rows, ties and null ids are rows like any other.
    """
    schema = "secrets array<struct<kind: string, start: long, stop: long>>"
    return map_texts(docs, lambda texts: {"secrets": [secret_spans(t) for t in texts]}, schema, keep)


def redacted(text: str) -> str:
    left, at = [], 0
    for _, start, stop in secret_spans(text):
        if start >= at:
            left += [text[at:start], REPLACEMENT]
        at = max(at, stop)
    return "".join([*left, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with a mark in place of every secret; other texts stay as they are."""
    return rewrite_texts(docs, lambda texts: [redacted(t) for t in texts])


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, keep=["doc_id"])
    certain = F.filter("secrets", lambda s: s["kind"].isin(list(CERTAIN)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "document.doc_id",
        *[count(kind) for kind in CERTAIN],
        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
