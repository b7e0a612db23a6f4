"""Personal data in texts, and the terms that give it away.

Addresses, card and phone numbers are found by patterns and checked.  Then the corpus tells how
much other terms reveal: a term that, whenever it is used, mostly stands next to the same entity
leaves little uncertainty about it and is listed for removal too, wherever it stands beside it.
Everything here is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import written

#: Where a match may start: not within a run that an earlier attempt has read, except after a match.
MAIL = "[A-Za-z0-9._%+-]"
START = r"(?:(?<!{0})|\G)"
PATTERNS = {
    "email": START.format(MAIL) + MAIL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": START.format("[0-9]") + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its kind to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
#: Characters on each side of an entity in which terms count as standing next to it.
NEAR = 60
TERM = r"\p{L}{4,}"
#: A term is listed if it leaves at most so many bits of uncertainty about the entity, judged from
#: at least so many different surroundings.
MOST_BITS, LEAST_CONTEXTS = 1.0, 3

#: Matches of a text that are gathered at once.
BLOCK = 256

FOUND = "array<struct<start: long, stop: long, value: string, left: string, right: string>>"


def in_blocks(values: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` elements; the last one may be shorter."""
    cut = lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), lambda start: F.slice(whole, start, BLOCK))
    return F.transform(F.array(values), cut)[0]


def matches(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and what stands on either side of it."""
    gaps = F.split(text, pattern, -1)
    zipped = F.arrays_zip(
        gaps.alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"),
    )
    zipped = zipped.cast("array<struct<gap: string, value: string, next: string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        stop = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        left, right = F.right(part["gap"], F.lit(NEAR)), F.left(part["next"], F.lit(NEAR))
        one = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"), left.alias("left"), right.alias("right"))
        return F.struct(stop.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    def join(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), F.array().cast(FOUND).alias("found")), add)
        return F.struct(placed["at"].alias("at"), F.concat(done["blocks"], F.array(placed["found"])).alias("blocks"))

    # Appending copies what was found before, so matches are gathered in blocks, and blocks in a row.
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{FOUND}>").alias("blocks"))
    found = F.flatten(F.aggregate(in_blocks(zipped), none, join, lambda done: done["blocks"]))
    return F.filter(found, lambda m: m["value"].isNotNull())


def luhn(digits: Column) -> Column:
    """Whether the digits from the right, every other one doubled, add up to a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.char_length(digits)
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(short, lambda part: (F.char_length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.when(size.between(12, 19), luhn(digits)).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def entities_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind, with its name."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
    fields = ("start", "stop", "value", "left", "right")
    named = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in fields]))
    none = F.array().cast(FOUND.replace("start:", "kind: string, start:"))
    return F.when(text.rlike(HINTS[kind]), named).otherwise(none)


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (crc32 of the text) and the ``entities`` of each row, kind by kind."""
    text = F.coalesce("text", F.lit(""))
    kinds = F.concat(*[entities_of(kind, text) for kind in PATTERNS])
    return docs.select("doc_id", F.crc32(text).alias("version"), kinds.alias("entities"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and the ``terms`` beside an entity that they give away."""
    near = found.select("doc_id", "version", "row", F.explode("entities").alias("e")).select("doc_id", "version", "row", "e.*")
    sides = F.explode(
        F.array(
            F.struct(F.col("left").alias("side"), (F.col("start") - F.char_length("left")).alias("from")),
            F.struct(F.col("right").alias("side"), F.col("stop").alias("from")),
        )
    )
    near = near.withColumn("context", F.xxhash64("left", "right")).select("doc_id", "version", "row", "value", "context", sides.alias("s"))
    terms = near.select("*", F.explode(matches(F.col("s")["side"], TERM)).alias("t")).select(
        "doc_id",
        "version",
        "row",
        F.lower("value").alias("entity"),
        "context",
        F.lower(F.col("t")["value"]).alias("term"),
        (F.col("s")["from"] + F.col("t")["start"]).alias("start"),
        (F.col("s")["from"] + F.col("t")["stop"]).alias("stop"),
    )
    pairs = terms.groupBy("term", "entity").agg(F.countDistinct("context").alias("together"), F.countDistinct("row").alias("beside"))
    pairs = written(pairs.where(F.col("together") >= LEAST_CONTEXTS), "terms")

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    used = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("used"))
    used = used.where(F.col("used") >= LEAST_CONTEXTS)
    # Copies of a text beside the entity are many rows with one surrounding: they count once on both sides.
    uses = F.least("used", F.col("used") - F.col("beside") + F.col("together"))
    bits = F.log2(uses / F.least("together", "used"))
    telling = pairs.join(used, "term").where(bits <= MOST_BITS).select("term", "entity")
    span = F.struct(F.lit("term").alias("kind"), "start", "stop")
    return terms.join(telling, ["term", "entity"]).groupBy("doc_id", "version").agg(F.collect_set(span).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and end (exclusive) in code points.

    Null and empty texts have none.  Repeated rows get equal results.  Rows without an id keep the
    entities found in them, but no terms.  Spans are in order of start, then kind.
    """
    found = written(find_entities(docs).withColumn("row", F.monotonically_increasing_id()), "entities")
    rows = found.join(revealing_terms(docs.select("text"), found), ["doc_id", "version"], "left")
    base = F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["stop"].alias("stop")))
    every = F.concat(base, F.coalesce("terms", F.array().cast("array<struct<kind: string, start: long, stop: long>>")))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return rows.select("doc_id", spans.alias("spans"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
