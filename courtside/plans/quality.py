"""Checks on raw deliveries: schema fit, repeated keys, orphans, names, lateness, dates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.dates import exact_date, utc_date
from courtside.functions.fill import fill_nulls_by_type
from courtside.operators.dedupe import first_per_key
from courtside.operators.integrity import has_parent
from courtside.schema import REQUIRED_COLUMNS
from courtside.sources.raw import RawTables, read_raw, read_raw_as_delivered

# ---------------------------------------------------------------- schema check
SCHEMA_CHECK_SCHEMA = "table_name string, column_name string, expected_type string, found_type string, ok boolean"


def raw_schema_rows(tables: dict[str, DataFrame | T.StructType]) -> list[tuple]:
    """One entry per required column: (table, column, expected, found, ok); names ignore case."""
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        schema = tables[table] if isinstance(tables[table], T.StructType) else tables[table].schema
        fields = {f.name.lower(): f.dataType.simpleString().lower() for f in schema.fields}
        for column, expected in required:
            found = fields.get(column.lower())
            rows.append((table, column, expected, found, found == expected))
    return rows


def raw_schema_problems(raw: RawTables) -> list[str]:
    """Required columns missing or mistyped in the delivered files (or frames)."""
    delivered = raw.delivered_schemas()
    tables = {t: delivered[t] for t in REQUIRED_COLUMNS}
    return [
        f"{t}.{c}: expected {e}, found {f or 'nothing'}" for t, c, e, f, ok in raw_schema_rows(tables) if not ok
    ]


def raw_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The schema fit of each raw table, read from table metadata only."""
    return spark.createDataFrame(raw_schema_rows(tables), SCHEMA_CHECK_SCHEMA)


# ---------------------------------------------------------------- repeated keys
RAW_KEYS = {
    "teams": ["team_id"],
    "players": ["player_id", "team_id", "season"],
    "games": ["game_id"],
    "games_details": ["game_id", "player_id"],
}


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(table: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by more than one raw row, with row and distinct-row counts.

    Rows are told apart by a 128-bit digest, so only keys and digests are
    shuffled.  Exact copies are collapsed by the first (map-side combined)
    aggregation, so a heavily repeated key costs little.
    """
    # A hash passes over nulls, so which columns are null is hashed as well.
    values = [*df.columns, *[F.isnull(c) for c in df.columns]]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"_digest{seed}") for seed in (1, 2)]
    versions = df.select(*key, *digest).groupBy(*key, "_digest1", "_digest2").agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"), _key_text(key).alias("row_key"), "rows", "distinct_rows"
    )


def duplicate_key_report(raw: RawTables) -> DataFrame:
    out = None
    for table, key in RAW_KEYS.items():
        part = duplicate_keys(table, raw.table(table), key)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- orphans
def fk_violation_counts(raw: RawTables) -> DataFrame:
    """Raw child rows whose referenced id is not among the raw parent ids, per reference."""
    team_ids = raw.teams.select("team_id").distinct()
    game_ids = raw.games.select("game_id").distinct()
    player_ids = raw.players.select("player_id").distinct()

    roster = has_parent(fill_nulls_by_type(raw.players.select("team_id")), "team_id", team_ids, "team_id", "t", True)
    games = fill_nulls_by_type(raw.games.select("team_id_home", "team_id_away"))
    games = has_parent(games, "team_id_home", team_ids, "team_id", "h", True)
    games = has_parent(games, "team_id_away", team_ids, "team_id", "a", True)
    details = fill_nulls_by_type(raw.games_details.select("game_id", "player_id", "team_id"))
    details = has_parent(details, "team_id", team_ids, "team_id", "t", True)
    details = has_parent(details, "player_id", player_ids, "player_id", "p")
    details = has_parent(details, "game_id", game_ids, "game_id", "g")

    def counts(df: DataFrame, refs: list[tuple[str, str]]) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(~F.col(flag)).alias(flag) for _, flag in refs]
        wide = df.agg(*aggs)
        return wide.select(
            F.explode(
                F.array(*[F.struct(F.lit(name).alias("reference"), F.col(flag).alias("violations")) for name, flag in refs])
            ).alias("r"),
            "rows",
        ).select("r.reference", "r.violations", "rows")

    return (
        counts(roster, [("players.team_id", "t")])
        .unionByName(counts(games, [("games.team_id_home", "h"), ("games.team_id_away", "a")]))
        .unionByName(
            counts(
                details,
                [("games_details.game_id", "g"), ("games_details.player_id", "p"), ("games_details.team_id", "t")],
            )
        )
    )


# ---------------------------------------------------------------- name conflicts
@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim spaces, lower-case and NFC-normalise a name (for loose comparison)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip(" ").lower()))


def player_name_conflicts(raw: RawTables) -> DataFrame:
    """Players whose delivered names differ between or within roster and box-score rows."""
    names = (
        raw.players.select("player_id", "player_name")
        .unionByName(raw.games_details.select("player_id", "player_name"))
        .filter(F.col("player_name").isNotNull())
        .distinct()
    )
    return (
        names.withColumn("folded", fold_name("player_name"))
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("exact_names"), F.count_distinct("folded").alias("folded_names"))
        .filter(F.col("exact_names") > 1)
    )


# ---------------------------------------------------------------- lateness
def game_calendar(raw_games: DataFrame) -> DataFrame:
    """Date and season of each game from its earliest raw row with an exact date and a season."""
    usable = raw_games.select(
        "game_id", "ingested_at", exact_date("game_date_est").alias("game_date"), "season"
    ).filter(F.col("game_date").isNotNull() & F.col("season").isNotNull())
    return first_per_key(usable, ["game_id"], ["ingested_at"]).drop("ingested_at")


def late_arrival_report(raw: RawTables, late_after_days: int = 7) -> DataFrame:
    """Per table and season: rows, rows later than ``late_after_days`` days, worst delay."""
    calendar = game_calendar(raw.games)

    def per_table(name: str, rows: DataFrame) -> DataFrame:
        timed = rows.select("game_id", "ingested_at").join(calendar, "game_id")
        delay = F.datediff(utc_date("ingested_at"), F.col("game_date"))
        return (
            timed.withColumn("delay_days", delay)
            .groupBy("season")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("delay_days") > late_after_days).alias("late_rows"),
                F.max("delay_days").cast("long").alias("max_delay_days"),
            )
            .select(F.lit(name).alias("table_name"), "season", "rows", "late_rows", "max_delay_days")
        )

    return per_table("games", raw.games).unionByName(per_table("games_details", raw.games_details))


# ---------------------------------------------------------------- dates
def date_parsing(raw_games: DataFrame) -> DataFrame:
    """Each distinct delivered date text with its parsed date (null unless exact yyyy-MM-dd)."""
    texts = raw_games.select("game_date_est").filter(F.col("game_date_est").isNotNull()).distinct()
    return texts.select("game_date_est", exact_date("game_date_est").alias("game_date"))


# ---------------------------------------------------------------- jobs
def run_raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_raw_as_delivered(spark, data_dir, t) for t in REQUIRED_COLUMNS}
    return raw_schema_check(spark, tables)


def run_duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_report(RawTables.read(spark, data_dir))


def run_fk_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fk_violation_counts(RawTables.read(spark, data_dir))


def run_player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_name_conflicts(RawTables.read(spark, data_dir))


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(RawTables.read(spark, data_dir))


def run_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_parsing(read_raw(spark, data_dir, "games"))
