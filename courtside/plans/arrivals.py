"""Loads from CSV folders, and loads in several arrivals that lose no early box score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.dedupe import first_per_key
from courtside.operators.integrity import has_parent
from courtside.plans.load import (
    ARRIVAL_CUT,
    ArrivalWindow,
    detail_candidates,
    foreign_key_filter,
    league_store,
    normalising_load,
)
from courtside.schema import LOAD_ORDER, RAW_SCHEMAS, STORED_SCHEMAS
from courtside.session import new_run_dir
from courtside.sources.raw import RawTables
from courtside.sources.tables import ParquetStore

#: Beside the stored tables: every box score that ever came before its game or team.
HELD = "held_games_details"
KEY = ["game_id", "player_id"]


def blank_texts(store: ParquetStore) -> DataFrame:
    """``table_name`` and the number of '' values in the text columns of each stored table."""

    def count(table: str) -> DataFrame:
        texts = [f.name for f in STORED_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
        blanks = sum((F.count_if(F.col(c) == "") for c in texts), F.lit(0).cast("long"))
        return store.read(table, STORED_SCHEMAS[table]).agg(blanks.alias("blank_texts")).select(
            F.lit(table).alias("table_name"), "blank_texts"
        )

    return reduce(DataFrame.unionByName, map(count, LOAD_ORDER))


def csv_folder_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of header CSV files into the stored tables under ``target``.

    Returns per table its stored rows, the rows that this run added, and how
    many of its texts are blank, which is what missing texts become.
    """
    report = normalising_load(spark, RawTables.read_csv(spark, folder), target)
    return report.join(blank_texts(league_store(spark, target)), "table_name")


def table_sums(store: ParquetStore) -> DataFrame:
    """``table_name``, the ``points`` of each stored table that has some, and the ``text_length`` of its texts."""
    points = {"games": F.sum(F.col("pts_home") + F.col("pts_away")), "games_details": F.sum("pts")}

    def sums(table: str) -> DataFrame:
        texts = [f.name for f in STORED_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
        length = sum((F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in texts), F.lit(0).cast("long"))
        rows = store.read(table, STORED_SCHEMAS[table])
        found = rows.agg(points.get(table, F.lit(None)).cast("double").alias("points"), length.alias("text_length"))
        return found.select(F.lit(table).alias("table_name"), "points", "text_length")

    return reduce(DataFrame.unionByName, map(sums, LOAD_ORDER))


def plain_csv_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load ``teams.csv``, ``players.csv``, ``games.csv`` and ``games_details.csv`` without arrival times.

    The first row in file order holds a key, rows of an earlier load keep theirs.  Returns per stored
    table its rows, the rows that this run added, its points and the length of its texts, which tell
    whether two loads stored the same.
    """
    report = normalising_load(spark, RawTables.read_plain_csv(spark, folder), target)
    return report.join(table_sums(league_store(spark, target)), "table_name")


def held_box_scores(store: ParquetStore) -> DataFrame:
    """Box scores in quarantine: those held whose game or team is still not stored."""
    held = store.read(HELD, RAW_SCHEMAS["games_details"])
    return held.join(_with_parents(store, held).select(*KEY, "ingested_at"), [*KEY, "ingested_at"], "left_anti")


def _with_parents(store: ParquetStore, rows: DataFrame) -> DataFrame:
    """The filled rows whose game and team are stored; the load stores the player of every box score."""
    games, teams = (store.read(t, STORED_SCHEMAS[t]) for t in ("games", "teams"))
    return foreign_key_filter(rows, games, None, teams)


def load_arrival(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Load one arrival, and offer the box scores again that earlier ones brought too soon.

    Returns the box scores stored from the quarantine.  The earliest valid
    row of a key is stored, so a held row beats a later delivery.  Held rows
    are only ever appended, and leave the quarantine because their parents
    are stored; an arrival that stopped part-way can simply be loaded again.
    They keep the declared columns alone.
    """
    store = league_store(spark, target)
    store.create_if_absent(HELD, RAW_SCHEMAS["games_details"])
    held = store.read(HELD, RAW_SCHEMAS["games_details"])
    waiting = held
    if store.exists("games_details"):
        waiting = held.join(store.read("games_details").select(*KEY), KEY, "left_anti")
    # Written, as the load below changes what the plan would read.
    again = new_run_dir(spark, "waiting")
    waiting.write.parquet(again)
    waiting = spark.read.schema(held.schema).parquet(again)

    every = raw.games_details.unionByName(waiting, allowMissingColumns=True)
    normalising_load(spark, RawTables(raw.teams, raw.players, raw.games, every), target)
    offered = raw.games_details.select(*held.columns)

    early = detail_candidates(offered)
    early = has_parent(early, "team_id", store.read("teams"), "team_id", "team_ok", small=True)
    early = has_parent(early, "game_id", store.read("games"), "game_id", "game_ok")
    early = early.where("NOT (team_ok AND game_ok)").select(*held.columns).distinct()
    store.append(HELD, early.join(held.select(*KEY, "ingested_at"), [*KEY, "ingested_at"], "left_anti").select(*held.columns))

    both = waiting.withColumn("was_held", F.lit(True)).unionByName(offered.withColumn("was_held", F.lit(False)))
    recovered = first_per_key(_with_parents(store, both), KEY, ["ingested_at"]).where("was_held").drop("was_held")
    path = new_run_dir(spark, "recovered")
    recovered.write.parquet(path)
    return spark.read.schema(held.schema).parquet(path)


def run_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores that came before ``ARRIVAL_CUT``, but were stored only with their game after it."""
    raw, target = RawTables.read(spark, data_dir), new_run_dir(spark, "league")
    for window in (ArrivalWindow(end=ARRIVAL_CUT), ArrivalWindow(start=ARRIVAL_CUT)):
        arrival = RawTables(raw.teams, raw.players, window.apply(raw.games), window.apply(raw.games_details))
        recovered = load_arrival(spark, arrival, target)
    return recovered.select(*KEY, "team_id", "pts", "ingested_at")
