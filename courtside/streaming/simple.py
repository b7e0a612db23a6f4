"""Single-stream loads: box scores, standings snapshots and team records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.fill import fill_nulls_by_type
from courtside.plans.load import StoredTables, load_games, load_games_details
from courtside.plans.records import team_season_records
from courtside.schema import STORED_SCHEMAS
from courtside.sources.tables import ParquetStore


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- box scores
def box_score_batch_handler(store: ParquetStore, parents: StoredTables):
    """foreachBatch handler: fill, check parents, keep the earliest row per key, insert if absent."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = load_games_details(batch, parents.games, parents.players, parents.teams)
        store.insert_absent("games_details", rows, ["game_id", "player_id"])

    return handle


def start_box_score_load(
    raw_details: DataFrame,
    parents: StoredTables,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Stream raw box scores into ``target``/games_details, exactly once.

    ``parents`` holds the stored games, players and teams the rows are
    checked against.  Progress lives in ``checkpoint``; a restarted query
    resumes there, and a replayed batch inserts only keys still absent.
    """
    store = ParquetStore(raw_details.sparkSession, target)
    return _start(raw_details, box_score_batch_handler(store, parents), checkpoint, available_now, name)


# ---------------------------------------------------------------- standings
def start_standings_append(
    raw_ranking: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append filled standings snapshots to a keyless Parquet table, exactly once.

    Uses the file sink, whose commit log lets readers see each micro-batch
    exactly once even when a batch is replayed after a stop.
    """
    writer = (
        fill_nulls_by_type(raw_ranking)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_standings(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- team records
RECORD_COLUMNS = [
    "season", "team_id", "games", "wins", "losses", "home_wins", "home_losses", "away_wins", "away_losses", "win_pct",
]


def team_records_batch_handler(store: ParquetStore, teams: DataFrame):
    """foreachBatch handler: store new games, then rebuild the records of the seasons they touch.

    Records of a season are recomputed from all its stored games and written
    with a dynamic partition overwrite, so a replayed batch rewrites the same
    values and a game counts once however often it is delivered.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_games = load_games(batch, teams)
        store.insert_absent("games", new_games, ["game_id"])
        seasons = fill_nulls_by_type(batch.select("season")).distinct()
        stored = store.read("games", STORED_SCHEMAS["games"]).join(F.broadcast(seasons), "season", "left_semi")
        records = team_season_records(stored)
        (
            records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season")
            .parquet(store.path("team_records"))
        )

    return handle


def start_team_records(
    raw_games: DataFrame, teams: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``target``/team_records current as raw game results stream in."""
    store = ParquetStore(raw_games.sparkSession, target)
    return _start(raw_games, team_records_batch_handler(store, teams), checkpoint, available_now, None)


def read_team_records(spark: SparkSession, target: str) -> DataFrame:
    records = spark.read.parquet(ParquetStore(spark, target).path("team_records"))
    return records.withColumn("season", F.col("season").cast("long")).select(*RECORD_COLUMNS)
