"""Continuous load of all four raw tables, right in whatever order rows arrive, with live leaders.

The four raw streams are merged into one, with the columns of all tables and
a table name, so a micro-batch may hold rows of any table.  A batch is only
appended to a log, as it came, so it costs as much as its own arrivals, however
many rows came before or still wait for a parent.

What is stored is decided when it is read, by the rules of the batch load
over all logged rows.  Nothing has to be taken back when a game or team
comes after its box scores, when an earlier delivery becomes valid after a
later one, or when a roster row brings a better name.

From time to time the logs are compacted to the rows that can still decide
something: of every key those up to its first valid one, as later ones have
lost for good.  Readers use the latest compaction and the batches after it.

State under the target folder:

- ``log/batch=<id>``: the rows of each micro-batch.
- ``compacted_<table>/upto=<id>`` and ``compactions``: the compacted rows of
  all batches up to one, and the list of compactions that are complete.
- ``weekly_productivity`` (optional): per season and week, rewritten for the
  seasons that a batch touches; leaders are ranked from it when read.

A batch or compaction replayed after a stop overwrites its own folder.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.fill import fill_nulls_by_type
from courtside.operators.dedupe import first_per_key
from courtside.operators.integrity import has_parent
from courtside.operators.ranking import top_k_per_group
from courtside.plans.leaders import weekly_productivity
from courtside.plans.load import StoredTables, load_games_details
from courtside.schema import LOAD_ORDER, RAW_SCHEMAS, STORED_SPECS
from courtside.sources.raw import RawTables
from courtside.sources.tables import ParquetStore

STREAM_TABLES = ("teams", "players", "games", "games_details")
_COMPACTIONS = T.StructType([T.StructField("batch", T.LongType())])
_NAMED = T.StructType([T.StructField("table_name", T.StringType())])
#: Batches between two compactions.
COMPACT_EVERY = 100


def merged_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of the rows of all raw streams, each with its ``table_name``; columns of other tables are null."""
    parts = [streams[t].select(F.lit(t).alias("table_name"), *RAW_SCHEMAS[t].fieldNames()) for t in STREAM_TABLES if t in streams]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# ---------------------------------------------------------------- compaction
def _up_to_first_valid(rows: DataFrame, valid: Column, key: list[str]) -> DataFrame:
    """Of every key one copy of each delivery, up to the first one that is valid."""
    first = rows.where(valid).groupBy(*key).agg(F.min("ingested_at").alias("_first"))
    open_rows = rows.join(first, key, "left").where("_first IS NULL OR ingested_at <= _first")
    return first_per_key(open_rows.drop("_first"), [*key, "ingested_at"], ["ingested_at"])


def deciding_rows(raw: RawTables) -> RawTables:
    """The rows that can still have a part in what is stored, whatever rows follow.

    A stored parent stays stored, so a valid row keeps its key from all later
    ones, while an earlier row that still lacks a parent may take it yet.  Of
    box scores, the one that first names a player is kept as well.
    """
    stored = StoredTables.from_raw(raw)
    teams, games = stored.key_set("teams"), stored.key_set("games")
    roster = first_per_key(fill_nulls_by_type(raw.players), ["player_id", "team_id", "season"], ["ingested_at"])

    flagged = has_parent(fill_nulls_by_type(raw.games), "team_id_home", teams, "team_id", "_home", small=True)
    flagged = has_parent(flagged, "team_id_away", teams, "team_id", "_away", small=True)
    kept_games = _up_to_first_valid(flagged, F.col("_home") & F.col("_away"), list(STORED_SPECS["games"].key))

    details = fill_nulls_by_type(raw.games_details)
    flagged = has_parent(details, "team_id", teams, "team_id", "_team", small=True)
    flagged = has_parent(flagged, "game_id", games, "game_id", "_game")
    kept = _up_to_first_valid(flagged, F.col("_team") & F.col("_game"), list(STORED_SPECS["games_details"].key))
    names = first_per_key(details, ["player_id"], ["ingested_at", "game_id"])
    return RawTables(
        first_per_key(raw.teams, ["team_id"], ["ingested_at"]),
        roster.select(raw.players.columns),
        kept_games.select(raw.games.columns),
        kept.select(raw.games_details.columns).union(names.select(raw.games_details.columns)),
    )


class LeagueStreamLoad:
    """foreachBatch logic of the continuous league load (see the module notes)."""

    def __init__(self, spark: SparkSession, target: str, track_leaders: bool = False, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.store = ParquetStore(spark, target)
        self.track_leaders = track_leaders
        self.compact_every = compact_every
        self.store.create_if_absent("compactions", _COMPACTIONS)
        self.store.create_if_absent("log/batch=-1", _NAMED)

    # ------------------------------------------------------------ what has arrived
    def _log(self, table: str) -> DataFrame:
        """Every logged row of ``table`` with the ``batch`` that brought it."""
        log = self.store.read("log", T.StructType([*_NAMED, *RAW_SCHEMAS[table], *_COMPACTIONS]))
        return log.where(F.col("table_name") == table).drop("table_name")

    def arrived(self) -> RawTables:
        """All logged rows that can have a part in what is stored."""
        done = self.store.read("compactions", _COMPACTIONS).agg(F.max("batch")).first()[0]

        def rows(table: str) -> DataFrame:
            if done is None:
                return self._log(table).drop("batch")
            recent = self._log(table).where(F.col("batch") > done).drop("batch")
            return self.store.read(f"compacted_{table}/upto={done}", RAW_SCHEMAS[table]).union(recent)

        return RawTables(*map(rows, STREAM_TABLES))

    def stored(self) -> StoredTables:
        """The five keyed tables, as a batch load of all rows so far would store them."""
        return StoredTables.from_raw(self.arrived())

    # ------------------------------------------------------------ one batch
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Not parted by table, which would sort whole rows; files hold one table each, so readers skip the others.
        batch.write.mode("overwrite").parquet(self.store.path(f"log/batch={batch_id}"))
        if self.track_leaders:
            self._refresh_productivity(batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Store the rows of all batches up to ``batch_id`` that can still decide something."""
        kept = deciding_rows(self.arrived())
        for table in STREAM_TABLES:
            kept.table(table).write.mode("overwrite").parquet(self.store.path(f"compacted_{table}/upto={batch_id}"))
        # Listed last, so that readers never see half a compaction.
        self.store.append("compactions", self.spark.createDataFrame([(batch_id,)], _COMPACTIONS))

    def _refresh_productivity(self, batch_id: int) -> None:
        """Rewrite the weeks of all seasons with a game that this batch may have changed."""
        raw = self.arrived()
        stored = StoredTables.from_raw(raw)
        new = {t: self._log(t).where(F.col("batch") == batch_id) for t in ("teams", "games", "games_details")}
        games = stored.games.select("game_id", "season", "team_id_home", "team_id_away")
        ids = new["games"].select("game_id").union(new["games_details"].select("game_id")).distinct()
        touched = games.join(ids, "game_id", "left_semi").select("season")
        for side in ("team_id_home", "team_id_away"):
            teams = F.broadcast(new["teams"].select(F.col("team_id").alias(side)))
            touched = touched.union(games.join(teams, side, "left_semi").select("season"))
        seasons = [row.season for row in touched.distinct().collect()]
        # Box scores of other seasons leave with the check of their game, before any is sorted or summed.
        games = stored.games.where(F.col("season").isin(seasons))
        details = load_games_details(raw.games_details, games, None, stored.key_set("teams"))
        scoped = StoredTables(games=games, games_details=details)
        (
            weekly_productivity(scoped)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season")
            .parquet(self.store.path("weekly_productivity"))
        )

    # ------------------------------------------------------------ results
    def report(self) -> DataFrame:
        """``table_name`` and ``stored_rows`` of the five tables."""
        stored = self.stored()
        counts = [stored.table(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("stored_rows")) for t in LOAD_ORDER]
        return functools.reduce(DataFrame.union, counts)

    def weekly_leaders(self) -> DataFrame:
        """Current weekly leaders of all seasons, names joined at read time."""
        prod = self.spark.read.parquet(self.store.path("weekly_productivity"))
        prod = prod.withColumn("season", F.col("season").cast("long"))
        ranked = top_k_per_group(prod, ["season", "season_week"], "productivity", 1)
        return ranked.join(self.stored().players, "player_id").select(
            "season", "season_week", "player_id", "player_name", "productivity"
        )


def start_league_load(
    streams: dict[str, DataFrame],
    target: str,
    checkpoint: str,
    track_leaders: bool = False,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, LeagueStreamLoad]:
    """Start the continuous load of the raw streams (teams, players, games, games_details)."""
    any_stream = next(iter(streams.values()))
    loader = LeagueStreamLoad(any_stream.sparkSession, target, track_leaders, compact_every)
    writer = merged_stream(streams).writeStream.foreachBatch(loader.handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), loader
