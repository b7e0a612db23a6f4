"""Histories of players and teams: game logs, stints, records before games, restated leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.dates import exact_date, utc_micros_of_date, year_week
from courtside.functions.formulas import productivity
from courtside.operators.dedupe import first_per_key
from courtside.operators.integrity import hashed
from courtside.plans.load import StoredTables, foreign_key_filter, stored_from_dir, valid_games
from courtside.plans.records import REGULAR_SEASON_PREFIX, team_games
from courtside.sources.raw import RawTables, read_raw

#: Days from the Sunday that starts a week to the Tuesday that publishes its leaders.
PUBLISHED_AFTER_DAYS = 9


def player_game_log(stored: StoredTables, player_id: int | None = None) -> DataFrame:
    """Every stored box score with its game's date, the opponent's code and the venue.

    ``player_id`` narrows the log to one player.  A box score whose team is
    neither side of its game keeps its row, without venue and opponent.
    """
    rows = stored.games_details
    if player_id is not None:
        rows = rows.where(F.col("player_id") == player_id)
    stats = [c for c in rows.columns if c not in ("game_id", "player_id")]
    games = stored.games.select("game_id", "season", F.col("game_date_est").alias("game_date"), "team_id_home", "team_id_away")
    at_home, away = F.col("team_id") == F.col("team_id_home"), F.col("team_id") == F.col("team_id_away")
    codes = stored.teams.select(F.col("team_id").alias("opponent_id"), F.col("abbreviation").alias("opponent_code"))
    return (
        rows.join(games, "game_id")
        .withColumn("venue", F.when(at_home, "home").when(away, "away"))
        .withColumn("opponent_id", F.when(at_home, F.col("team_id_away")).when(away, F.col("team_id_home")))
        .join(F.broadcast(codes), "opponent_id", "left")
        .join(stored.players, "player_id")
        .select("player_id", "game_id", "player_name", "season", "game_date", "venue", "opponent_code", *stats)
    )


def player_stints(stored: StoredTables) -> DataFrame:
    """Each player's unbroken runs of seasons with one team; a return starts a new run.

    Seasons of a run share ``season - position``.  Season 0 stands for an unknown one and is left out.
    """
    career = Window.partitionBy("player_id", "team_id").orderBy("season")
    seasons = stored.player_seasons.where("season != 0").withColumn("run", F.col("season") - F.row_number().over(career))
    runs = seasons.groupBy("player_id", "team_id", "run").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("seasons")
    )
    return runs.join(stored.players, "player_id").select(
        "player_id", "team_id", "first_season", "last_season", "seasons", "player_name"
    )


def player_with_without(stored: StoredTables) -> DataFrame:
    """Games, wins and mean margin of a team in a season with and without each of its players.

    Games without a player are the team's totals less the games with the
    player, so no row is built for a game that a player missed.
    """
    sides = team_games(stored.games).select(
        "game_id", "season", "team_id", (F.col("scored") - F.col("conceded")).alias("margin")
    )
    sums = [F.count("*").alias("games"), F.count_if(F.col("margin") > 0).alias("wins"), F.sum("margin").alias("margin")]
    total = sides.groupBy("season", "team_id").agg(*sums)
    played = stored.games_details.where("min != ''").select("game_id", "team_id", "player_id")
    present = played.join(hashed(sides), ["game_id", "team_id"]).groupBy("season", "team_id", "player_id").agg(*sums)
    both = present.alias("p").join(total.alias("t"), ["season", "team_id"])
    games, wins, margin = (F.col(f"t.{c}") - F.col(f"p.{c}") for c in ("games", "wins", "margin"))
    return both.select(
        "season",
        "team_id",
        "player_id",
        F.col("p.games").alias("games_with"),
        F.col("p.wins").alias("wins_with"),
        (F.col("p.margin") / F.col("p.games")).alias("mean_margin_with"),
        games.alias("games_without"),
        wins.alias("wins_without"),
        F.try_divide(margin, games).alias("mean_margin_without"),
    )


def pregame_standings(games: DataFrame, raw_ranking: DataFrame) -> DataFrame:
    """The regular-season record that both teams of each dated game had in the last standings before it.

    The latest snapshot is looked up once per team and game day, so a window
    holds at most one season's days however many games a team has.
    """
    dated = games.where("game_date_est IS NOT NULL").withColumnRenamed("game_date_est", "game_date")
    team = ["team_id", "season"]
    snapshots = (
        raw_ranking.where("standingsdate IS NOT NULL")
        .withColumn("season", F.col("season_id") - REGULAR_SEASON_PREFIX * 10000)
        .groupBy(*team, F.col("standingsdate").alias("day"))
        .agg(F.max(F.struct(F.col("standingsdate").alias("as_of"), "w", "l")).alias("snapshot"))
    )
    days = team_games(games).where("game_date_est IS NOT NULL").select(*team, F.col("game_date_est").alias("day")).distinct()
    timeline = days.withColumn("plays", F.lit(True)).unionByName(snapshots, allowMissingColumns=True)
    before = Window.partitionBy(*team).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = timeline.withColumn("last", F.last("snapshot", ignorenulls=True).over(before)).where("plays")

    out = dated.select("game_id", "season", "game_date", "team_id_home", "team_id_away")
    for side in ("home", "away"):
        last = known.select(
            F.col("team_id").alias(f"team_id_{side}"),
            "season",
            F.col("day").alias("game_date"),
            *[F.col(f"last.{c}").alias(f"{side}_{c}") for c in ("as_of", "w", "l")],
        )
        out = out.join(last, [f"team_id_{side}", "season", "game_date"], "left")
    return out.select("game_id", "season", "game_date", *[f"{s}_{c}" for s in ("home", "away") for c in ("as_of", "w", "l")])


def leader_restatements(raw: RawTables) -> DataFrame:
    """Weekly leaders that differ between publication and now, because results arrived late.

    A week is published at 00:00 UTC on the Tuesday after it.  The stored row
    of a key is its earliest valid one, so what was known by then are the
    stored rows that had arrived, and one aggregation gives both lists.
    """
    stored = StoredTables.from_raw(raw)
    teams = stored.key_set("teams")
    games = first_per_key(valid_games(raw.games, teams), ["game_id"], ["ingested_at"])
    games = games.select("game_id", "season", exact_date("game_date_est").alias("day"), F.col("ingested_at").alias("game_at"))
    games = games.where("day IS NOT NULL")
    details = foreign_key_filter(raw.games_details, stored.key_set("games"), None, teams)
    details = first_per_key(details, ["game_id", "player_id"], ["ingested_at"])

    sunday = F.date_sub("day", F.dayofweek("day") - 1)
    published = utc_micros_of_date(F.date_add(sunday, PUBLISHED_AFTER_DAYS))
    in_time = F.unix_micros(F.greatest("game_at", "ingested_at")) < published
    week = ["season", "season_week"]
    totals = (
        details.join(hashed(games), "game_id")
        .groupBy("season", year_week("day").alias("season_week"), "player_id")
        .agg(F.sum(productivity()).alias("final"), F.sum(F.when(in_time, productivity())).alias("published"))
    )
    best = totals.groupBy(*week).agg(F.max("final").alias("best_final"), F.max("published").alias("best_published"))
    leading = totals.join(best, week).select(
        *week,
        "player_id",
        F.when(F.col("published") == F.col("best_published"), F.col("published")).alias("published_productivity"),
        F.when(F.col("final") == F.col("best_final"), F.col("final")).alias("final_productivity"),
    )
    changed = leading.where("NOT (published_productivity <=> final_productivity)")
    return changed.join(stored.players, "player_id").select(
        *week, "player_id", "player_name", "published_productivity", "final_productivity"
    )


# ---------------------------------------------------------------- jobs
def run_player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_game_log(stored_from_dir(spark, data_dir))


def run_player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_stints(stored_from_dir(spark, data_dir))


def run_player_with_without(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_with_without(stored_from_dir(spark, data_dir))


def run_pregame_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pregame_standings(stored_from_dir(spark, data_dir).games, read_raw(spark, data_dir, "ranking"))


def run_leader_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return leader_restatements(RawTables.read(spark, data_dir))
