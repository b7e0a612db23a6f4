"""Productivity leaders: points plus rebounds plus assists per week, team and season.

Players are grouped and ranked by id; names are joined after ranking, so
two players who share a name stay separate.  Ranks are gapped (``rank``) and
ties are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.dates import year_week as year_week_of
from courtside.functions.formulas import productivity
from courtside.operators.integrity import hashed
from courtside.operators.ranking import top_k_per_group
from courtside.plans.load import StoredTables, stored_from_dir


def year_week(games: DataFrame) -> DataFrame:
    """Sunday-based year-week label of every distinct stored game date."""
    dates = games.select(F.col("game_date_est").alias("game_date")).filter(F.col("game_date").isNotNull())
    return dates.distinct().select("game_date", year_week_of("game_date").alias("season_week"))


def box_scores_with_week(stored: StoredTables, season: int | None = None) -> DataFrame:
    """Stored box-score rows with their game's season and week (null date: null week)."""
    games = stored.games.select("game_id", "season", year_week_of("game_date_est").alias("season_week"))
    if season is not None:
        games = games.filter(F.col("season") == F.lit(season))
    return stored.games_details.join(hashed(games), "game_id")


def weekly_productivity(stored: StoredTables, season: int | None = None) -> DataFrame:
    """Per (season, week, player): summed productivity and the box scores summed."""
    rows = box_scores_with_week(stored, season)
    return rows.groupBy("season", "season_week", "player_id").agg(
        F.sum(productivity()).alias("productivity"), F.count(F.lit(1)).alias("box_scores")
    )


def _with_names(df: DataFrame, players: DataFrame) -> DataFrame:
    return df.join(players.select("player_id", "player_name"), "player_id")


def weekly_top_k(stored: StoredTables, k: int = 5, season: int | None = None) -> DataFrame:
    """Players ranked within their (season, week) by productivity, ranks up to ``k``."""
    ranked = top_k_per_group(weekly_productivity(stored, season), ["season", "season_week"], "productivity", k)
    return _with_names(ranked, stored.players).select(
        "season", "season_week", "player_id", "player_name", "productivity", "prod_rank"
    )


def weekly_leaders_all_seasons(stored: StoredTables) -> DataFrame:
    """The most productive player(s) of every week of every season, ties kept."""
    return weekly_top_k(stored, 1).drop("prod_rank")


def weekly_leaders(stored: StoredTables, season: int = 2020) -> DataFrame:
    """The most productive player(s) of each week of one season, ties kept."""
    return weekly_top_k(stored, 1, season).select("season_week", "player_id", "player_name", "productivity")


def season_top_players(stored: StoredTables, k: int = 10) -> DataFrame:
    """The ``k`` most productive players of each season, ties kept."""
    rows = box_scores_with_week(stored)
    totals = rows.groupBy("season", "player_id").agg(
        F.sum(productivity()).alias("productivity"), F.count(F.lit(1)).alias("box_scores")
    )
    ranked = top_k_per_group(totals, ["season"], "productivity", k)
    return _with_names(ranked, stored.players).select(
        "season", "player_id", "player_name", "productivity", "box_scores", "prod_rank"
    )


def team_weekly_leaders(stored: StoredTables) -> DataFrame:
    """The most productive player(s) of each team in each season week, ties kept."""
    rows = box_scores_with_week(stored)
    totals = rows.groupBy("season", "season_week", "team_id", "player_id").agg(
        F.sum(productivity()).alias("productivity")
    )
    ranked = top_k_per_group(totals, ["season", "season_week", "team_id"], "productivity", 1)
    return _with_names(ranked, stored.players).select(
        "season", "season_week", "team_id", "player_id", "player_name", "productivity"
    )


def player_season_totals(stored: StoredTables) -> DataFrame:
    """Per player and season: box scores, games played, totals and per-game means."""
    rows = stored.games_details.join(hashed(stored.games.select("game_id", "season")), "game_id")
    totals = rows.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("box_scores"),
        F.count_if(F.col("min") != "").alias("played"),
        F.sum("pts").alias("pts"),
        F.sum("reb").alias("reb"),
        F.sum("ast").alias("ast"),
    )
    per_game = [F.try_divide(F.col(c), F.col("played")).alias(f"{c}_per_game") for c in ("pts", "reb", "ast")]
    return _with_names(totals, stored.players).select(
        "season", "player_id", "player_name", "box_scores", "played", "pts", "reb", "ast", *per_game
    )


# ---------------------------------------------------------------- jobs
def run_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_week(stored_from_dir(spark, data_dir).games)


def run_weekly_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_productivity(stored_from_dir(spark, data_dir))


def run_weekly_leaders(spark: SparkSession, data_dir: str, season: int = 2020) -> DataFrame:
    return weekly_leaders(stored_from_dir(spark, data_dir), season)


def run_weekly_leaders_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_leaders_all_seasons(stored_from_dir(spark, data_dir))


def run_weekly_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return weekly_top_k(stored_from_dir(spark, data_dir), k)


def run_season_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_top_players(stored_from_dir(spark, data_dir))


def run_team_weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_weekly_leaders(stored_from_dir(spark, data_dir))


def run_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_season_totals(stored_from_dir(spark, data_dir))
