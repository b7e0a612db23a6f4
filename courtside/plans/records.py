"""Team and player records from stored games, box scores, rosters and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.dedupe import last_per_key
from courtside.operators.integrity import hashed
from courtside.plans.load import StoredTables, stored_from_dir
from courtside.sources.raw import read_raw


def team_games(games: DataFrame) -> DataFrame:
    """Each stored game seen from both sides: one row per (game, side).

    Columns: game_id, season, game_date_est, venue ('home'/'away'), team_id,
    opponent_id, scored, conceded.  Built with one scan of ``games``.
    """
    sides = F.array(
        F.struct(
            F.lit("home").alias("venue"),
            F.col("team_id_home").alias("team_id"),
            F.col("team_id_away").alias("opponent_id"),
            F.col("pts_home").alias("scored"),
            F.col("pts_away").alias("conceded"),
        ),
        F.struct(
            F.lit("away").alias("venue"),
            F.col("team_id_away").alias("team_id"),
            F.col("team_id_home").alias("opponent_id"),
            F.col("pts_away").alias("scored"),
            F.col("pts_home").alias("conceded"),
        ),
    )
    return games.select("game_id", "season", "game_date_est", F.explode(sides).alias("s")).select(
        "game_id", "season", "game_date_est", "s.*"
    )


def team_season_records(games: DataFrame) -> DataFrame:
    """Win-loss record of every team in every season, split by venue; ties count as games only."""
    rows = team_games(games)
    win, loss = F.col("scored") > F.col("conceded"), F.col("scored") < F.col("conceded")
    home, away = F.col("venue") == "home", F.col("venue") == "away"
    out = rows.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(win).alias("wins"),
        F.count_if(loss).alias("losses"),
        F.count_if(win & home).alias("home_wins"),
        F.count_if(loss & home).alias("home_losses"),
        F.count_if(win & away).alias("away_wins"),
        F.count_if(loss & away).alias("away_losses"),
    )
    return out.withColumn("win_pct", F.try_divide(F.col("wins"), F.col("wins") + F.col("losses")))


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Results between each pair of teams in each season, whatever the venue."""
    a = F.least("team_id_home", "team_id_away")
    b = F.greatest("team_id_home", "team_id_away")
    home_is_a = F.col("team_id_home") == F.col("team_a")
    rows = (
        games.select("season", "team_id_home", "team_id_away", "pts_home", "pts_away", a.alias("team_a"), b.alias("team_b"))
        .filter(F.col("team_a") < F.col("team_b"))
        .withColumn("a_pts", F.when(home_is_a, F.col("pts_home")).otherwise(F.col("pts_away")))
        .withColumn("b_pts", F.when(home_is_a, F.col("pts_away")).otherwise(F.col("pts_home")))
    )
    return rows.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_pts") > F.col("b_pts")).alias("a_wins"),
        F.count_if(F.col("b_pts") > F.col("a_pts")).alias("b_wins"),
        F.sum("a_pts").alias("a_points"),
        F.sum("b_pts").alias("b_points"),
    )


def number_in_order(rows: DataFrame, group: list[str], day: str = "game_date", tie: str = "game_id") -> DataFrame:
    """Add ``seq``: each row's 0-based position within ``group`` ordered by ``day``, then ``tie``.

    Positions come from per-(group, day) counts with running offsets over the
    group's days (bounded by the calendar) plus a rank within the day, so no
    step gathers a whole group's rows in one task.
    """
    per_day = rows.groupBy(*group, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*group, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy(*group, day).orderBy(tie)
    return rows.join(offsets, [*group, day]).withColumn(
        "seq", (F.col("_offset") + F.row_number().over(in_day) - 1).cast("long")
    ).drop("_offset")


def team_game_sequence(games: DataFrame) -> DataFrame:
    """Each dated team-game with ``seq``, its 0-based position in the team's history."""
    rows = team_games(games.filter(F.col("game_date_est").isNotNull())).select(
        "game_id", "team_id", F.col("game_date_est").alias("game_date"), "scored", "conceded"
    )
    return number_in_order(rows, ["team_id"])


def team_streaks(games: DataFrame) -> DataFrame:
    """Per team and season: dated games and the longest runs of consecutive wins and losses.

    Games are ordered by date, then game id; a tie ends both runs.  A run is
    an island of equal results: its rows share ``position among the team's
    season games - position among the team's season games with that result``,
    so runs come from two order numberings and an aggregation, with no
    per-team sort of all its games.
    """
    rows = team_games(games.filter(F.col("game_date_est").isNotNull())).select(
        "game_id",
        "season",
        "team_id",
        F.col("game_date_est").alias("game_date"),
        F.when(F.col("scored") > F.col("conceded"), "W")
        .when(F.col("scored") < F.col("conceded"), "L")
        .otherwise("T")
        .alias("result"),
    )
    overall = number_in_order(rows, ["team_id", "season"]).withColumnRenamed("seq", "seq_all")
    by_result = number_in_order(overall, ["team_id", "season", "result"]).withColumn(
        "island", F.col("seq_all") - F.col("seq")
    )
    runs = by_result.groupBy("team_id", "season", "result", "island").agg(F.count(F.lit(1)).alias("length"))
    longest = runs.groupBy("season", "team_id").agg(
        F.coalesce(F.max(F.when(F.col("result") == "W", F.col("length"))), F.lit(0)).alias("longest_win_streak"),
        F.coalesce(F.max(F.when(F.col("result") == "L", F.col("length"))), F.lit(0)).alias("longest_loss_streak"),
        F.sum("length").alias("games"),
    )
    return longest.select("season", "team_id", "games", "longest_win_streak", "longest_loss_streak")


def recent_form(games: DataFrame, window_games: int = 10) -> DataFrame:
    """Each team's results over its previous ``window_games`` games before each game.

    A team's games (either venue, any season) are ordered by date, then game
    id; the game itself is never included.  Games are cut into blocks of
    ``window_games`` consecutive positions per team; a game's predecessors
    lie in its own block and the one before, so each game meets only those
    two blocks in an equi-join on (team, block).  Work per join key is
    bounded by the window length, however many games one team plays.
    """
    seq = team_game_sequence(games)
    size = F.lit(window_games)
    members = seq.select(
        "team_id",
        F.floor(F.col("seq") / size).alias("block"),
        F.col("seq").alias("m_seq"),
        (F.col("scored") > F.col("conceded")).cast("long").alias("m_win"),
        F.col("scored").alias("m_scored"),
        F.col("conceded").alias("m_conceded"),
    )
    queries = seq.select(
        "game_id",
        "team_id",
        "seq",
        F.explode(F.array(F.floor(F.col("seq") / size) - 1, F.floor(F.col("seq") / size))).alias("block"),
    )
    near = queries.join(members, ["team_id", "block"], "left").where(
        F.col("m_seq").isNull() | ((F.col("m_seq") < F.col("seq")) & (F.col("m_seq") >= F.col("seq") - size))
    )
    return near.groupBy("game_id", "team_id").agg(
        F.count("m_seq").alias("prior_games"),
        F.coalesce(F.sum("m_win"), F.lit(0)).cast("long").alias("prior_wins"),
        F.avg("m_scored").alias("prior_mean_scored"),
        F.avg("m_conceded").alias("prior_mean_conceded"),
    )


def latest_standings(raw_ranking: DataFrame) -> DataFrame:
    """Each team's last standings snapshot of each season id (raw rows, nothing filled)."""
    return last_per_key(raw_ranking, ["team_id", "season_id"], ["standingsdate"])


def multi_team_players(player_seasons: DataFrame) -> DataFrame:
    """Players listed with more than one team in a season, with the team ids ascending."""
    out = player_seasons.groupBy("player_id", "season").agg(
        F.count_distinct("team_id").alias("teams"), F.sort_array(F.collect_set("team_id")).alias("team_ids")
    )
    return out.filter(F.col("teams") >= 2)


def team_season_box_totals(stored: StoredTables) -> DataFrame:
    """Per team and season: games and box-score totals of points, rebounds, assists and shooting."""
    rows = stored.games_details.join(hashed(stored.games.select("game_id", "season")), "game_id")
    out = rows.groupBy("season", "team_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("pts").alias("pts"),
        F.sum("reb").alias("reb"),
        F.sum("ast").alias("ast"),
        F.sum("fgm").alias("fgm"),
        F.sum("fga").alias("fga"),
    )
    return out.withColumn("fg_pct", F.try_divide(F.col("fgm"), F.col("fga")))


def score_consistency(stored: StoredTables) -> DataFrame:
    """Game sides whose stored score differs from the sum of their players' stored points."""
    box = stored.games_details.groupBy("game_id", "team_id").agg(
        F.sum("pts").alias("box_pts"), F.count(F.lit(1)).alias("box_rows")
    )
    sides = team_games(stored.games).select("game_id", F.col("venue").alias("side"), "team_id", F.col("scored").alias("game_pts"))
    joined = sides.join(box, ["game_id", "team_id"], "left").select(
        "game_id",
        "side",
        "game_pts",
        F.coalesce(F.col("box_pts"), F.lit(0.0)).alias("box_pts"),
        F.coalesce(F.col("box_rows"), F.lit(0)).cast("long").alias("box_rows"),
    )
    return joined.filter(F.col("box_pts") != F.col("game_pts"))


# Standings season ids of the regular season: this prefix times 10000 plus the season's first year.
REGULAR_SEASON_PREFIX = 2


def standings_vs_records(raw_ranking: DataFrame, games: DataFrame) -> DataFrame:
    """Each team's last regular-season standings snapshot next to its record from stored games.

    The standings come from a separate feed; teams present on one side only
    appear with nulls on the other, and ``agrees`` is true only when both
    sides exist and their wins and losses are equal.
    """
    base = REGULAR_SEASON_PREFIX * 10000
    regular = raw_ranking.filter(F.col("season_id").between(base, base + 9999))
    last = last_per_key(regular.select("team_id", "season_id", "standingsdate", "w", "l"), ["team_id", "season_id"], ["standingsdate"])
    standings = last.select(
        (F.col("season_id") - base).alias("season"),
        "team_id",
        F.col("w").alias("standings_wins"),
        F.col("l").alias("standings_losses"),
    )
    records = team_season_records(games).select(
        "season", "team_id", F.col("wins").alias("record_wins"), F.col("losses").alias("record_losses")
    )
    joined = standings.join(records, ["season", "team_id"], "full")
    agrees = (
        F.col("standings_wins").isNotNull()
        & F.col("record_wins").isNotNull()
        & (F.col("standings_wins") == F.col("record_wins"))
        & F.col("standings_losses").eqNullSafe(F.col("record_losses"))
    )
    return joined.select(
        "season", "team_id", "standings_wins", "standings_losses", "record_wins", "record_losses",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


# ---------------------------------------------------------------- jobs
def run_team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_season_records(stored_from_dir(spark, data_dir).games)


def run_head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head_records(stored_from_dir(spark, data_dir).games)


def run_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_form(stored_from_dir(spark, data_dir).games)


def run_latest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_standings(read_raw(spark, data_dir, "ranking"))


def run_multi_team_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_team_players(stored_from_dir(spark, data_dir).player_seasons)


def run_team_season_box_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_season_box_totals(stored_from_dir(spark, data_dir))


def run_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_consistency(stored_from_dir(spark, data_dir))


def run_standings_vs_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_vs_records(read_raw(spark, data_dir, "ranking"), stored_from_dir(spark, data_dir).games)


def run_team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_streaks(stored_from_dir(spark, data_dir).games)
