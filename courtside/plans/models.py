"""Game models trained with Spark ML on pre-game team form.

Features of a game use only stored games dated strictly before it.  They
are built from per-team, per-day totals (bounded by the calendar, not by the
number of games) with running sums over each team's days, then joined back
to the games, so no team's history is ever gathered into one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.load import stored_from_dir
from courtside.plans.records import team_games
from courtside.session import written

TRAIN_SEASONS = (2012, 2020)
TEST_SEASON = 2021


def team_form_before(games: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Per ``keys`` and game day: games, wins, points scored and conceded on earlier days.

    There is one row for each day, so games of the same day never count for each other.
    """
    sides = team_games(games.filter(F.col("game_date_est").isNotNull()))
    daily = sides.groupBy(*keys, F.col("game_date_est").alias("game_date")).agg(
        F.count(F.lit(1)).alias("g"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("w"),
        F.sum("scored").alias("pf"),
        F.sum("conceded").alias("pa"),
    )
    before = Window.partitionBy(*keys).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double").alias(f"{prefix}_{c}") for c in ("g", "w", "pf", "pa")]
    return daily.select(*keys, "game_date", *sums)


def _rates(prefix: str, side: str) -> list:
    g = F.col(f"{side}_{prefix}_g")
    return [
        F.coalesce(F.try_divide(F.col(f"{side}_{prefix}_w"), g), F.lit(0.5)).alias(f"{side}_{prefix}_wpct"),
        F.try_divide(F.col(f"{side}_{prefix}_pf"), g).alias(f"{side}_{prefix}_off"),
        F.try_divide(F.col(f"{side}_{prefix}_pa"), g).alias(f"{side}_{prefix}_def"),
    ]


def game_features(games: DataFrame) -> DataFrame:
    """One row per stored game with both teams' pre-game form (neutral values when unknown)."""
    ever = team_form_before(games, "all", "team_id")
    season = team_form_before(games, "ssn", "team_id", "season")
    joined = games.select(
        "game_id", "season", "game_date_est", "team_id_home", "team_id_away", "pts_home", "pts_away", "home_team_wins"
    )
    for name, team in (("h", "team_id_home"), ("a", "team_id_away")):
        for form, keys in ((ever, []), (season, ["season"])):
            names = {"team_id": team, "game_date": "game_date_est", "season": "season"}
            renamed = form.select([F.col(c).alias(names.get(c, f"{name}_{c}")) for c in form.columns])
            joined = joined.join(renamed, [team, "game_date_est", *keys], "left")
    rates = []
    for prefix in ("all", "ssn"):
        rates += _rates(prefix, "h") + _rates(prefix, "a")
    season_games = [F.coalesce(F.col(f"{s}_ssn_g"), F.lit(0.0)).alias(f"{s}_ssn_g") for s in ("h", "a")]
    out = joined.select("game_id", "season", "pts_home", "pts_away", "home_team_wins", *rates, *season_games)
    # A team without earlier games gets the neutral scoring mean 100 (a fixed
    # value, so nothing from the predicted games leaks into the features).
    filled = out
    for c in [c for c in out.columns if c.endswith("_off") or c.endswith("_def")]:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(100.0)))
    for side in ("h", "a"):
        filled = filled.withColumn(f"{side}_form_wpct", _blend(side, "wpct", F.col(f"{side}_all_wpct")))
        all_margin = F.col(f"{side}_all_off") - F.col(f"{side}_all_def")
        filled = filled.withColumn(f"{side}_form_margin", _blend(side, "margin", all_margin))
    return filled.withColumn("wpct_diff", F.col("h_form_wpct") - F.col("a_form_wpct")).withColumn(
        "margin_diff", F.col("h_form_margin") - F.col("a_form_margin")
    )


# Weight, in games, of a team's all-time form when blended with its current season.
FORM_PRIOR_GAMES = 10.0


def _blend(side: str, kind: str, prior):
    """Season-to-date win share (``kind`` 'wpct') or margin ('margin') shrunk toward ``prior``.

    The all-time value counts as ``FORM_PRIOR_GAMES`` games, so early-season
    form leans on history and later form on the season itself.
    """
    games = F.col(f"{side}_ssn_g")
    if kind == "margin":
        total = (F.col(f"{side}_ssn_off") - F.col(f"{side}_ssn_def")) * games
    else:
        total = F.col(f"{side}_ssn_wpct") * games
    return (total + F.lit(FORM_PRIOR_GAMES) * prior) / (games + F.lit(FORM_PRIOR_GAMES))


WIN_FEATURES = ["wpct_diff", "margin_diff"]
SCORE_FEATURES = {
    "home": ["h_all_off", "a_all_def", "h_ssn_off", "a_ssn_def", "margin_diff"],
    "away": ["a_all_off", "h_all_def", "a_ssn_off", "h_ssn_def", "margin_diff"],
}


def _split(games: DataFrame, train: tuple[int, int], test: int) -> tuple[DataFrame, DataFrame]:
    """Features of the games to learn from and of those to predict, computed once for all passes over them."""
    features = written(game_features(games), "features")
    training = features.filter(F.col("season").between(train[0], train[1]))
    testing = features.filter(F.col("season") == test)
    return training, testing


def home_win_model(games: DataFrame, train: tuple[int, int] = TRAIN_SEASONS, test: int = TEST_SEASON) -> DataFrame:
    """Logistic regression of the home win on form differences; probabilities for the test season."""
    training, testing = _split(games, train, test)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=WIN_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(training.withColumn("label", (F.col("home_team_wins") == 1).cast("double")))
    scored = model.transform(testing)
    return scored.select("game_id", vector_to_array("probability")[1].alias("home_win_prob"))


def score_model(games: DataFrame, train: tuple[int, int] = TRAIN_SEASONS, test: int = TEST_SEASON) -> DataFrame:
    """Linear regressions of home and away points on pre-game form; predictions for the test season."""
    played = (F.col("pts_home") != 0) | (F.col("pts_away") != 0)
    training, testing = _split(games, train, test)
    training, testing = training.filter(played), testing.filter(played)
    for side, cols in SCORE_FEATURES.items():
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=cols, outputCol=f"{side}_features"),
                LinearRegression(
                    featuresCol=f"{side}_features",
                    labelCol=f"pts_{side}",
                    regParam=0.1,
                    predictionCol=f"{side}_pts_pred",
                ),
            ]
        )
        testing = pipeline.fit(training).transform(testing)
    return testing.select("game_id", *[f"{side}_pts_pred" for side in SCORE_FEATURES])


# ---------------------------------------------------------------- jobs
def run_home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_win_model(stored_from_dir(spark, data_dir).games)


def run_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_model(stored_from_dir(spark, data_dir).games)
