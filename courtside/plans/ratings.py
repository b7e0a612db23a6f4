"""Team ratings: simple rating system (SRS) and a fitted Pythagorean exponent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.load import stored_from_dir
from courtside.plans.records import team_games, team_season_records

# ---------------------------------------------------------------- SRS
SRS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("games", T.LongType()),
        T.StructField("mov", T.DoubleType()),
        T.StructField("sos", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve r = mov + A r for one season, ratings averaging 0 in each connected group.

    ``pairs`` holds one row per (team, opponent) with games played and the
    summed margin, so its size is bounded by teams squared, not by games.
    """
    teams = np.unique(np.concatenate([pairs["team_id"].to_numpy(), pairs["opponent_id"].to_numpy()]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    counts = np.zeros((n, n))
    margin = np.zeros(n)
    for t, o, g, m in pairs[["team_id", "opponent_id", "games", "margin"]].itertuples(index=False):
        counts[index[t], index[o]] += g
        margin[index[t]] += m
    games = counts.sum(axis=1)
    mov = np.divide(margin, games, out=np.zeros(n), where=games > 0)
    avg_opp = np.divide(counts, games[:, None], out=np.zeros((n, n)), where=games[:, None] > 0)
    # Connected groups of teams (by games played).
    group = np.arange(n)
    adjacency = (counts + counts.T) > 0
    for i in range(n):
        stack, seen = [i], {i}
        while stack:
            j = stack.pop()
            for k in np.nonzero(adjacency[j])[0]:
                if k not in seen:
                    seen.add(k)
                    stack.append(k)
        root = min(seen)
        group[i] = root
    constraints = np.array([(group == g).astype(float) for g in np.unique(group)])
    system = np.vstack([np.eye(n) - avg_opp, constraints])
    target = np.concatenate([mov, np.zeros(len(constraints))])
    rating = np.linalg.lstsq(system, target, rcond=None)[0]
    sos = avg_opp @ rating
    return pd.DataFrame(
        {
            "season": pairs["season"].iloc[0],
            "team_id": teams.astype("int64"),
            "games": games.astype("int64"),
            "mov": mov,
            "sos": sos,
            "rating": rating,
        }
    )


def srs_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: games, mean margin, schedule strength and rating.

    Games are first reduced to (season, team, opponent) counts and margin
    sums by an aggregation; each season's small system is then solved
    exactly in one grouped pandas call.
    """
    pairs = (
        team_games(games)
        .groupBy("season", "team_id", "opponent_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("scored") - F.col("conceded")).alias("margin"))
    )
    return pairs.groupBy("season").applyInPandas(_solve_season, SRS_SCHEMA)


def pythagorean_exponent_fit(games: DataFrame, low: int = 100, high: int = 3000, scale: float = 100.0) -> DataFrame:
    """The exponent on the grid low/scale .. high/scale that best fits win shares.

    Team-seasons are bounded by franchises times seasons, and the grid is a
    fixed parameter, so the (team-season, exponent) expansion is bounded too.
    """
    sides = team_games(games)
    means = sides.groupBy("season", "team_id").agg(F.avg("scored").alias("pf"), F.avg("conceded").alias("pa"))
    records = team_season_records(games).filter((F.col("wins") + F.col("losses")) > 0)
    rows = (
        means.join(records.select("season", "team_id", F.col("win_pct").alias("w")), ["season", "team_id"])
        .filter((F.col("pf") + F.col("pa")) != 0)
    )
    grid = rows.select("pf", "pa", "w", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("step"))
    p = F.col("step") / F.lit(scale)
    pf, pa = F.pow(F.col("pf"), p), F.pow(F.col("pa"), p)
    errors = grid.select("step", F.pow(pf / (pf + pa) - F.col("w"), 2).alias("sq"))
    per_step = errors.groupBy("step").agg(F.sum("sq").alias("sse"), F.count(F.lit(1)).alias("n"))
    best = per_step.agg(F.min_by(F.struct("step", "sse", "n"), F.struct("sse", "step")).alias("b"))
    return best.select(
        (F.col("b.step") / F.lit(scale)).alias("exponent"),
        F.sqrt(F.col("b.sse") / F.col("b.n")).alias("rmse"),
        F.col("b.n").cast("long").alias("team_seasons"),
    )


# ---------------------------------------------------------------- jobs
def run_srs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return srs_ratings(stored_from_dir(spark, data_dir).games)


def run_pythagorean_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pythagorean_exponent_fit(stored_from_dir(spark, data_dir).games)
