"""Approximate summaries with bounded error: distinct counts, quantiles, heavy hitters.

Sketches are aggregated per map task and merged, so their cost grows with
the number of groups, not with the rows in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.dates import utc_micros_of_date
from courtside.operators.integrity import hashed
from courtside.plans.load import StoredTables, stored_from_dir
from courtside.plans.quality import game_calendar
from courtside.sources.raw import RawTables

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _box_scores_with_season(stored: StoredTables) -> DataFrame:
    return stored.games_details.join(hashed(stored.games.select("game_id", "season")), "game_id")


def approx_distinct_players(stored: StoredTables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct players per (season, team) from mergeable HLL sketches."""
    rows = _box_scores_with_season(stored)
    return rows.groupBy("season", "team_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k)).cast("long").alias("approx_players")
    )


def approx_points_quantiles(stored: StoredTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 90th percentile of player points per season, among players who played."""
    rows = _box_scores_with_season(stored).filter(F.col("min") != "")
    q = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pts", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
    )
    return q.select("season", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def frequent_players(stored: StoredTables, support: float = 0.001) -> DataFrame:
    """Players holding at least ``support`` of all stored box-score rows.

    Per-player counts are combined on the map side and the total row count
    is a scalar subquery, so the report is exact (zero error) at the cost of
    one aggregation over players.
    """
    details = stored.games_details
    total = details.select(F.count(F.lit(1))).scalar()
    counts = details.groupBy("player_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(support) * total)


def approx_ingestion_delay(raw: RawTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 99th percentile of hours from game-day midnight (UTC) to arrival."""
    calendar = game_calendar(raw.games)

    def per_table(name: str, rows: DataFrame) -> DataFrame:
        timed = rows.select("game_id", "ingested_at").join(calendar, "game_id")
        hours = (F.unix_micros("ingested_at") - utc_micros_of_date("game_date")) / F.lit(3_600_000_000.0)
        q = timed.withColumn("delay_hours", hours).groupBy("season").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("delay_hours", [0.5, 0.99], accuracy).alias("q")
        )
        return q.select(F.lit(name).alias("table_name"), "season", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))

    return per_table("games", raw.games).unionByName(per_table("games_details", raw.games_details))


# ---------------------------------------------------------------- jobs
def run_approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_players(stored_from_dir(spark, data_dir))


def run_approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_points_quantiles(stored_from_dir(spark, data_dir))


def run_approx_frequent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_players(stored_from_dir(spark, data_dir))


def run_approx_ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ingestion_delay(RawTables.read(spark, data_dir))
