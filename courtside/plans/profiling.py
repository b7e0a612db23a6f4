"""Profiles of the raw files: column profiles, frequency tables, lookups and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.fill import fill_nulls_by_type
from courtside.operators.numbering import numbered
from courtside.schema import RAW_TABLES
from courtside.sources.raw import read_raw, read_raw_as_delivered


def table_profile(table: str, df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type, table row count and non-null count, in one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("c"), F.col("_rows").alias("row_count")).select(
        F.lit(table).alias("table_name"), "c.column_name", "c.data_type", "row_count", "c.non_null"
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = table_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(columns: dict[str, DataFrame]) -> DataFrame:
    """Frequency table of each named one-column frame, most frequent first.

    ``position`` numbers the distinct values of one column by count
    descending, then value.  Positions come from sorted partitions and their
    row counts, so a column may have any number of values (player ids, say).
    """
    out = None
    for name, df in columns.items():
        col = df.columns[0]
        part = (
            df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("column_name", F.lit(name))
        )
        out = part if out is None else out.unionByName(part)
    return numbered(out.select("column_name", "value", "count"), ["column_name"], [F.desc("count"), "value"])


def away_id_mismatch_count(raw_games: DataFrame) -> DataFrame:
    """Raw game rows whose visitor id differs from the away id (after filling), and all rows."""
    filled = fill_nulls_by_type(raw_games.select("visitor_team_id", "team_id_away"))
    return filled.agg(
        F.count_if(F.col("visitor_team_id") != F.col("team_id_away")).alias("mismatches"),
        F.count(F.lit(1)).alias("rows"),
    )


def player_lookup(raw_players: DataFrame, player_ids: Sequence[int] | None = None) -> DataFrame:
    """Every roster row of the given player ids (default: the two smallest ids), as delivered."""
    if player_ids is not None:
        return raw_players.filter(F.col("player_id").isin(list(player_ids)))
    smallest = raw_players.select("player_id").distinct().orderBy("player_id").limit(2)
    return raw_players.join(F.broadcast(smallest), "player_id", "left_semi")


def game_box_score_lookup(raw_details: DataFrame, raw_games: DataFrame, game_id: int | None = None) -> DataFrame:
    """Every raw box-score row of one game (default: the smallest raw game id), as delivered."""
    if game_id is not None:
        return raw_details.filter(F.col("game_id") == F.lit(game_id))
    smallest = raw_games.select(F.min("game_id")).scalar()
    return raw_details.filter(F.col("game_id") == smallest)


def head_rows(raw_games: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` delivered game rows by arrival time, then game id, with their position."""
    top = raw_games.orderBy("ingested_at", "game_id").limit(n)
    w = Window.orderBy("ingested_at", "game_id")
    return top.withColumn("position", F.row_number().over(w).cast("long"))


def impute_by_type(raw_games: DataFrame) -> DataFrame:
    return fill_nulls_by_type(raw_games)


# ---------------------------------------------------------------- jobs
def run_raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table_profile({t: read_raw_as_delivered(spark, data_dir, t) for t in RAW_TABLES})


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(
        {
            "teams.team_id": read_raw(spark, data_dir, "teams").select("team_id"),
            "ranking.season_id": read_raw(spark, data_dir, "ranking").select("season_id"),
        }
    )


def run_away_id_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return away_id_mismatch_count(read_raw(spark, data_dir, "games"))


def run_player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_lookup(read_raw(spark, data_dir, "players"))


def run_game_box_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_box_score_lookup(read_raw(spark, data_dir, "games_details"), read_raw(spark, data_dir, "games"))


def run_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_rows(read_raw(spark, data_dir, "games"))


def run_impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_by_type(read_raw(spark, data_dir, "games"))
