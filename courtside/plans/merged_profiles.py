"""Column profiles that are stored once for each arrival and merged when asked for.

Counts add up, and sketches of values and quantiles merge, so a profile of all data never reads old
rows again, and two columns can be compared without reading either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.dates import utc_date
from courtside.session import new_run_dir
from courtside.sources.raw import RawTables

#: Columns whose values should be keys of another table.
PARENTS = {
    "players.team_id": "teams.team_id",
    "games.team_id_home": "teams.team_id",
    "games.team_id_away": "teams.team_id",
    "games_details.team_id": "teams.team_id",
    "games_details.game_id": "games.game_id",
    "games_details.player_id": "players.player_id",
}
#: Binary logarithm of the values that a sketch keeps: distinct counts have a standard error of 1.1 %.
VALUES = 13
#: Size of the quantile sketches: ranks are off by about 0.3 %.
QUANTILES = 1000
SCHEMA = (
    "table_name string, arrival string, column_name string, row_count long, non_null long, values binary, longs binary, doubles binary"
)


def profile_arrivals(table: str, rows: DataFrame) -> DataFrame:
    """One row for each month of arrival (UTC) and column, with counts and sketches of its values."""
    month = F.coalesce(F.date_format(utc_date("ingested_at"), "yyyy-MM"), F.lit("unknown"))
    entries, columns = [], []
    for i, field in enumerate(rows.schema):
        column, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        none = F.lit(None).cast("binary")
        # Sketches pass over empty texts, but not over their hashes.
        columns += [F.count(column).alias(f"count{i}"), F.theta_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), VALUES).alias(f"values{i}")]
        if kind in ("long", "double"):
            sketch = F.kll_sketch_agg_bigint if kind == "long" else F.kll_sketch_agg_double
            columns.append(sketch(column, QUANTILES).alias(f"order{i}"))
        ordered = F.when(F.col(f"count{i}") > 0, F.col(f"order{i}")) if kind in ("long", "double") else none
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                "row_count",
                F.col(f"count{i}").alias("non_null"),
                F.col(f"values{i}").alias("values"),
                (ordered if kind == "long" else none).alias("longs"),
                (ordered if kind == "double" else none).alias("doubles"),
            )
        )
    wide = rows.groupBy(month.alias("arrival")).agg(F.count(F.lit(1)).alias("row_count"), *columns)
    return wide.select(F.lit(table).alias("table_name"), "arrival", F.explode(F.array(*entries)).alias("c")).select("table_name", "arrival", "c.*")


def store_profiles(raw: RawTables, folder: str) -> None:
    """Add the profiles of whole months of arrivals to a folder; a month profiled again replaces itself."""
    for table in ("teams", "players", "games", "games_details"):
        found = profile_arrivals(table, raw.table(table))
        writer = found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("table_name", "arrival").parquet(folder)


def merged_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's profile over all stored arrivals, from the stored profiles alone.

    ``distinct_values`` and ``shared_keys``, the values in common with the parent column, are
    estimates; ``median`` is near the middle of a numeric column's values, and null without any.
    """
    stored = spark.read.schema(SCHEMA).parquet(folder)
    name = F.concat_ws(".", "table_name", "column_name")

    def merged_order(column: str, merge: Column, quantile) -> Column:
        return F.when(F.count(column) > 0, quantile(merge, F.lit(0.5)).cast("double"))

    merged = stored.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("non_null").alias("non_null"),
        F.theta_union_agg("values", VALUES).alias("values"),
        F.coalesce(
            merged_order("longs", F.kll_merge_agg_bigint("longs"), F.kll_sketch_get_quantile_bigint),
            merged_order("doubles", F.kll_merge_agg_double("doubles"), F.kll_sketch_get_quantile_double),
        ).alias("median"),
    )
    parent_of = F.create_map(*[F.lit(x) for pair in PARENTS.items() for x in pair])
    parents = merged.where(name.isin(sorted(set(PARENTS.values())))).select(name.alias("parent"), F.col("values").alias("keys"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return merged.withColumn("parent", F.try_element_at(parent_of, name)).join(parents, "parent", "left").select(
        "table_name",
        "column_name",
        "row_count",
        "non_null",
        estimate("values").alias("distinct_values"),
        "median",
        F.when(F.col("keys").isNotNull(), estimate(F.theta_intersection("values", "keys"))).alias("shared_keys"),
    )


def run_merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of all raw tables, stored by month of arrival and merged."""
    folder = new_run_dir(spark, "profiles")
    store_profiles(RawTables.read(spark, data_dir, extra_columns=True), folder)
    return merged_profiles(spark, folder)
