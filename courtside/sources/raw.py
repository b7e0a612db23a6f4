"""Raw league files, one Parquet dataset per table, read with declared schemas."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import RAW_SCHEMAS
from courtside.session import written
from courtside.sources.csv import NULL_TOKENS, bind_by_header, read_csv_by_header
from courtside.sources.csv_records import read_csv_in_order


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw_as_delivered(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with whatever schema its files carry."""
    return spark.read.parquet(raw_path(data_dir, table))


def read_raw_with_extras(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema, and after it all other columns that its files carry."""
    declared = RAW_SCHEMAS[table]
    known = {name.lower() for name in declared.fieldNames()}
    extra = [f for f in read_raw_as_delivered(spark, data_dir, table).schema if f.name.lower() not in known]
    return spark.read.schema(T.StructType([*declared, *extra])).parquet(raw_path(data_dir, table))


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema (columns bind by name, no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(data_dir, table))


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of a load, as lazily read DataFrames in the declared layout.

    ``data_dir`` remembers where the files are, so a load can check the
    schemas the files actually carry (reading declared columns alone would
    turn a missing column into nulls) and refuse a delivery that lacks a
    required column or has the wrong type.
    """

    teams: DataFrame
    players: DataFrame
    games: DataFrame
    games_details: DataFrame
    data_dir: str | None = field(default=None, compare=False)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, extra_columns: bool = False) -> "RawTables":
        """Raw tables with their declared columns; with ``extra_columns`` a load carries all others too."""
        names = ("teams", "players", "games", "games_details")
        reader = read_raw_with_extras if extra_columns else read_raw
        return cls(*(reader(spark, data_dir, t) for t in names), data_dir=data_dir)

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str, multi_line: bool = True) -> "RawTables":
        """Raw tables from header CSV files in one folder per table, null tokens read as nulls."""
        names = ("teams", "players", "games", "games_details")
        root = folder.rstrip("/")
        return cls(*(read_csv_by_header(spark, f"{root}/{t}", RAW_SCHEMAS[t], NULL_TOKENS, multi_line) for t in names))

    @classmethod
    def read_plain_csv(cls, spark: SparkSession, folder: str, arrived: dt.datetime | None = None) -> "RawTables":
        """Raw tables from ``teams.csv``, ``players.csv`` and so on, files that tell no arrival times.

        Rows count as arriving one after the other in file order, from ``arrived`` (by default the
        time of the call) on, so that the first row of a key is the one that stands first.
        """
        start = int((arrived or dt.datetime.now(dt.timezone.utc)).timestamp() * 1_000_000)

        def table(name: str) -> DataFrame:
            text = read_csv_in_order(spark, f"{folder.rstrip('/')}/{name}.csv", NULL_TOKENS)
            declared = [f for f in RAW_SCHEMAS[name] if f.name != "ingested_at"]
            rows = bind_by_header(text, T.StructType([*declared, T.StructField("position", T.LongType())]))
            rows = rows.withColumn("ingested_at", F.timestamp_micros(F.col("position") + start)).drop("position")
            # Written, as a load reads a table several times, and texts would be put together and parsed each time.
            return written(rows, name, compression="zstd")

        return cls(*map(table, ("teams", "players", "games", "games_details")))

    def delivered_schemas(self) -> dict[str, T.StructType]:
        """Schemas of the delivered files (or of the frames when built in memory)."""
        names = ("teams", "players", "games", "games_details")
        if self.data_dir is None:
            return {t: self.table(t).schema for t in names}
        spark = self.teams.sparkSession
        return {t: read_raw_as_delivered(spark, self.data_dir, t).schema for t in names}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
