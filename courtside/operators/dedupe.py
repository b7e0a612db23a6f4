"""First (or last) row per key in delivery order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool) -> DataFrame:
    ordering = [F.col(f"`{c}`").desc() if last else F.col(f"`{c}`").asc() for c in order]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*ordering)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= 1).drop("_pick")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that sorts first by ``order``.

    Written as ``row_number() <= 1`` over the key, which Spark plans as a
    partial group limit before the shuffle and a final one after it: every
    map task forwards at most one row per key, so a key delivered millions
    of times (a hot group of copies) never gathers in one task.  Columns a
    job does not use are pruned through the window down to the file scan.
    Rows that tie on ``order`` must be identical, which the raw tables
    guarantee for their key plus ``ingested_at``.
    """
    return _pick_per_key(df, keys, order, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that sorts last by ``order`` (see ``first_per_key``)."""
    return _pick_per_key(df, keys, order, last=True)
