"""Top-k rows per group with gapped ranks, ties kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    k: int = 1,
    rank_name: str = "prod_rank",
) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly higher score) is at most k.

    ``rank() <= k`` lets the planner insert a partial group limit before the
    shuffle, so every map task forwards only its own top rows of a group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return df.withColumn(rank_name, F.rank().over(w).cast("long")).filter(F.col(rank_name) <= k)
