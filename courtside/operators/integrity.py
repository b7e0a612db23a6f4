"""Key and parent checks of a keyed load, written as semi, anti and outer joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed(smaller: DataFrame) -> DataFrame:
    """The smaller side of a join, to be hashed partition by partition, so that the larger one is not sorted for it."""
    return smaller.hint("shuffle_hash")


def _parent_keys(parent: DataFrame, parent_column: str, column: str, small: bool) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column))
    return F.broadcast(keys) if small else hashed(keys)


def keep_with_parents(
    df: DataFrame, references: Sequence[tuple[str, DataFrame, str, bool]]
) -> DataFrame:
    """Keep rows whose every referenced id is among the parent's ids.

    ``references`` holds ``(column, parent, parent_column, small)``.  A
    ``small`` parent is a dimension whose size is bounded by the domain (the
    franchises), so it is broadcast; the keys of other parents are hashed
    partition by partition, as sorting the far more numerous rows of ``df``
    would take most of a task's memory.
    """
    columns = df.columns
    for column, parent, parent_column, small in references:
        df = df.join(_parent_keys(parent, parent_column, column, small), on=column, how="left_semi")
    return df.select(*columns)


def has_parent(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str, small: bool = False
) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is a parent id (parent ids are unique)."""
    keys = parent.select(F.col(parent_column).alias(column), F.lit(True).alias(flag))
    keys = F.broadcast(keys) if small else keys
    joined = df.join(keys, on=column, how="left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def rows_with_absent_key(candidates: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is not yet stored (insert-if-absent)."""
    return candidates.join(stored.select(*keys), on=list(keys), how="left_anti")


def all_true(flags: Sequence[str]) -> Column:
    out = F.lit(True)
    for f in flags:
        out = out & F.col(f)
    return out
