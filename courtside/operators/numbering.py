"""Positions of rows in their groups, computed by many tasks however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import written

#: Bits of monotonically_increasing_id() that count the rows of one partition.
ROW_BITS = 33


def numbered(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "position", size: str | None = None
) -> DataFrame:
    """Add ``name``: each row's position in its group, from 1, and on request the group's ``size``.

    ``row_number()`` over a group reads the whole group in one task.  Here the
    rows are range partitioned by group and order, each partition is sorted
    and written, and only its number of rows per group is summed up before
    the positions are known, so a group may span any number of tasks.
    Nulls form a group.  Rows that tie on ``order`` must be alike for the
    result to be the same in every run.
    """
    keys = [*group, *order]
    at = F.monotonically_increasing_id().alias("_at")
    # Written, as a second run could draw other bounds between the partitions.
    stored = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("*", at), "numbered")
    stored = stored.withColumn("_part", F.shiftright("_at", ROW_BITS))
    parts = stored.groupBy("_part", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_part", *group, (before - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(whole).alias("_size"))
    same = [F.col(f"r.`{c}`").eqNullSafe(F.col(f"p.`{c}`")) for c in ("_part", *group)]
    joined = stored.alias("r").join(parts.alias("p"), same)
    sizes = [] if size is None else [F.col("p._size").alias(size)]
    return joined.select(*[F.col(f"r.`{c}`") for c in rows.columns], (F.col("_at") + F.col("_shift")).alias(name), *sizes)
