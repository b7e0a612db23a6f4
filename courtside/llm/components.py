"""Links between documents: their connected components, and filters of bounded size for their ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import written


class BitFilter:
    """Tells which numbers may be in a set: all that are, and few others while it has room.

    Its size is fixed, so it can go to every executor.  A set that overfills it lets more numbers by,
    which costs time but changes no result that an exact step confirms.
    """

    def __init__(self, numbers: DataFrame, column: str, bits: int = 24):
        self.bits = bits
        place = F.shiftrightunsigned(column, 64 - bits)
        bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({column}, {64 - bits}) & 63 AS INT))")
        filled = numbers.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[filled["word"].to_numpy()] = filled["set"].to_numpy().view(np.uint64)

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        place = numbers.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def components(links: DataFrame) -> DataFrame:
    """``id`` of every linked vertex and ``component``, the smallest id that it reaches.

    In each round every vertex joins the neighbour, or itself, whose id comes first in an order that
    is random and new each time.  That shortens chains and stars alike to a fraction of their links.
    """
    links = links.where("a != b").select("a", "b")
    both = links.union(links.select("b", "a")).distinct()
    links, found, turn = written(both, "links"), None, 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("id"))
        first = F.least(F.min(order("b")), F.min(order("a")))["id"]
        joined = written(links.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "id"), "joined")
        if found is None:
            found = joined
        else:
            found = found.join(joined.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to"))
        found = written(found, "found")
        moved = links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
        links = written(moved.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(smallest, "to").select("id", "component")
