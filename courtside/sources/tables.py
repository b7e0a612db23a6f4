"""A folder of stored Parquet tables with create-if-absent and insert-if-absent.

Stored tables only ever grow by appends of rows whose key is absent, so a
load that stops part-way can simply be run again: files become visible only
when a write commits, and the rerun inserts exactly the keys that are still
missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ParquetStore:
    """Stored tables under one root folder, one Parquet dataset per table.

    ``partitions`` names, per table, the columns whose values get their own
    folder, so filters on them skip whole folders.  All that a table is lies
    in its folder, so every session and writer sees the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitions: dict[str, tuple[str, ...]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitions = dict(partitions or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _writer(self, table: str, rows: DataFrame, last: Callable[[DataFrame], DataFrame] = lambda out: out):
        """A writer whose tasks hold few partition values each, so folders get few and even files.

        ``last`` is applied in the tasks that write, whose repeats after a failure count once.
        """
        columns = self.partitions.get(table)
        return last(rows.hint("rebalance", *columns)).write.partitionBy(*columns) if columns else last(rows).write

    def create_if_absent(self, table: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` unless the table already exists."""
        empty = self.spark.createDataFrame([], schema)
        self._writer(table, empty).mode("ignore").parquet(self.path(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a stored table; with ``schema``, columns come back typed and in its order.

        Without it, the table has every column that any of its files carries.
        """
        reader = self.spark.read.option("mergeSchema", schema is None)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(table))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def append(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` and return how many were written, as counted by the write itself.

        Other writers may add to the table at the same time.
        """
        seen = Observation()
        self._writer(table, rows, lambda out: out.observe(seen, F.count(F.lit(1)).alias("rows"))).mode("append").parquet(self.path(table))
        return seen.get["rows"]

    def insert_absent(self, table: str, candidates: DataFrame, key: Sequence[str]) -> int:
        """Append the candidate rows whose key is not stored yet, and return how many these are.

        Candidates must already hold at most one row per key.  An absent
        table is written without the key check; the append creates it.
        """
        if self.exists(table):
            stored = self.read(table, candidates.schema).select(*key)
            candidates = candidates.join(stored, on=list(key), how="left_anti").select(*candidates.columns)
        return self.append(table, candidates)

    def exists(self, table: str) -> bool:
        """Whether any file of ``table`` is stored."""
        try:
            return bool(self.spark.read.parquet(self.path(table)).columns)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def count(self, table: str) -> int:
        """Rows stored in ``table``, from its files' metadata (0 when it does not exist yet)."""
        return self.spark.read.parquet(self.path(table)).count() if self.exists(table) else 0
