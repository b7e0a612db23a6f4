"""Header CSV files read by many tasks, in file order, even where texts hold line breaks.

A reader that starts in the middle of a CSV file can't tell whether it stands within a quoted text.
So the lines are read first, and every piece of a file counts its quotes as it goes.  The sums of the
pieces before it, a small table, then tell each piece whether it starts within quotes, which of its
lines start a record, and at which line of the file.  Only records with line breaks are put together
by a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.session import written
from courtside.sources.csv import CSV_OPTIONS, null_tokens_to_null

#: For a line: its piece (file and first byte), its number there, the quotes before and within it, and
#: the last line so far that starts a record, if the piece starts outside or within quotes.
LINE = "file string, piece long, line long, before long, quotes long, outside long, within long, value string"
NONE = -1


def count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in file order, with the counts of ``LINE``; counts start anew with every piece."""
    piece, lines, quotes, last = None, 0, 0, [NONE, NONE]
    for batch in batches:
        places = list(zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist(), strict=True))
        own = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        changes = [0, *[i for i in range(1, len(places)) if places[i] != places[i - 1]], len(places)]
        for start, stop in zip(changes[:-1], changes[1:], strict=True):
            if start == stop:
                continue
            if places[start] != piece:
                piece, lines, quotes, last = places[start], 0, 0, [NONE, NONE]
            part = own[start:stop]
            line, before = np.arange(lines, lines + len(part)), quotes + np.cumsum(part) - part
            latest = [
                np.maximum.accumulate(np.where((before + state) % 2 == 0, line, last[state])) for state in (0, 1)
            ]
            lines, quotes, last = lines + len(part), int(before[-1] + part[-1]), [int(x[-1]) for x in latest]
            numbers = [pa.array(x.astype(np.int64)) for x in (line, before, part, *latest)]
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays(
                [rows.column("file"), rows.column("piece"), *numbers, rows.column("value")],
                names=[f.split()[0] for f in LINE.split(", ")],
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``position`` (counted by lines, files by name) and ``value``.

    The first record of each file, its header, has ``header`` true.  Blank lines are no records.
    """
    meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece")]
    text = spark.read.option("lineSep", "\n").text(path).select(*meta, "value")
    # Written, as another run might cut the files into other pieces.
    lines = written(text.mapInArrow(count_quotes, LINE), "lines", compression="zstd")

    pieces = lines.groupBy("file", "piece").agg(
        F.count("*").alias("lines"), F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("within").alias("within")
    )
    all_before = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "*",
        F.coalesce(F.sum("lines").over(all_before), F.lit(0)).alias("first_line"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
    )
    latest = F.when(F.col("inside"), F.col("within")).otherwise(F.col("outside"))
    started = F.when(latest != NONE, F.col("first_line") + latest)
    pieces = pieces.select(
        "file", "piece", "first_line", "inside",
        F.last(started, ignorenulls=True).over(before).alias("open_record"),
        F.min("first_line").over(Window.partitionBy("file")).alias("file_line"),
    )

    # One row per piece, some 100 MB of text: broadcast, as any other join would shuffle all lines.
    lines = lines.join(F.broadcast(pieces), ["file", "piece"])
    latest = F.when(F.col("inside"), F.col("within")).otherwise(F.col("outside"))
    record = F.when(latest == NONE, F.col("open_record")).otherwise(F.col("first_line") + latest)
    starts = (F.col("before") + F.col("inside").cast("int")) % 2 == 0
    lines = lines.select(
        record.alias("position"),
        (record == F.col("file_line")).alias("header"),
        (F.col("first_line") + F.col("line")).alias("line"),
        (starts & (F.col("quotes") % 2 == 0)).alias("whole"),
        "value",
    )
    parts = lines.where("NOT whole").groupBy("position", "header").agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("parts"))
    joined = parts.select("position", "header", F.array_join("parts.value", "\n").alias("value"))
    records = lines.where("whole").select("position", "header", "value").union(joined)
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value != ''")


def read_csv_in_order(spark: SparkSession, path: str, null_tokens: Collection[str] = ()) -> DataFrame:
    """Header CSV files with every column as text, after the ``position`` of each row in file order.

    ``path`` is a file, or a folder of files that share a header and follow each other by name.
    Fields that are exactly one of ``null_tokens`` are null.
    """
    options = {name: str(value).lower() if isinstance(value, bool) else value for name, value in CSV_OPTIONS.items()}
    names = spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    # Spark may look at a field before it drops the header, so that one has no fields.
    fields = F.from_csv(F.when(~F.col("header"), F.col("value")), schema, options | {"header": "false", "multiLine": "true"})
    rows = read_records(spark, path).where("NOT header").select("position", fields.alias("row"))
    text = null_tokens_to_null(rows.select("row.*", F.col("position").alias("_position")), null_tokens, keep=["_position"])
    return text.withColumnRenamed("_position", "position")
