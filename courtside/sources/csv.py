"""Header CSV files: lossless writing, reading by header name, and text type inference.

Writing quotes with doubled quotes, keeps surrounding spaces, writes
timestamps with microseconds and writes nulls as empty unquoted fields
(empty strings are quoted).  Reading binds columns by header name, not by
position, and casts each to its declared type.  Files from elsewhere often
write nulls as words; readers take the words to treat so as ``null_tokens``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.dates import exact_date
from courtside.functions.fill import fill_nulls_by_type

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

# Rows of a written file at most: some 50 MB of box scores.
FILE_ROWS = 250_000

# Texts that common data tools write for a missing value.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unquoted empty fields are nulls; this marker keeps them apart from quoted
# empty strings while reading.
_NULL_MARKER = "\u0000"


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", null: str = "", compression: str = "none"
) -> None:
    """Write ``df`` as header CSV files under ``path``, nulls as the text ``null``, on request compressed.

    A reader whose texts may hold line breaks takes each file whole, so no file gets more than ``FILE_ROWS`` rows.
    """
    options = {**CSV_OPTIONS, "nullValue": null, "compression": compression, "maxRecordsPerFile": FILE_ROWS}
    df.write.mode(mode).options(**options).csv(path)


def null_tokens_to_null(text: DataFrame, null_tokens: Collection[str], keep: Collection[str] = ()) -> DataFrame:
    """The text columns with null where a field is exactly one of ``null_tokens``; those in ``keep`` as they are."""
    if not null_tokens:
        return text
    columns = [(name, F.col(f"`{name}`")) for name in text.columns]
    return text.select(*[c if name in keep else F.when(~c.isin(*null_tokens), c).alias(name) for name, c in columns])


def read_csv_text(
    spark: SparkSession, path: str, null_tokens: Collection[str] = (), multi_line: bool = True
) -> DataFrame:
    """Read header CSV files with every column as text; unquoted empty fields are null.

    Fields that are exactly one of ``null_tokens``, quoted or not, are null
    too.  Texts may hold line breaks, so each file is read by one task;
    without ``multi_line`` large files are split, and a line is a row.
    """
    text = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("nullValue", _NULL_MARKER)
        .option("inferSchema", False)
        .csv(path)
    )
    return null_tokens_to_null(text, null_tokens)


def parse_text(col: Column, dtype: T.DataType) -> Column:
    """Cast CSV text to ``dtype`` using the formats the writer uses."""
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.to_date(col, DATE_FORMAT)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast(dtype)


def bind_by_header(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns from text columns by name (ignoring case) and cast them."""
    by_name = {c.lower(): c for c in text.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    return text.select(
        *[parse_text(F.col(f"`{by_name[f.name.lower()]}`"), f.dataType).alias(f.name) for f in schema.fields]
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV files binding columns by header name, typed by ``schema``."""
    return bind_by_header(read_csv_text(spark, path, null_tokens, multi_line), schema)


def read_csv_filled(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    date_columns: Collection[str],
    fill_date: dt.date | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV files with ``date_columns`` parsed from text and no value missing.

    Null tokens and texts that are no exact date become ``fill_date``, by
    default the day of the run; other columns are filled by type.
    """
    rows = read_csv_by_header(spark, path, schema, NULL_TOKENS, multi_line)
    rows = rows.withColumns({name: exact_date(name) for name in date_columns})
    return fill_nulls_by_type(rows, F.current_date() if fill_date is None else fill_date)


# ---------------------------------------------------------------- type inference
_LONG = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_text_types(text: DataFrame) -> list[tuple[str, str]]:
    """Infer each text column's type as a header CSV reader without a schema must.

    A column is ``long`` if every non-null text is an optional minus sign and
    digits within 64 bits; else ``double`` if every non-null text is a
    decimal number; else ``boolean`` if every non-null text is true or false
    in any case; else ``string``.  Nulls are ignored; an all-null column is
    ``string``.  One aggregation pass computes all columns together; only
    the per-column counts reach the driver.
    """
    aggs = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        is_long = c.rlike(_LONG) & c.try_cast("long").isNotNull()
        is_double = c.rlike(_DECIMAL) & c.try_cast("double").isNotNull()
        is_bool = F.lower(c).isin("true", "false")
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_if(c.isNotNull() & ~is_long).alias(f"nl{i}"),
            F.count_if(c.isNotNull() & ~is_double).alias(f"nd{i}"),
            F.count_if(c.isNotNull() & ~is_bool).alias(f"nb{i}"),
        ]
    counts = text.agg(*aggs).first()
    out = []
    for i, name in enumerate(text.columns):
        if counts[f"nn{i}"] == 0:
            kind = "string"
        elif counts[f"nl{i}"] == 0:
            kind = "long"
        elif counts[f"nd{i}"] == 0:
            kind = "double"
        elif counts[f"nb{i}"] == 0:
            kind = "boolean"
        else:
            kind = "string"
        out.append((name, kind))
    return out


_SPARK_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def read_csv_inferred(spark: SparkSession, path: str, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read header CSV files, inferring each column's type from its text.

    Columns named in ``date_columns`` are parsed as exact ``yyyy-MM-dd``
    dates instead (other text becomes null).
    """
    text = read_csv_text(spark, path, NULL_TOKENS)
    wanted = {c.lower() for c in date_columns}
    types = infer_text_types(text.drop(*[c for c in text.columns if c.lower() in wanted]))
    kinds = dict(types)
    cols = []
    for name in text.columns:
        col = F.col(f"`{name}`")
        cols.append((exact_date(col) if name.lower() in wanted else parse_text(col, _SPARK_TYPES[kinds[name]])).alias(name))
    return text.select(*cols)
