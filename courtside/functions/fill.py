"""Null imputation by column type, as a single projection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def fill_value(dtype: T.DataType, fill_date: _dt.date | Column | None = None) -> Column | None:
    """The fill for one column type, or None when the type is left as is."""
    if isinstance(dtype, _INTEGRAL):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, _FRACTIONAL):
        return F.lit(0.0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType) and fill_date is not None:
        return fill_date if isinstance(fill_date, Column) else F.lit(fill_date)
    return None


def fill_nulls_by_type(
    df: DataFrame,
    fill_date: _dt.date | Column | None = None,
    skip: tuple[str, ...] = (),
) -> DataFrame:
    """Replace nulls by type: numbers with 0, text with '', booleans with false.

    Date columns are filled only when ``fill_date`` is given (for example
    ``F.current_date()``); timestamps are never filled.  Column order and
    names are unchanged, and filling twice changes nothing.
    """
    if fill_date is not None:
        cols = []
        for f in df.schema.fields:
            value = None if f.name in skip else fill_value(f.dataType, fill_date)
            col = F.col(f"`{f.name}`")
            cols.append(F.coalesce(col, value).alias(f.name) if value is not None else col)
        return df.select(*cols)
    # Plain SQL expressions keep plan construction cheap for wide tables.
    exprs = []
    for f in df.schema.fields:
        name = f"`{f.name}`"
        literal = None if f.name in skip else _fill_literal(f.dataType)
        exprs.append(f"coalesce({name}, {literal}) AS {name}" if literal is not None else name)
    return df.selectExpr(*exprs)


def _fill_literal(dtype: T.DataType) -> str | None:
    if isinstance(dtype, _INTEGRAL) or isinstance(dtype, _FRACTIONAL):
        return f"CAST(0 AS {dtype.simpleString()})"
    if isinstance(dtype, T.StringType):
        return "''"
    if isinstance(dtype, T.BooleanType):
        return "false"
    return None
