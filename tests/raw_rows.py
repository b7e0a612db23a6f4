"""Raw tables from a few partial rows."""

import datetime as dt

from courtside.schema import RAW_SCHEMAS

T0 = dt.datetime(2021, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def raw_frame(spark, table: str, rows: list[dict], start: dt.datetime = T0):
    """Build a raw table from partial rows; missing columns are null.

    Rows without ``ingested_at`` arrive one second apart in list order.
    """
    schema = RAW_SCHEMAS[table]
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "ingested_at" in schema.fieldNames() and "ingested_at" not in r:
            r["ingested_at"] = start + dt.timedelta(seconds=i)
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
