"""Compare a Spark result with a DuckDB statement over the same raw Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ("teams", "players", "games", "games_details", "ranking", "matchups")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    import datetime as _dt

    if v is None:
        return None
    if isinstance(v, pd.Timestamp) or isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.strftime("%Y-%m-%d")
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, _dt.date):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd._libs.tslibs.nattype.NaTType):
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf, cols)


def assert_same(sdf, data_dir: str, sql: str) -> int:
    cols, got = spark_rows(sdf)
    want_df = duck_frame(data_dir, sql)
    assert [c.lower() for c in want_df.columns] == [c.lower() for c in cols], (list(want_df.columns), cols)
    want_df.columns = cols
    want = rows_of(want_df.astype(object).where(want_df.notna(), None), cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: spark {a} vs sql {b}"
    return len(got)
