import datetime as dt

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import exact_date, fill_nulls_by_type, utc_date, year_week

WEEK_BOUNDARIES = [
    (dt.date(1987, 1, 1), 198652),
    (dt.date(2000, 1, 1), 199952),
    (dt.date(2017, 1, 1), 201701),
    (dt.date(2017, 12, 30), 201752),
    (dt.date(2017, 12, 31), 201753),
    (dt.date(2018, 1, 6), 201753),
    (dt.date(2018, 1, 7), 201801),
    (dt.date(2020, 1, 1), 201952),
    (dt.date(2021, 1, 2), 202052),
    (dt.date(2021, 1, 3), 202101),
]


def test_year_week_boundaries(spark):
    df = spark.createDataFrame(WEEK_BOUNDARIES, "d date, expected long")
    got = df.select("expected", year_week("d").alias("w")).collect()
    assert [(r.expected, r.w) for r in got] == [(e, e) for _, e in WEEK_BOUNDARIES]


def _sunday_week(d: dt.date) -> int:
    u = d - dt.timedelta(days=(d.weekday() + 1) % 7)
    return u.year * 100 + (u.timetuple().tm_yday - 1) // 7 + 1


def test_year_week_against_python_over_sixty_years(spark):
    days = spark.range(0, 21915).select(F.date_add(F.lit(dt.date(1980, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", year_week("d").alias("w")).collect()}
    assert all(w == _sunday_week(d) for d, w in got.items())
    assert year_week(F.lit(None).cast("date")) is not None


def test_exact_date(spark):
    texts = ["2017-01-05", "01/05/2017", "2017-1-5", "", " 2017-01-05", "2017-02-30", "2017-01-05 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(exact_date("t").alias("d")).collect()]
    assert got == [dt.date(2017, 1, 5), None, None, None, None, None, None, None]


def test_fill_is_idempotent_and_complete(spark):
    df = spark.createDataFrame([(None, None, None, None), (1, 2.5, "x", True)], "a long, b double, c string, d boolean")
    once = fill_nulls_by_type(df)
    assert once.collect()[0] == (0, 0.0, "", False)
    assert fill_nulls_by_type(once).exceptAll(once).count() == 0


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


scores = st.floats(min_value=0.0, max_value=200.0, allow_nan=False)
shares = st.floats(min_value=0.0, max_value=1.0, allow_nan=False)
