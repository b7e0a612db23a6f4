"""Merged profiles against exact counts of the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from raw_rows import raw_frame

from courtside.plans.merged_profiles import PARENTS, merged_profiles, run_merged_profiles, store_profiles
from courtside.session import new_run_dir
from courtside.sources.raw import RawTables

TABLES = ("teams", "players", "games", "games_details")


def test_profiles_equal_exact_counts(spark, sf001):
    raw = RawTables.read(spark, sf001, extra_columns=True)
    found = {(r.table_name, r.column_name): r for r in run_merged_profiles(spark, sf001).collect()}
    assert set(found) == {(t, c) for t in TABLES for c in raw.table(t).columns}
    for table in TABLES:
        rows = raw.table(table)
        exact = rows.agg(*[f(c).alias(f"{n}{c}") for c in rows.columns for n, f in (("n", F.count), ("d", F.count_distinct))], F.count("*").alias("rows")).first()
        medians = {c: found[table, c].median for c, kind in rows.dtypes if kind in ("bigint", "double") and exact[f"n{c}"]}
        sides = rows.agg(*[f.alias(f"{s}{c}") for c, m in medians.items() for s, f in (("a", F.count_if(F.col(c) <= m)), ("b", F.count_if(F.col(c) >= m)))]).first()
        for column in rows.columns:
            row, n = found[table, column], exact[f"n{column}"]
            assert (row.row_count, row.non_null) == (exact["rows"], n)
            assert row.distinct_values == pytest.approx(exact[f"d{column}"], rel=0.05)
            assert (row.median is not None) == (column in medians)
            assert column not in medians or min(sides[f"a{column}"], sides[f"b{column}"]) >= 0.49 * n
    for child, parent in PARENTS.items():
        (table, column), (other, key) = child.split("."), parent.split(".")
        shared = raw.table(table).select(column).intersect(raw.table(other).select(key)).where(F.col(column).isNotNull()).count()
        assert found[table, column].shared_keys == pytest.approx(shared, abs=0.05 * found[table, column].distinct_values)
    assert sum(r.shared_keys is not None for r in found.values()) == len(PARENTS)


def test_a_later_arrival_adds_its_own_rows_only(spark):
    def delivery(month, teams):
        start = dt.datetime(2021, month, 1, tzinfo=dt.timezone.utc)
        return RawTables(raw_frame(spark, "teams", teams, start), *(raw_frame(spark, t, [], start) for t in TABLES[1:]))

    folder = new_run_dir(spark, "profiles")
    store_profiles(delivery(1, [{"team_id": 1, "city": ""}, {"team_id": 2, "city": None}]), folder)
    later = delivery(2, [{"team_id": 2, "city": "a"}, {"team_id": 3, "city": "A"}])
    for _ in range(2):  # a month that is profiled again counts once
        store_profiles(later, folder)
    found = {r.column_name: (r.row_count, r.non_null, r.distinct_values, r.median) for r in merged_profiles(spark, folder).collect()}
    assert found["team_id"] == (4, 4, 3.0, 2.0)
    assert found["city"] == (4, 3, 3.0, None)
    assert found["arenacapacity"] == (4, 0, 0.0, None)
