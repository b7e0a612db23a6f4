import pytest
from pyspark.sql import functions as F

from courtside.plans.approx import approx_distinct_players, approx_ingestion_delay, approx_points_quantiles
from courtside.plans.load import stored_from_dir
from courtside.plans.quality import game_calendar
from courtside.sources.raw import RawTables


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return stored_from_dir(spark, sf001)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_players_within_five_percent(stored):
    rows = stored.games_details.join(stored.games.select("game_id", "season"), "game_id")
    exact = {
        (r.season, r.team_id): r.n
        for r in rows.groupBy("season", "team_id").agg(F.count_distinct("player_id").alias("n")).collect()
    }
    got = {(r.season, r.team_id): r.approx_players for r in approx_distinct_players(stored).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n < 20 else abs(got[key] - n) <= 0.05 * n


def test_point_quantiles_rank_error(stored):
    rows = stored.games_details.join(stored.games.select("game_id", "season"), "game_id").filter(F.col("min") != "")
    by_season = {}
    for r in rows.select("season", "pts").collect():
        by_season.setdefault(r.season, []).append(r.pts)
    for r in approx_points_quantiles(stored).collect():
        values = by_season[r.season]
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _rank_ok(values, v, q)


def test_ingestion_delay_rank_error(spark, sf001):
    raw = RawTables.read(spark, sf001)
    calendar = {r.game_id: r for r in game_calendar(raw.games).collect()}
    delays = {}
    for name, df in (("games", raw.games), ("games_details", raw.games_details)):
        for r in df.select("game_id", "ingested_at").collect():
            c = calendar.get(r.game_id)
            if c is None:
                continue
            import datetime as dt

            start = dt.datetime.combine(c.game_date, dt.time(), tzinfo=dt.timezone.utc)
            hours = (r.ingested_at.astimezone(dt.timezone.utc) - start).total_seconds() / 3600
            delays.setdefault((name, c.season), []).append(hours)
    got = approx_ingestion_delay(raw).collect()
    assert {(r.table_name, r.season) for r in got} == set(delays)
    for r in got:
        values = delays[(r.table_name, r.season)]
        assert r.n == len(values)
        assert any(abs(r.p50 - v) < 1e-6 for v in values) and _rank_ok(values, min(values, key=lambda v: abs(v - r.p50)), 0.5)
        assert _rank_ok(values, min(values, key=lambda v: abs(v - r.p99)), 0.99)
