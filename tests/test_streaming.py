import datetime as dt

import pytest
from league_fixture import league
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from raw_rows import T0, raw_frame

from courtside.plans.leaders import weekly_leaders_all_seasons
from courtside.plans.load import StoredTables
from courtside.plans.records import team_season_records
from courtside.schema import RAW_SCHEMAS
from courtside.session import new_run_dir
from courtside.sources.raw import RawTables
from courtside.sources.tables import ParquetStore
from courtside.streaming.league import LeagueStreamLoad, merged_stream, start_league_load
from courtside.streaming.simple import (
    box_score_batch_handler,
    read_standings,
    read_team_records,
    start_box_score_load,
    start_standings_append,
    start_team_records,
)

CUTS = [dt.datetime(2021, 7, 1, 12, 0, s, tzinfo=dt.timezone.utc) for s in (3, 6)]


def _write_arrivals(df, path):
    bounds = [None] + CUTS + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col("ingested_at") >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("ingested_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path, table):
    return spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark):
    return league(spark)


def test_box_score_stream_equals_batch_load_across_restart(spark, raw):
    stored = StoredTables.from_raw(raw)
    run = new_run_dir(spark, "test-stream-box")
    _write_arrivals(raw.games_details, f"{run}/in")
    start_box_score_load(_stream(spark, f"{run}/in", "games_details"), stored, f"{run}/t", f"{run}/ck").awaitTermination()
    # A replay of an already processed batch, as after a stop before its commit, adds nothing.
    box_score_batch_handler(ParquetStore(spark, f"{run}/t"), stored)(raw.games_details, 0)
    start_box_score_load(_stream(spark, f"{run}/in", "games_details"), stored, f"{run}/t", f"{run}/ck").awaitTermination()
    assert _same(ParquetStore(spark, f"{run}/t").read("games_details"), stored.games_details)


def test_standings_stream_appends_each_row_once(spark, data_root):
    ranking = spark.read.schema(RAW_SCHEMAS["ranking"]).parquet(f"{data_root}/odd/ranking.parquet")
    run = new_run_dir(spark, "test-stream-standings")
    ranking.filter("season_id % 2 = 0").write.parquet(f"{run}/in")
    stream = spark.readStream.schema(RAW_SCHEMAS["ranking"]).parquet(f"{run}/in")
    start_standings_append(stream, f"{run}/out", f"{run}/ck").awaitTermination()
    ranking.filter("NOT (season_id % 2 = 0)").write.mode("append").parquet(f"{run}/in")
    for _ in range(2):
        stream = spark.readStream.schema(RAW_SCHEMAS["ranking"]).parquet(f"{run}/in")
        start_standings_append(stream, f"{run}/out", f"{run}/ck").awaitTermination()
    assert read_standings(spark, f"{run}/out").count() == ranking.count()


def test_team_records_stream_equals_batch(spark, raw):
    stored = StoredTables.from_raw(raw)
    run = new_run_dir(spark, "test-stream-records")
    _write_arrivals(raw.games, f"{run}/in")
    start_team_records(_stream(spark, f"{run}/in", "games"), stored.teams, f"{run}/t", f"{run}/ck").awaitTermination()
    assert _same(read_team_records(spark, f"{run}/t"), team_season_records(stored.games))


def test_league_stream_equals_batch_load(spark, raw):
    stored = StoredTables.from_raw(raw)
    run = new_run_dir(spark, "test-stream-league")
    streams = {}
    for table in ("teams", "players", "games", "games_details"):
        _write_arrivals(raw.table(table), f"{run}/in/{table}")
        streams[table] = _stream(spark, f"{run}/in/{table}", table)
    query, loader = start_league_load(streams, f"{run}/t", f"{run}/ck", track_leaders=True)
    query.awaitTermination()
    live = loader.stored()
    for table in ("teams", "players", "player_seasons", "games", "games_details"):
        assert _same(live.table(table), stored.table(table)), table
    assert _same(loader.weekly_leaders(), weekly_leaders_all_seasons(stored))


@pytest.mark.parametrize("compact_every", [1, 100])
def test_an_earlier_delivery_takes_its_key_once_its_parent_has_come(spark, compact_every):
    game = {"game_id": 1, "team_id_away": 1, "season": 2020, "game_date_est": "2020-12-01"}
    box = {"game_id": 1, "player_id": 5, "team_id": 1}
    batches = [
        {"teams": [{"team_id": 1}], "games_details": [{**box, "pts": 1.0, "player_name": "E. Five"}]},
        # Team 2 is unknown yet, so the second delivery of the game is stored at first.
        {"games": [{**game, "team_id_home": 2, "pts_home": 70.0}, {**game, "team_id_home": 1, "pts_home": 80.0}]},
        {"games_details": [{**box, "pts": 9.0}], "players": [{"player_id": 5, "player_name": "Eve Five", "team_id": 2, "season": 2020}]},
        {"teams": [{"team_id": 2}]},
    ]
    run, rows, found = new_run_dir(spark, "test-any-order"), {t: [] for t in ("teams", "players", "games", "games_details")}, []
    for number, batch in enumerate(batches):
        for table in rows:
            part = raw_frame(spark, table, batch.get(table, []), T0 + dt.timedelta(minutes=number))
            part.write.mode("append").parquet(f"{run}/in/{table}")
        streams = {t: spark.readStream.schema(RAW_SCHEMAS[t]).parquet(f"{run}/in/{t}") for t in rows}
        query, loader = start_league_load(streams, f"{run}/t", f"{run}/ck", True, compact_every=compact_every)
        query.awaitTermination()
        found.append([r.pts_home for r in loader.stored().games.collect()])
    assert found == [[], [80.0], [80.0], [70.0]]
    raw = RawTables(*[spark.read.schema(RAW_SCHEMAS[t]).parquet(f"{run}/in/{t}") for t in rows])
    live, stored = loader.stored(), StoredTables.from_raw(raw)
    for table in ("teams", "players", "player_seasons", "games", "games_details"):
        assert _same(live.table(table), stored.table(table)), table
    assert _same(loader.weekly_leaders(), weekly_leaders_all_seasons(stored))


def test_batches_of_the_league_stream_are_not_kept_in_memory(spark, raw, monkeypatch):
    loader = LeagueStreamLoad(spark, new_run_dir(spark, "test-league-batch"))
    batch = merged_stream({t: raw.table(t) for t in ("games", "games_details")})

    def kept(*_):
        raise AssertionError("a batch is kept in memory")

    monkeypatch.setattr(type(batch), "persist", kept)
    monkeypatch.setattr(type(batch), "cache", kept)
    for _ in range(2):  # The second time is a replay.
        loader.handle(batch, 0)
        assert _same(loader.arrived().games_details, raw.games_details)
        assert loader.arrived().teams.count() == 0


def test_a_batch_of_the_league_stream_is_written_once(spark, raw, monkeypatch):
    loader = LeagueStreamLoad(spark, new_run_dir(spark, "test-league-writes"))
    batch = merged_stream({t: raw.table(t) for t in ("teams", "players", "games", "games_details")})
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: paths.append(path) or write(self, path, *a, **b))
    loader.handle(batch, 0)
    assert len(paths) == 1
    for table in ("teams", "players", "games", "games_details"):
        assert _same(loader.arrived().table(table), raw.table(table)), table
