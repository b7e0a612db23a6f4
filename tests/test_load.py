import datetime as dt

import pytest
from league_fixture import league
from pyspark.sql import functions as F

from courtside.plans.load import (
    ArrivalWindow,
    StoredTables,
    insert_if_absent,
    load_games,
    load_rejects,
    load_teams,
    normalising_load,
    player_backfill,
)
from courtside.session import new_run_dir
from courtside.sources.raw import RawTables
from courtside.sources.tables import ParquetStore


@pytest.fixture(scope="module")
def raw(spark):
    return league(spark)


@pytest.fixture(scope="module")
def stored(raw):
    return StoredTables.from_raw(raw)


def test_stored_row_counts(stored):
    counts = {t: stored.table(t).count() for t in ("teams", "players", "player_seasons", "games", "games_details")}
    assert counts == {"teams": 3, "players": 5, "player_seasons": 5, "games": 7, "games_details": 8}


def test_first_delivery_wins(stored):
    assert dict(stored.teams.select("team_id", "abbreviation").collect()) == {1: "GSW", 2: "LAL", 3: "BOS"}
    names = dict(stored.players.collect())
    assert names == {10: "Ann Alpha", 20: "Bob Beta", 30: "Cy Gamma", 40: "Di Delta", 50: "Ed Epsilon"}


def test_scoreless_first_row_beats_later_scores(stored):
    row = stored.games.filter("game_id = 103").first()
    assert (row.pts_home, row.pts_away) == (0.0, 0.0)


def test_rejected_row_does_not_claim_key(stored):
    row = stored.games.filter("game_id = 200").first()
    assert (row.team_id_home, row.pts_home, row.pts_away) == (1, 105.0, 115.0)


def test_dates_are_parsed(stored):
    assert stored.games.schema["game_date_est"].dataType.simpleString() == "date"
    assert stored.games.filter("game_id = 100").first().game_date_est == dt.date(2017, 12, 30)


def test_later_correction_never_replaces(stored):
    row = stored.games_details.filter("game_id = 102 AND player_id = 30").first()
    assert (row.pts, row.reb, row.ast) == (10.0, 0.0, 4.0)


def test_box_scores_have_parents(stored):
    for col, parent in (("game_id", stored.games), ("player_id", stored.players), ("team_id", stored.teams)):
        assert stored.games_details.join(parent.select(col), col, "left_anti").count() == 0


def test_backfill_counts_rejected_rows(raw):
    assert sorted(map(tuple, player_backfill(raw.players, raw.games_details).collect())) == [
        (40, "Di Delta"),
        (50, "Ed Epsilon"),
    ]


def test_rejects_complete_the_raw_rows(raw, stored):
    rejects = load_rejects(raw, stored)
    per_table = dict(rejects.groupBy("table_name").count().collect())
    assert per_table == {"teams": 1, "player_seasons": 2, "games": 2, "games_details": 2}
    reasons = {(r.table_name, r.row_key, r.reason) for r in rejects.collect()}
    assert ("games", "200", "missing_parent") in reasons
    assert ("games", "103", "duplicate_key") in reasons
    assert ("games_details", "999|50", "missing_parent") in reasons
    assert ("player_seasons", "10|1|2017", "duplicate_key") in reasons


def test_load_writes_and_rerun_inserts_nothing(spark, raw):
    target = new_run_dir(spark, "test-load")
    first = {r.table_name: (r.stored_rows, r.added_rows) for r in normalising_load(spark, raw, target).collect()}
    assert first == {
        "teams": (3, 3), "players": (5, 5), "player_seasons": (5, 5), "games": (7, 7), "games_details": (8, 8)
    }
    again = {r.table_name: (r.stored_rows, r.added_rows) for r in normalising_load(spark, raw, target).collect()}
    assert again == {t: (n, 0) for t, (n, _) in first.items()}


def test_incremental_load_only_inserts(spark, raw):
    cut = dt.datetime(2021, 7, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
    target = new_run_dir(spark, "test-incremental")
    normalising_load(spark, raw, target, ArrivalWindow(end=cut))
    report = {r.table_name: (r.stored_rows, r.added_rows) for r in
              normalising_load(spark, raw, target, ArrivalWindow(start=cut)).collect()}
    assert report["games"] == (7, 3)
    stored = ParquetStore(spark, target)
    assert stored.read("games").groupBy("game_id").count().filter("count > 1").count() == 0
    assert stored.read("games_details").groupBy("game_id", "player_id").count().filter("count > 1").count() == 0


def test_quarantine_keeps_the_rejects_of_every_arrival(spark, raw):
    # Games 103 and 200 and box score 102|30 come twice, on either side of one of the cuts.
    at = lambda second: dt.datetime(2021, 7, 1, 12, 0, second, tzinfo=dt.timezone.utc)
    for cut in (at(4), at(5), at(6)):
        target = new_run_dir(spark, "test-quarantine")
        windows = [ArrivalWindow(end=cut), ArrivalWindow(start=cut), ArrivalWindow(start=cut)]
        listed = []
        for window in windows:
            stored = {r.table_name: r.stored_rows for r in normalising_load(spark, raw, target, window, quarantine=True).collect()}
            rejects = ParquetStore(spark, target).read("load_rejects")
            listed.append(sorted(map(tuple, rejects.select("table_name", "row_key", "reason").collect())))
        assert set(listed[0]) <= set(listed[1]) and listed[1] == listed[2]
        for table, source in {"teams": "teams", "player_seasons": "players", "games": "games", "games_details": "games_details"}.items():
            assert stored[table] + sum(r[0] == table for r in listed[2]) == raw.table(source).count()
        assert ("games", "103", "duplicate_key") in listed[2]


def test_insert_if_absent_law(spark, raw):
    cut = dt.datetime(2021, 7, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
    teams = load_teams(raw.teams)
    old = load_games(ArrivalWindow(end=cut).apply(raw.games), teams)
    new = ArrivalWindow(start=cut).apply(raw.games)
    to_append = insert_if_absent(old, new, teams)
    assert sorted(r.game_id for r in to_append.collect()) == [200, 201, 202]
    assert insert_if_absent(old.unionByName(to_append), new, teams).count() == 0


def test_load_refuses_wrong_schema(spark, raw):
    broken = RawTables(raw.teams.drop("abbreviation"), raw.players, raw.games, raw.games_details)
    with pytest.raises(ValueError, match="abbreviation"):
        normalising_load(spark, broken, new_run_dir(spark, "test-broken"))


def test_results_do_not_depend_on_partitioning(spark, raw):
    shuffled = RawTables(*(raw.table(t).repartition(7) for t in ("teams", "players", "games", "games_details")))
    a = StoredTables.from_raw(raw).games_details
    b = StoredTables.from_raw(shuffled).games_details
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fill_before_key_check_uses_zero_team(spark):
    from raw_rows import raw_frame

    teams = raw_frame(spark, "teams", [{"team_id": 0, "abbreviation": "ZRO"}])
    games = raw_frame(spark, "games", [{"game_id": 1, "team_id_home": None, "team_id_away": 0}])
    stored = load_games(games, load_teams(teams))
    assert stored.select(F.col("team_id_home")).first()[0] == 0


def test_stored_tables_are_the_same_for_every_session(spark, raw):
    from courtside.plans.load import league_store

    target = new_run_dir(spark, "test-sessions")
    first = {r.table_name: r.stored_rows for r in normalising_load(spark, raw, target).collect()}
    other = spark.newSession()
    again = normalising_load(other, raw, target).collect()
    assert {r.table_name: r.stored_rows for r in again} == first and not any(r.added_rows for r in again)
    games = league_store(spark, target).read("games")
    later = games.limit(1).withColumn("game_id", F.lit(-5).cast("long")).withColumn("season", F.lit(2050).cast("long"))
    league_store(other, target).append("games", later)
    assert league_store(spark, target).read("games").where("season = 2050").count() == 1


def test_load_refuses_files_missing_a_column(spark, raw):
    folder = new_run_dir(spark, "test-missing-column")
    for table in ("teams", "players", "games", "games_details"):
        df = raw.table(table)
        if table == "games":
            df = df.drop("pts_home")
        df.write.parquet(f"{folder}/{table}.parquet")
    delivered = RawTables.read(spark, folder)
    assert delivered.games.schema["pts_home"].dataType.simpleString() == "double"
    assert "pts_home" not in delivered.delivered_schemas()["games"].fieldNames()
    with pytest.raises(ValueError, match="pts_home"):
        normalising_load(spark, delivered, new_run_dir(spark, "test-missing-column-target"))


def test_extra_columns_are_stored(spark, raw):
    from courtside.plans.load import league_store

    folder, target = new_run_dir(spark, "test-extra"), new_run_dir(spark, "test-extra-target")
    for table in ("teams", "players", "games", "games_details"):
        rows = raw.table(table)
        if table in ("games", "games_details"):
            rows = rows.withColumn("Attendance", F.col("game_id") * 10)
        rows.write.parquet(f"{folder}/{table}.parquet")
    normalising_load(spark, raw, target, ArrivalWindow(end=dt.datetime(2021, 7, 1, 12, 0, 3, tzinfo=dt.timezone.utc)))
    normalising_load(spark, RawTables.read(spark, folder, extra_columns=True), target)
    for table in ("games", "games_details"):
        rows = league_store(spark, target).read(table).select("game_id", "Attendance").collect()
        # Rows that an earlier load stored without the column have none.
        assert {r.game_id for r in rows if r.Attendance is None} <= {100, 101, 102}
        assert any(r.Attendance for r in rows) and all(r.Attendance in (None, r.game_id * 10) for r in rows)


def test_rejected_copies_are_listed_one_per_row(spark, monkeypatch):
    import courtside.plans.load as load_module
    from raw_rows import raw_frame

    monkeypatch.setattr(load_module, "REJECT_EXPANSION_CHUNK", 3)
    at = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    teams = raw_frame(spark, "teams", [{"team_id": 7, "abbreviation": "SEV", "ingested_at": at}] * 8)
    rows = load_module._rejected_duplicates(teams.select("team_id", "ingested_at"), ["team_id"]).collect()
    assert len(rows) == 7 and {r.row_key for r in rows} == {"7"}
