"""Loads from CSV folders and loads in arrivals, on the hand-made league."""

import datetime as dt

import pytest
from league_fixture import league
from pyspark.sql import functions as F
from raw_rows import T0, raw_frame

from courtside.plans.arrivals import csv_folder_load, held_box_scores, load_arrival
from courtside.plans.load import STORED_SCHEMAS, league_store, normalising_load
from courtside.schema import RAW_SCHEMAS
from courtside.session import new_run_dir
from courtside.sources.csv import read_csv_filled, write_csv
from courtside.sources.raw import RawTables

TABLES = ("teams", "players", "games", "games_details")


@pytest.fixture(scope="module")
def raw(spark):
    return league(spark)


def same_tables(spark, one: str, other: str) -> bool:
    stores = [league_store(spark, target) for target in (one, other)]
    for table, schema in STORED_SCHEMAS.items():
        a, b = (store.read(table, schema) for store in stores)
        if a.exceptAll(b).count() or b.exceptAll(a).count():
            return False
    return True


def test_csv_folder_gives_the_same_tables(spark, raw):
    folder, from_csv, direct = (new_run_dir(spark, name) for name in ("csv", "from-csv", "direct"))
    for table in TABLES:
        write_csv(raw.table(table), f"{folder}/{table}", null="NA")
    first = csv_folder_load(spark, folder, from_csv).collect()
    normalising_load(spark, raw, direct)
    assert {r.table_name: r.stored_rows for r in first}["games"] == 7
    assert same_tables(spark, from_csv, direct)
    assert not any(r.added_rows for r in csv_folder_load(spark, folder, from_csv).collect())


def test_csv_scan_fills_null_words_and_dates(spark):
    # Made-up rows: null words, an impossible date, and texts that only look like null words.
    rows = [
        {"game_id": 1, "game_date_est": "2020-02-30", "game_status_text": "N/A", "pts_home": None},
        {"game_id": 2, "game_date_est": "2020-02-29", "game_status_text": " NA, \n\"late\"", "pts_home": 0.1},
        {"game_id": 3, "game_date_est": None, "game_status_text": "na", "pts_home": 7.0},
    ]
    path = new_run_dir(spark, "csv")
    write_csv(raw_frame(spark, "games", rows), path, null="NA")
    fill = dt.date(2022, 7, 1)
    found = read_csv_filled(spark, path, RAW_SCHEMAS["games"], ["game_date_est"], fill)
    got = [tuple(r) for r in found.orderBy("game_id").select("game_date_est", "game_status_text", "pts_home").collect()]
    assert got == [(fill, "", 0.0), (dt.date(2020, 2, 29), ' NA, \n"late"', 0.1), (fill, "na", 7.0)]
    assert found.where(" OR ".join(f"{c} IS NULL" for c in found.columns)).count() == 0


def test_early_box_scores_wait_for_their_game(spark, raw):
    # Games 200 to 202 arrive second; the box score of game 200 came first, and is corrected later.
    correction = raw.games_details.where("game_id = 200").withColumn("pts", F.lit(1.0))
    correction = correction.withColumn("ingested_at", F.lit(T0 + dt.timedelta(days=1)))
    early = RawTables(raw.teams, raw.players, raw.games.where("game_id < 200"), raw.games_details)
    late = RawTables(raw.teams, raw.players, raw.games.where("game_id >= 200"), correction)
    target, whole = new_run_dir(spark, "arrivals"), new_run_dir(spark, "whole")
    assert load_arrival(spark, early, target).count() == 0
    assert sorted(r.game_id for r in held_box_scores(league_store(spark, target)).collect()) == [200, 999]
    recovered = load_arrival(spark, late, target).collect()
    assert [(r.game_id, r.player_id, r.pts) for r in recovered] == [(200, 40, 22.0)]
    assert [r.game_id for r in held_box_scores(league_store(spark, target)).collect()] == [999]
    assert load_arrival(spark, late, target).count() == 0
    normalising_load(spark, RawTables(raw.teams, raw.players, raw.games, raw.games_details.unionByName(correction)), whole)
    assert same_tables(spark, target, whole)
