import pytest
from league_fixture import league

from courtside.plans.profiling import away_id_mismatch_count, head_rows, value_counts
from courtside.plans.quality import (
    duplicate_key_report,
    fk_violation_counts,
    player_name_conflicts,
    raw_schema_check,
)
from courtside.schema import REQUIRED_COLUMNS


@pytest.fixture(scope="module")
def raw(spark):
    return league(spark)


def test_duplicate_keys(raw):
    got = {(r.table_name, r.row_key): (r.rows, r.distinct_rows) for r in duplicate_key_report(raw).collect()}
    assert got == {
        ("teams", "3"): (2, 2),
        ("players", "10|1|2017"): (2, 2),
        ("games", "103"): (2, 2),
        ("games", "200"): (2, 2),
        ("games_details", "102|30"): (2, 2),
    }


def test_orphan_counts(raw):
    got = {r.reference: (r.violations, r.rows) for r in fk_violation_counts(raw).collect()}
    assert got == {
        "players.team_id": (1, 7),
        "games.team_id_home": (1, 9),
        "games.team_id_away": (0, 9),
        "games_details.game_id": (1, 10),
        "games_details.player_id": (3, 10),
        "games_details.team_id": (0, 10),
    }


def test_name_conflicts_count_exact_and_folded_names(raw):
    got = {r.player_id: (r.exact_names, r.folded_names) for r in player_name_conflicts(raw).collect()}
    # 20: "Bob Beta", "Bo Beta", "B. Beta"; 40: "Di Delta", "D. Delta".
    assert got == {20: (3, 3), 40: (2, 2)}


def test_mismatch_and_first_rows(raw):
    assert tuple(away_id_mismatch_count(raw.games).first()) == (1, 9)
    rows = head_rows(raw.games).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [r.game_id for r in rows] == [100, 101, 102, 103, 103]


def test_value_counts_order(spark, raw):
    got = value_counts({"teams.team_id": raw.teams.select("team_id")}).collect()
    assert [(r.value, r["count"], r.position) for r in got] == [(3, 2, 1), (1, 1, 2), (2, 1, 3)]


def test_schema_check_flags_missing_and_mistyped(spark, raw):
    tables = {t: raw.table(t) for t in REQUIRED_COLUMNS}
    tables["teams"] = raw.teams.selectExpr("CAST(team_id AS STRING) AS TEAM_ID", "ingested_at")
    rows = {(r.table_name, r.column_name): (r.found_type, r.ok) for r in raw_schema_check(spark, tables).collect()}
    assert rows[("teams", "team_id")] == ("string", False)
    assert rows[("teams", "abbreviation")] == (None, False)
    assert rows[("games", "pts_home")] == ("double", True)


def test_team_streaks_on_the_fixture(raw):
    from courtside.plans.load import StoredTables
    from courtside.plans.records import team_streaks

    got = {(r.season, r.team_id): (r.games, r.longest_win_streak, r.longest_loss_streak)
           for r in team_streaks(StoredTables.from_raw(raw).games).collect()}
    # Team 1 in 2017: win, win, then a filled 0-0 tie; team 3: loss, win, tie.
    assert got[(2017, 1)] == (3, 2, 0)
    assert got[(2017, 3)] == (3, 1, 1)


def test_rows_that_differ_in_their_nulls_are_distinct(spark):
    from raw_rows import T0, raw_frame

    from courtside.plans.quality import duplicate_keys

    same = {"team_id": None, "ingested_at": T0}
    teams = [same | {"nickname": "A"}, same | {"city": "A"}, same | {"city": "A"}, {"team_id": 2}]
    found = duplicate_keys("teams", raw_frame(spark, "teams", teams), ["team_id"]).collect()
    assert [tuple(r) for r in found] == [("teams", "", 3, 2)]
