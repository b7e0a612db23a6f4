"""Reports on a few made-up rows, against numbers worked out by hand."""

import pytest
from league_fixture import league
from raw_rows import raw_frame

from courtside.plans import leaders, quality, records
from courtside.plans.load import StoredTables
from courtside.sources.raw import RawTables

# Mean home and away points of season 2019: 105, 111, 118 and 115, 109, 102.
HOME, AWAY = 334 / 3, 326 / 3


@pytest.fixture(scope="module")
def stored(spark):
    return StoredTables.from_raw(league(spark))


def rows_of(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()))


def test_head_to_head_counts_both_venues(stored):
    found = records.head_to_head_records(stored.games)
    assert rows_of(found, "season", "team_a", "team_b", "games", "a_wins", "b_wins", "a_points", "b_points") == [
        (2017, 1, 2, 1, 1, 0, 120.0, 100.0),
        (2017, 1, 3, 2, 1, 0, 110.0, 104.0),
        (2017, 2, 3, 1, 0, 1, 100.0, 108.0),
        (2019, 1, 2, 2, 0, 2, 207.0, 233.0),
        (2019, 2, 3, 1, 0, 1, 109.0, 111.0),
    ]


def test_recent_form_looks_at_the_games_before(stored):
    found = records.recent_form(stored.games, window_games=2).where("team_id = 1")
    assert rows_of(found, "game_id", "prior_games", "prior_wins", "prior_mean_scored") == [
        (100, 0, 0, None),
        (101, 1, 1, 120.0),
        (103, 2, 2, 115.0),
        (200, 2, 1, 55.0),
        (202, 2, 0, 52.5),
    ]


def test_players_with_several_teams_in_one_season(spark):
    rows = [(10, 2, 2017), (10, 1, 2017), (20, 2, 2017), (20, 3, 2019), (20, 2, 2019), (20, 1, 2019)]
    found = records.multi_team_players(spark.createDataFrame(rows, "player_id long, team_id long, season long"))
    assert rows_of(found, "player_id", "season", "teams", "team_ids") == [(10, 2017, 2, [1, 2]), (20, 2019, 3, [1, 2, 3])]


def test_scores_that_players_do_not_add_up_to(stored):
    found = records.score_consistency(stored).where("game_id IN (100, 102, 103)")
    assert rows_of(found, "game_id", "side", "game_pts", "box_pts", "box_rows") == [
        (100, "away", 100.0, 25.0, 1),
        (100, "home", 120.0, 30.0, 1),
        (102, "away", 108.0, 10.0, 1),
        (102, "home", 100.0, 0.0, 0),
        (103, "home", 0.0, 12.0, 1),
    ]


def test_player_totals_count_played_games_only_in_means(stored):
    found = leaders.player_season_totals(stored)
    assert rows_of(found, "season", "player_id", "box_scores", "played", "pts", "reb", "ast", "pts_per_game") == [
        (2017, 10, 3, 2, 50.0, 10.0, 10.0, 25.0),
        (2017, 20, 1, 1, 25.0, 10.0, 5.0, 25.0),
        (2017, 30, 2, 2, 25.0, 3.0, 6.0, 12.5),
        (2017, 40, 1, 1, 12.0, 1.0, 1.0, 12.0),
        (2019, 40, 1, 1, 22.0, 4.0, 4.0, 22.0),
    ]


def test_late_rows_are_counted_from_the_day_of_the_game(spark):
    raw = league(spark)
    games = [{"game_id": 1, "game_date_est": "2021-06-30", "season": 2020}, {"game_id": 2, "game_date_est": "2021-06-20", "season": 2020}]
    details = raw_frame(spark, "games_details", [{"game_id": 2, "player_id": 10}, {"game_id": 2, "player_id": 20}])
    found = quality.late_arrival_report(RawTables(raw.teams, raw.players, raw_frame(spark, "games", games), details))
    assert rows_of(found, "table_name", "season", "rows", "late_rows", "max_delay_days") == [
        ("games", 2020, 2, 1, 11),
        ("games_details", 2020, 2, 2, 11),
    ]
