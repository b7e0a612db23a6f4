"""A hand-made league small enough to check by hand.

All names, ids and scores are made up for the tests.  Rows arrive one
second apart in list order, so list order is delivery order.

- teams: a later re-delivery of team 3 under another code.
- players: an exact repeat, a renamed player (20) and an unknown team (9).
- games: a week spanning New Year (101, 102), a scoreless first delivery
  that beats its scored re-delivery (103), a first delivery with an unknown
  team that must not claim its key (200), and mismatched away ids (202).
- box scores: a tie (game 100), missing stats, a later correction (102),
  players absent from the roster (40, 50) and an unknown game (999).
"""

from __future__ import annotations

from raw_rows import raw_frame

from courtside.sources.raw import RawTables


def league(spark) -> RawTables:
    teams = raw_frame(
        spark,
        "teams",
        [
            {"team_id": 1, "abbreviation": "GSW"},
            {"team_id": 2, "abbreviation": "LAL"},
            {"team_id": 3, "abbreviation": "BOS"},
            {"team_id": 3, "abbreviation": "XXX"},
        ],
    )
    players = raw_frame(
        spark,
        "players",
        [
            {"player_name": "Ann Alpha", "team_id": 1, "player_id": 10, "season": 2017},
            {"player_name": "Ann Alpha", "team_id": 1, "player_id": 10, "season": 2017},
            {"player_name": "Ann Alpha", "team_id": 2, "player_id": 10, "season": 2019},
            {"player_name": "Bob Beta", "team_id": 2, "player_id": 20, "season": 2017},
            {"player_name": "Bo Beta", "team_id": 2, "player_id": 20, "season": 2019},
            {"player_name": "Cy Gamma", "team_id": 3, "player_id": 30, "season": 2017},
            {"player_name": "Cy Gamma", "team_id": 9, "player_id": 30, "season": 2019},
        ],
    )

    def game(gid, date, season, home, ph, away, pa, visitor=None):
        return {
            "game_date_est": date, "game_id": gid, "home_team_id": home,
            "visitor_team_id": away if visitor is None else visitor, "season": season,
            "team_id_home": home, "pts_home": ph, "team_id_away": away, "pts_away": pa,
        }

    games = raw_frame(
        spark,
        "games",
        [
            game(100, "2017-12-30", 2017, 1, 120.0, 2, 100.0),
            game(101, "2017-12-31", 2017, 1, 110.0, 3, 104.0),
            game(102, "2018-01-06", 2017, 2, 100.0, 3, 108.0),
            game(103, "2018-01-07", 2017, 3, None, 1, None),
            game(103, "2018-01-07", 2017, 3, 99.0, 1, 98.0),
            game(200, "2019-11-01", 2019, 9, 90.0, 2, 90.0),
            game(200, "2019-11-01", 2019, 1, 105.0, 2, 115.0),
            game(201, "2019-11-03", 2019, 3, 111.0, 2, 109.0),
            game(202, "2019-11-05", 2019, 2, 118.0, 1, 102.0, visitor=3),
        ],
    )

    def box(gid, team, abbr, city, pid, name, pts, reb, ast):
        return {
            "game_id": gid, "team_id": team, "team_abbreviation": abbr, "team_city": city,
            "player_id": pid, "player_name": name, "pts": pts, "reb": reb, "ast": ast,
            "min": None if pts is None else "30:00",
        }

    details = raw_frame(
        spark,
        "games_details",
        [
            box(100, 1, "GSW", "North", 10, "Ann Alpha", 30.0, 5.0, 5.0),
            box(100, 2, "LAL", "South", 20, "B. Beta", 25.0, 10.0, 5.0),
            box(101, 1, "GSW", "North", 10, "Ann Alpha", 20.0, 5.0, 5.0),
            box(101, 3, "BOS", "East", 30, "Cy Gamma", 15.0, 3.0, 2.0),
            box(102, 3, "BOS", "East", 30, "Cy Gamma", 10.0, None, 4.0),
            box(102, 3, "BOS", "East", 30, "Cy Gamma", 99.0, 9.0, 9.0),
            box(103, 3, "BOS", "East", 40, "Di Delta", 12.0, 1.0, 1.0),
            box(103, 1, "GSW", "North", 10, "Ann Alpha", None, None, None),
            box(999, 1, "GSW", "North", 50, "Ed Epsilon", 50.0, 5.0, 5.0),
            box(200, 2, "LAL", "South", 40, "D. Delta", 22.0, 4.0, 4.0),
        ],
    )
    return RawTables(teams, players, games, details)
