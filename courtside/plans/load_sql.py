"""Plain-SQL statements (DuckDB dialect) of the load results, used to cross-check the jobs.

Each statement reads the raw tables by name (teams, players, games,
games_details) and restates one stored table or load result with window
functions and subqueries instead of the aggregation-based plans of the jobs.
"""

from __future__ import annotations

from courtside.schema import RAW_SCHEMAS


def filled_select(table: str, drop: tuple[str, ...] = ()) -> str:
    """SELECT list that fills nulls by type: numbers 0, text ''."""
    cols = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name in drop:
            continue
        kind = f.dataType.simpleString()
        if kind in ("bigint", "int"):
            cols.append(f"coalesce({f.name}, 0) AS {f.name}")
        elif kind == "double":
            cols.append(f"coalesce({f.name}, 0.0) AS {f.name}")
        elif kind == "string":
            cols.append(f"coalesce({f.name}, '') AS {f.name}")
        else:
            cols.append(f.name)
    return "SELECT " + ", ".join(cols) + f" FROM {table}"


def exact_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


def year_week_sql(expr: str) -> str:
    sunday = f"(({expr}) - CAST(dayofweek({expr}) AS INTEGER))"
    return f"CAST(year({sunday}) * 100 + (dayofyear({sunday}) - 1) // 7 + 1 AS BIGINT)"


def stored_games_ctes(raw_games: str = "games", prefix: str = "") -> str:
    """CTEs ``{prefix}v_games`` (valid filled rows) and ``{prefix}s_games`` (stored games)."""
    return f"""
{prefix}f_games AS ({filled_select("games", ("home_team_id", "visitor_team_id")).replace(" FROM games", f" FROM {raw_games}")}),
{prefix}v_games AS (
  SELECT * FROM {prefix}f_games
  WHERE team_id_home IN (SELECT team_id FROM s_teams) AND team_id_away IN (SELECT team_id FROM s_teams)),
{prefix}s_games AS (
  SELECT * EXCLUDE (rn, ingested_at) REPLACE ({exact_date_sql("game_date_est")} AS game_date_est)
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at) AS rn FROM {prefix}v_games)
  WHERE rn = 1)"""


STORED_CTES = f"""
WITH
f_teams AS ({filled_select("teams")}),
s_teams AS (
  SELECT * EXCLUDE (rn, ingested_at)
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY ingested_at) AS rn FROM f_teams)
  WHERE rn = 1),
f_players AS ({filled_select("players")}),
f_details AS ({filled_select("games_details")}),
roster_names AS (
  SELECT player_id, player_name
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ingested_at) AS rn FROM f_players)
  WHERE rn = 1),
box_names AS (
  SELECT player_id, player_name
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ingested_at, game_id) AS rn FROM f_details)
  WHERE rn = 1),
backfill AS (
  SELECT * FROM box_names WHERE player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)),
s_players AS (SELECT * FROM roster_names UNION ALL SELECT * FROM backfill),
s_player_seasons AS (
  SELECT DISTINCT player_id, team_id, season FROM f_players WHERE team_id IN (SELECT team_id FROM s_teams)),
{stored_games_ctes()},
v_details AS (
  SELECT * FROM f_details
  WHERE game_id IN (SELECT game_id FROM s_games)
    AND player_id IN (SELECT player_id FROM s_players)
    AND team_id IN (SELECT team_id FROM s_teams)),
s_details AS (
  SELECT * EXCLUDE (rn, ingested_at, team_abbreviation, team_city, player_name)
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at) AS rn FROM v_details)
  WHERE rn = 1)
"""

LOAD_TEAMS_SQL = STORED_CTES + "SELECT * FROM s_teams"
LOAD_PLAYERS_SQL = STORED_CTES + "SELECT * FROM s_players"
LOAD_PLAYER_SEASONS_SQL = STORED_CTES + "SELECT * FROM s_player_seasons"
LOAD_GAMES_SQL = STORED_CTES + "SELECT * FROM s_games"
LOAD_GAMES_DETAILS_SQL = STORED_CTES + "SELECT * FROM s_details"
FOREIGN_KEY_FILTER_SQL = STORED_CTES + "SELECT * FROM v_details"
PLAYER_BACKFILL_SQL = STORED_CTES + "SELECT * FROM backfill"
FIRST_BOX_SCORE_NAME_SQL = STORED_CTES + "SELECT * FROM box_names"

NORMALISING_LOAD_SQL = (
    STORED_CTES
    + """
SELECT 'teams' AS table_name, count(*) AS stored_rows FROM s_teams
UNION ALL SELECT 'players', count(*) FROM s_players
UNION ALL SELECT 'player_seasons', count(*) FROM s_player_seasons
UNION ALL SELECT 'games', count(*) FROM s_games
UNION ALL SELECT 'games_details', count(*) FROM s_details"""
)

INSERT_IF_ABSENT_SQL = (
    STORED_CTES.replace("WITH\n", "WITH\nold_games AS (SELECT * FROM games WHERE ingested_at < TIMESTAMPTZ '2017-07-01 00:00:00+00'),\n"
                        "new_games AS (SELECT * FROM games WHERE ingested_at >= TIMESTAMPTZ '2017-07-01 00:00:00+00'),\n", 1)
    + ","
    + stored_games_ctes("old_games", "old_")
    + ","
    + """
fresh AS (SELECT * FROM ("""
    + filled_select("games", ("home_team_id", "visitor_team_id")).replace(" FROM games", " FROM new_games")
    + """) g
  WHERE team_id_home IN (SELECT team_id FROM s_teams) AND team_id_away IN (SELECT team_id FROM s_teams)
    AND game_id NOT IN (SELECT game_id FROM old_s_games))
SELECT * EXCLUDE (rn, ingested_at) REPLACE ("""
    + exact_date_sql("game_date_est")
    + """ AS game_date_est)
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at) AS rn FROM fresh)
WHERE rn = 1"""
)

IMPUTE_BY_TYPE_SQL = filled_select("games")

KEYLESS_STANDINGS_LOAD_SQL = filled_select("ranking")

LOAD_REJECTS_SQL = (
    STORED_CTES
    + """
, r_teams AS (
  SELECT 'teams' AS table_name, CAST(team_id AS VARCHAR) AS row_key, ingested_at,
         CASE WHEN row_number() OVER (PARTITION BY team_id ORDER BY ingested_at) > 1 THEN 'duplicate_key' END AS reason
  FROM f_teams),
r_roster AS (
  SELECT 'player_seasons' AS table_name, player_id || '|' || team_id || '|' || season AS row_key, ingested_at,
         CASE WHEN team_id NOT IN (SELECT team_id FROM s_teams) THEN 'missing_parent'
              WHEN row_number() OVER (PARTITION BY player_id, team_id, season,
                                      team_id IN (SELECT team_id FROM s_teams) ORDER BY ingested_at) > 1
              THEN 'duplicate_key' END AS reason
  FROM f_players),
r_games AS (
  SELECT 'games' AS table_name, CAST(game_id AS VARCHAR) AS row_key, ingested_at,
         CASE WHEN team_id_home NOT IN (SELECT team_id FROM s_teams) OR team_id_away NOT IN (SELECT team_id FROM s_teams)
              THEN 'missing_parent'
              WHEN row_number() OVER (PARTITION BY game_id,
                     team_id_home IN (SELECT team_id FROM s_teams) AND team_id_away IN (SELECT team_id FROM s_teams)
                     ORDER BY ingested_at) > 1
              THEN 'duplicate_key' END AS reason
  FROM f_games),
d_flags AS (
  SELECT *, game_id IN (SELECT game_id FROM s_games) AND player_id IN (SELECT player_id FROM s_players)
            AND team_id IN (SELECT team_id FROM s_teams) AS ok
  FROM f_details),
r_details AS (
  SELECT 'games_details' AS table_name, game_id || '|' || player_id AS row_key, ingested_at,
         CASE WHEN NOT ok THEN 'missing_parent'
              WHEN row_number() OVER (PARTITION BY game_id, player_id, ok ORDER BY ingested_at) > 1
              THEN 'duplicate_key' END AS reason
  FROM d_flags)
SELECT * FROM (
  SELECT * FROM r_teams UNION ALL SELECT * FROM r_roster UNION ALL SELECT * FROM r_games
  UNION ALL SELECT * FROM r_details)
WHERE reason IS NOT NULL"""
)

INCREMENTAL_LOAD_SQL = (
    STORED_CTES.replace(
        "WITH\n",
        "WITH\nold_games AS (SELECT * FROM games WHERE ingested_at < TIMESTAMPTZ '2017-07-01 00:00:00+00'),\n",
        1,
    )
    + ","
    + stored_games_ctes("old_games", "old_")
    + """,
old_f_details AS (SELECT * FROM f_details WHERE ingested_at < TIMESTAMPTZ '2017-07-01 00:00:00+00'),
new_f_details AS (SELECT * FROM f_details WHERE ingested_at >= TIMESTAMPTZ '2017-07-01 00:00:00+00'),
old_players AS (
  SELECT player_id FROM roster_names
  UNION SELECT player_id FROM old_f_details
  WHERE player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)),
old_s_details AS (
  SELECT game_id, player_id FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at) AS rn
    FROM old_f_details
    WHERE game_id IN (SELECT game_id FROM old_s_games) AND player_id IN (SELECT player_id FROM old_players)
      AND team_id IN (SELECT team_id FROM s_teams))
  WHERE rn = 1),
new_s_details AS (
  SELECT game_id, player_id FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at) AS rn
    FROM new_f_details
    WHERE game_id IN (SELECT game_id FROM s_games) AND player_id IN (SELECT player_id FROM s_players)
      AND team_id IN (SELECT team_id FROM s_teams)
      AND (game_id, player_id) NOT IN (SELECT (game_id, player_id) FROM old_s_details))
  WHERE rn = 1)
SELECT 'teams' AS table_name, (SELECT count(*) FROM s_teams) AS stored_rows, 0 AS added_rows
UNION ALL SELECT 'players', (SELECT count(*) FROM s_players),
  (SELECT count(*) FROM s_players WHERE player_id NOT IN (SELECT player_id FROM old_players))
UNION ALL SELECT 'player_seasons', (SELECT count(*) FROM s_player_seasons), 0
UNION ALL SELECT 'games', (SELECT count(*) FROM s_games),
  (SELECT count(*) FROM s_games WHERE game_id NOT IN (SELECT game_id FROM old_s_games))
UNION ALL SELECT 'games_details', (SELECT count(*) FROM old_s_details) + (SELECT count(*) FROM new_s_details),
  (SELECT count(*) FROM new_s_details)"""
)

CSV_ROUND_TRIP_SQL = "SELECT * FROM games_details"

FREQUENT_PLAYERS_SQL = (
    STORED_CTES
    + """SELECT player_id, count(*) AS est_rows FROM s_details GROUP BY player_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM s_details)"""
)
