"""Plain-SQL statements (DuckDB dialect) of the raw-delivery checks, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import exact_date_sql


def _dupes(table: str, key: list[str]) -> str:
    key_text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
    keys = ", ".join(key)
    return f"""SELECT '{table}' AS table_name, {key_text} AS row_key, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {keys} HAVING sum(n) > 1"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dupes("teams", ["team_id"]),
        _dupes("players", ["player_id", "team_id", "season"]),
        _dupes("games", ["game_id"]),
        _dupes("games_details", ["game_id", "player_id"]),
    ]
)

FK_VIOLATION_COUNTS_SQL = """
SELECT 'players.team_id' AS reference,
       count(*) FILTER (WHERE coalesce(team_id, 0) NOT IN (SELECT team_id FROM teams)) AS violations, count(*) AS rows
FROM players
UNION ALL SELECT 'games.team_id_home',
       count(*) FILTER (WHERE coalesce(team_id_home, 0) NOT IN (SELECT team_id FROM teams)), count(*) FROM games
UNION ALL SELECT 'games.team_id_away',
       count(*) FILTER (WHERE coalesce(team_id_away, 0) NOT IN (SELECT team_id FROM teams)), count(*) FROM games
UNION ALL SELECT 'games_details.game_id',
       count(*) FILTER (WHERE coalesce(game_id, 0) NOT IN (SELECT game_id FROM games)), count(*) FROM games_details
UNION ALL SELECT 'games_details.player_id',
       count(*) FILTER (WHERE coalesce(player_id, 0) NOT IN (SELECT player_id FROM players)), count(*) FROM games_details
UNION ALL SELECT 'games_details.team_id',
       count(*) FILTER (WHERE coalesce(team_id, 0) NOT IN (SELECT team_id FROM teams)), count(*) FROM games_details
"""

PLAYER_NAME_CONFLICTS_SQL = """
WITH names AS (
  SELECT DISTINCT player_id, player_name FROM (
    SELECT player_id, player_name FROM players UNION ALL SELECT player_id, player_name FROM games_details)
  WHERE player_name IS NOT NULL)
SELECT player_id, count(*) AS exact_names,
       count(DISTINCT nfc_normalize(lower(trim(player_name, ' ')))) AS folded_names
FROM names GROUP BY player_id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH usable AS (
  SELECT game_id, ingested_at, {exact_date_sql("game_date_est")} AS game_date, season FROM games),
cal AS (
  SELECT game_id, game_date, season FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at) AS rn
    FROM usable WHERE game_date IS NOT NULL AND season IS NOT NULL) WHERE rn = 1),
timed AS (
  SELECT 'games' AS table_name, c.season, date_diff('day', c.game_date, CAST(timezone('UTC', r.ingested_at) AS DATE)) AS d
  FROM games r JOIN cal c USING (game_id)
  UNION ALL
  SELECT 'games_details', c.season, date_diff('day', c.game_date, CAST(timezone('UTC', r.ingested_at) AS DATE))
  FROM games_details r JOIN cal c USING (game_id))
SELECT table_name, season, count(*) AS rows, count(*) FILTER (WHERE d > 7) AS late_rows, max(d) AS max_delay_days
FROM timed GROUP BY table_name, season
"""

DATE_PARSING_SQL = f"""
SELECT DISTINCT game_date_est, {exact_date_sql("game_date_est")} AS game_date
FROM games WHERE game_date_est IS NOT NULL
"""
