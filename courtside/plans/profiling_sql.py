"""Plain-SQL statements (DuckDB dialect) of the raw profiles, used to cross-check the jobs."""

from __future__ import annotations

from courtside.schema import RAW_SCHEMAS


def _profile(table: str) -> str:
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) AS row_count, count({f.name}) AS non_null FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in RAW_SCHEMAS)

VALUE_COUNTS_SQL = """
WITH c AS (
  SELECT 'teams.team_id' AS column_name, team_id AS value, count(*) AS count FROM teams
  WHERE team_id IS NOT NULL GROUP BY team_id
  UNION ALL
  SELECT 'ranking.season_id', season_id, count(*) FROM ranking WHERE season_id IS NOT NULL GROUP BY season_id)
SELECT column_name, value, count,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS position
FROM c
"""

AWAY_ID_MISMATCH_COUNT_SQL = """
SELECT count(*) FILTER (WHERE coalesce(visitor_team_id, 0) <> coalesce(team_id_away, 0)) AS mismatches,
       count(*) AS rows
FROM games
"""

PLAYER_LOOKUP_SQL = """
SELECT * FROM players
WHERE player_id IN (SELECT DISTINCT player_id FROM players ORDER BY player_id LIMIT 2)
"""

GAME_BOX_SCORE_LOOKUP_SQL = """
SELECT * FROM games_details WHERE game_id = (SELECT min(game_id) FROM games)
"""

HEAD_ROWS_SQL = """
SELECT *, row_number() OVER (ORDER BY ingested_at, game_id) AS position
FROM games ORDER BY ingested_at, game_id LIMIT 5
"""
