"""Plain-SQL statements (DuckDB dialect) of the arrival loads, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import STORED_CTES
from courtside.schema import LOAD_ORDER, STORED_SCHEMAS

QUARANTINE_REPLAY_SQL = (
    STORED_CTES
    + """
, late_games AS (
  SELECT game_id FROM v_games GROUP BY game_id HAVING min(ingested_at) >= TIMESTAMPTZ '2017-07-01 00:00:00+00')
SELECT game_id, player_id, team_id, pts, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at) AS rn FROM v_details)
WHERE rn = 1 AND ingested_at < TIMESTAMPTZ '2017-07-01 00:00:00+00' AND game_id IN (SELECT game_id FROM late_games)"""
)


_POINTS = {"games": "sum(pts_home + pts_away)", "games_details": "sum(pts)"}


def _sums(table: str) -> str:
    texts = [f.name for f in STORED_SCHEMAS[table].fields if f.dataType.simpleString() == "string"]
    length = " + ".join(f"coalesce(sum(length({c})), 0)" for c in texts) or "0"
    rows = "s_details" if table == "games_details" else f"s_{table}"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS stored_rows, CAST({_POINTS.get(table, 'NULL')} AS DOUBLE) AS points, "
        f"CAST({length} AS BIGINT) AS text_length FROM {rows}"
    )


# The load of files in which the newest rows stand first, where no raw text is itself a null token.
NEWEST_FIRST_SQL = STORED_CTES.replace("ORDER BY ingested_at", "ORDER BY ingested_at DESC") + "\nUNION ALL\n".join(map(_sums, LOAD_ORDER))
