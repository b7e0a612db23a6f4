"""Plain-SQL statements (DuckDB dialect) of the history reports, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import STORED_CTES, exact_date_sql, year_week_sql

PLAYER_GAME_LOG_SQL = (
    STORED_CTES
    + """
SELECT d.player_id, d.game_id, p.player_name, g.season, g.game_date_est AS game_date,
       CASE d.team_id WHEN g.team_id_home THEN 'home' WHEN g.team_id_away THEN 'away' END AS venue,
       (SELECT abbreviation FROM s_teams t
        WHERE t.team_id = CASE d.team_id WHEN g.team_id_home THEN g.team_id_away WHEN g.team_id_away THEN g.team_id_home END
       ) AS opponent_code,
       d.* EXCLUDE (player_id, game_id)
FROM s_details d JOIN s_games g USING (game_id) JOIN s_players p ON p.player_id = d.player_id"""
)

PLAYER_STINTS_SQL = (
    STORED_CTES
    + """
, starts AS (
  SELECT * FROM s_player_seasons a
  WHERE season <> 0 AND NOT EXISTS (
    SELECT 1 FROM s_player_seasons b
    WHERE b.player_id = a.player_id AND b.team_id = a.team_id AND b.season = a.season - 1 AND b.season <> 0)),
ends AS (
  SELECT * FROM s_player_seasons a
  WHERE season <> 0 AND NOT EXISTS (
    SELECT 1 FROM s_player_seasons b
    WHERE b.player_id = a.player_id AND b.team_id = a.team_id AND b.season = a.season + 1 AND b.season <> 0)),
runs AS (
  SELECT s.player_id, s.team_id, s.season AS first_season, min(e.season) AS last_season
  FROM starts s JOIN ends e ON s.player_id = e.player_id AND s.team_id = e.team_id AND e.season >= s.season
  GROUP BY ALL)
SELECT player_id, team_id, first_season, last_season, last_season - first_season + 1 AS seasons, player_name
FROM runs JOIN s_players USING (player_id)"""
)

PLAYER_WITH_WITHOUT_SQL = (
    STORED_CTES
    + """
, sides AS (
  SELECT game_id, season, team_id_home AS team_id, pts_home - pts_away AS margin FROM s_games
  UNION ALL
  SELECT game_id, season, team_id_away, pts_away - pts_home FROM s_games),
played AS (SELECT game_id, team_id, player_id FROM s_details WHERE min <> ''),
squads AS (SELECT DISTINCT s.season, s.team_id, p.player_id FROM played p JOIN sides s USING (game_id, team_id)),
every AS (
  SELECT q.season, q.team_id, q.player_id, s.margin, p.game_id IS NOT NULL AS present
  FROM squads q JOIN sides s USING (season, team_id)
  LEFT JOIN played p ON p.game_id = s.game_id AND p.team_id = q.team_id AND p.player_id = q.player_id)
SELECT season, team_id, player_id,
       count(*) FILTER (present) AS games_with, count(*) FILTER (present AND margin > 0) AS wins_with,
       avg(margin) FILTER (present) AS mean_margin_with,
       count(*) FILTER (NOT present) AS games_without, count(*) FILTER (NOT present AND margin > 0) AS wins_without,
       avg(margin) FILTER (NOT present) AS mean_margin_without
FROM every GROUP BY ALL"""
)

PREGAME_STANDINGS_SQL = (
    STORED_CTES
    + """
, snapshots AS (
  SELECT team_id, season_id - 20000 AS season, standingsdate, max(w) AS w, max(l) AS l FROM ranking GROUP BY ALL)
SELECT g.game_id, g.season, g.game_date_est AS game_date,
       h.standingsdate AS home_as_of, h.w AS home_w, h.l AS home_l,
       a.standingsdate AS away_as_of, a.w AS away_w, a.l AS away_l
FROM s_games g
ASOF LEFT JOIN snapshots h ON h.team_id = g.team_id_home AND h.season = g.season AND g.game_date_est > h.standingsdate
ASOF LEFT JOIN snapshots a ON a.team_id = g.team_id_away AND a.season = g.season AND g.game_date_est > a.standingsdate
WHERE g.game_date_est IS NOT NULL"""
)


def _leaders(name: str, rows: str) -> str:
    return f"""
{name} AS (
  SELECT season, season_week, player_id, productivity
  FROM (SELECT *, rank() OVER (PARTITION BY season, season_week ORDER BY productivity DESC) AS place
        FROM (SELECT season, season_week, player_id, sum(pts + reb + ast) AS productivity FROM {rows} GROUP BY ALL))
  WHERE place = 1)"""


LEADER_RESTATEMENTS_SQL = (
    STORED_CTES
    + f"""
, first_games AS (
  SELECT game_id, arg_min(season, ingested_at) AS season, min(ingested_at) AS game_at,
         arg_min(game_date_est, ingested_at) AS day_text
  FROM v_games GROUP BY game_id),
dated AS (
  SELECT game_id, season, game_at, {exact_date_sql("day_text")} AS day FROM first_games),
first_details AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY ingested_at) AS rn FROM v_details)
  WHERE rn = 1),
all_rows AS (
  SELECT season, {year_week_sql("day")} AS season_week, player_id, pts, reb, ast,
         greatest(game_at, ingested_at) AT TIME ZONE 'UTC'
           < CAST(day - CAST(dayofweek(day) AS INTEGER) + 9 AS TIMESTAMP) AS in_time
  FROM first_details JOIN dated USING (game_id) WHERE day IS NOT NULL),
known_rows AS (SELECT * FROM all_rows WHERE in_time),
{_leaders("published", "known_rows")},
{_leaders("final", "all_rows")}
SELECT season, season_week, player_id, player_name,
       published.productivity AS published_productivity, final.productivity AS final_productivity
FROM published FULL JOIN final USING (season, season_week, player_id) JOIN s_players USING (player_id)
WHERE published.productivity IS DISTINCT FROM final.productivity"""
)
