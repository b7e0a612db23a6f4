"""Plain-SQL statements (DuckDB dialect) of the leader reports, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import STORED_CTES, year_week_sql

_WEEKLY = f"""
, weekly AS (
  SELECT g.season, {year_week_sql("g.game_date_est")} AS season_week, d.player_id,
         sum(d.pts + d.reb + d.ast) AS productivity, count(*) AS box_scores
  FROM s_details d JOIN s_games g USING (game_id)
  GROUP BY ALL),
ranked AS (
  SELECT w.*, rank() OVER (PARTITION BY season, season_week ORDER BY productivity DESC) AS prod_rank
  FROM weekly w)
"""

YEAR_WEEK_SQL = (
    STORED_CTES
    + f"SELECT DISTINCT game_date_est AS game_date, {year_week_sql('game_date_est')} AS season_week "
    + "FROM s_games WHERE game_date_est IS NOT NULL"
)

WEEKLY_PRODUCTIVITY_SQL = STORED_CTES + _WEEKLY + "SELECT season, season_week, player_id, productivity, box_scores FROM weekly"

WEEKLY_LEADERS_ALL_SEASONS_SQL = (
    STORED_CTES
    + _WEEKLY
    + """SELECT r.season, r.season_week, r.player_id, p.player_name, r.productivity
FROM ranked r JOIN s_players p USING (player_id) WHERE prod_rank = 1"""
)

WEEKLY_LEADERS_SQL = (
    STORED_CTES
    + _WEEKLY
    + """SELECT r.season_week, r.player_id, p.player_name, r.productivity
FROM ranked r JOIN s_players p USING (player_id) WHERE prod_rank = 1 AND season = 2020"""
)

WEEKLY_TOP_K_SQL = (
    STORED_CTES
    + _WEEKLY
    + """SELECT r.season, r.season_week, r.player_id, p.player_name, r.productivity, r.prod_rank
FROM ranked r JOIN s_players p USING (player_id) WHERE prod_rank <= 5"""
)

SEASON_TOP_PLAYERS_SQL = (
    STORED_CTES
    + """
, totals AS (
  SELECT g.season, d.player_id, sum(d.pts + d.reb + d.ast) AS productivity, count(*) AS box_scores
  FROM s_details d JOIN s_games g USING (game_id) GROUP BY ALL),
ranked AS (
  SELECT t.*, rank() OVER (PARTITION BY season ORDER BY productivity DESC) AS prod_rank FROM totals t)
SELECT r.season, r.player_id, p.player_name, r.productivity, r.box_scores, r.prod_rank
FROM ranked r JOIN s_players p USING (player_id) WHERE prod_rank <= 10"""
)

TEAM_WEEKLY_LEADERS_SQL = (
    STORED_CTES
    + f"""
, totals AS (
  SELECT g.season, {year_week_sql("g.game_date_est")} AS season_week, d.team_id, d.player_id,
         sum(d.pts + d.reb + d.ast) AS productivity
  FROM s_details d JOIN s_games g USING (game_id) GROUP BY ALL),
best AS (
  SELECT season, season_week, team_id, max(productivity) AS top FROM totals GROUP BY ALL)
SELECT t.season, t.season_week, t.team_id, t.player_id, p.player_name, t.productivity
FROM totals t
JOIN best b ON t.season = b.season AND t.season_week IS NOT DISTINCT FROM b.season_week
           AND t.team_id = b.team_id AND t.productivity = b.top
JOIN s_players p USING (player_id)"""
)

PLAYER_SEASON_TOTALS_SQL = (
    STORED_CTES
    + """
, totals AS (
  SELECT g.season, d.player_id, count(*) AS box_scores, count(*) FILTER (WHERE d.min <> '') AS played,
         sum(d.pts) AS pts, sum(d.reb) AS reb, sum(d.ast) AS ast
  FROM s_details d JOIN s_games g USING (game_id) GROUP BY ALL)
SELECT t.season, t.player_id, p.player_name, t.box_scores, t.played, t.pts, t.reb, t.ast,
       t.pts / nullif(t.played, 0) AS pts_per_game, t.reb / nullif(t.played, 0) AS reb_per_game,
       t.ast / nullif(t.played, 0) AS ast_per_game
FROM totals t JOIN s_players p USING (player_id)"""
)
