"""Plain-SQL statements (DuckDB dialect) of the record tables, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import STORED_CTES

_SIDES = """
, sides AS (
  SELECT game_id, season, game_date_est, 'home' AS venue, team_id_home AS team_id, pts_home AS scored, pts_away AS conceded
  FROM s_games
  UNION ALL
  SELECT game_id, season, game_date_est, 'away', team_id_away, pts_away, pts_home FROM s_games)
"""

TEAM_SEASON_RECORDS_SQL = (
    STORED_CTES
    + _SIDES
    + """, rec AS (
  SELECT season, team_id, count(*) AS games,
         count(*) FILTER (WHERE scored > conceded) AS wins, count(*) FILTER (WHERE scored < conceded) AS losses,
         count(*) FILTER (WHERE scored > conceded AND venue = 'home') AS home_wins,
         count(*) FILTER (WHERE scored < conceded AND venue = 'home') AS home_losses,
         count(*) FILTER (WHERE scored > conceded AND venue = 'away') AS away_wins,
         count(*) FILTER (WHERE scored < conceded AND venue = 'away') AS away_losses
  FROM sides GROUP BY season, team_id)
SELECT *, wins / nullif(wins + losses, 0) AS win_pct FROM rec"""
)

HEAD_TO_HEAD_RECORDS_SQL = (
    STORED_CTES
    + """, pairs AS (
  SELECT season, least(team_id_home, team_id_away) AS team_a, greatest(team_id_home, team_id_away) AS team_b,
         CASE WHEN team_id_home < team_id_away THEN pts_home ELSE pts_away END AS a_pts,
         CASE WHEN team_id_home < team_id_away THEN pts_away ELSE pts_home END AS b_pts
  FROM s_games WHERE team_id_home <> team_id_away)
SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_pts > b_pts) AS a_wins,
       count(*) FILTER (WHERE b_pts > a_pts) AS b_wins, sum(a_pts) AS a_points, sum(b_pts) AS b_points
FROM pairs GROUP BY season, team_a, team_b"""
)

RECENT_FORM_SQL = (
    STORED_CTES
    + _SIDES
    + """SELECT game_id, team_id,
       count(*) OVER w AS prior_games,
       coalesce(sum(CASE WHEN scored > conceded THEN 1 ELSE 0 END) OVER w, 0) AS prior_wins,
       avg(scored) OVER w AS prior_mean_scored, avg(conceded) OVER w AS prior_mean_conceded
FROM sides WHERE game_date_est IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY game_date_est, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""
)

LATEST_STANDINGS_SQL = """SELECT DISTINCT * EXCLUDE (rn) FROM (
  SELECT *, rank() OVER (PARTITION BY team_id, season_id ORDER BY standingsdate DESC) AS rn FROM ranking)
WHERE rn = 1"""

MULTI_TEAM_PLAYERS_SQL = (
    STORED_CTES
    + """SELECT player_id, season, count(DISTINCT team_id) AS teams, list_sort(list(DISTINCT team_id)) AS team_ids
FROM s_player_seasons GROUP BY player_id, season HAVING count(DISTINCT team_id) >= 2"""
)

TEAM_SEASON_BOX_TOTALS_SQL = (
    STORED_CTES
    + """SELECT g.season, d.team_id, count(DISTINCT d.game_id) AS games, sum(d.pts) AS pts, sum(d.reb) AS reb,
       sum(d.ast) AS ast, sum(d.fgm) AS fgm, sum(d.fga) AS fga, sum(d.fgm) / nullif(sum(d.fga), 0) AS fg_pct
FROM s_details d JOIN s_games g USING (game_id) GROUP BY g.season, d.team_id"""
)

SCORE_CONSISTENCY_SQL = (
    STORED_CTES
    + _SIDES
    + """, box AS (SELECT game_id, team_id, sum(pts) AS box_pts, count(*) AS box_rows FROM s_details GROUP BY ALL),
j AS (
  SELECT s.game_id, s.venue AS side, s.scored AS game_pts, coalesce(b.box_pts, 0.0) AS box_pts,
         coalesce(b.box_rows, 0) AS box_rows
  FROM sides s LEFT JOIN box b ON s.game_id = b.game_id AND s.team_id = b.team_id)
SELECT * FROM j WHERE box_pts <> game_pts"""
)

PYTHAGOREAN_EXPONENT_FIT_SQL = (
    STORED_CTES
    + _SIDES
    + """, ts AS (
  SELECT season, team_id, avg(scored) AS pf, avg(conceded) AS pa,
         count(*) FILTER (WHERE scored > conceded) AS wins, count(*) FILTER (WHERE scored < conceded) AS losses
  FROM sides GROUP BY season, team_id),
used AS (SELECT pf, pa, wins / (wins + losses) AS w FROM ts WHERE wins + losses > 0 AND pf + pa <> 0),
grid AS (SELECT step FROM range(100, 3001) t(step)),
sse AS (
  SELECT step, sum(pow(pow(pf, step / 100.0) / (pow(pf, step / 100.0) + pow(pa, step / 100.0)) - w, 2)) AS sse,
         count(*) AS n
  FROM used, grid GROUP BY step)
SELECT step / 100.0 AS exponent, sqrt(sse / n) AS rmse, n AS team_seasons
FROM sse ORDER BY sse, step LIMIT 1"""
)

STANDINGS_VS_RECORDS_SQL = (
    STORED_CTES
    + _SIDES
    + """, rec AS (
  SELECT season, team_id, count(*) FILTER (WHERE scored > conceded) AS record_wins,
         count(*) FILTER (WHERE scored < conceded) AS record_losses
  FROM sides GROUP BY season, team_id),
snap AS (
  SELECT DISTINCT team_id, season_id - 20000 AS season, w AS standings_wins, l AS standings_losses FROM (
    SELECT *, rank() OVER (PARTITION BY team_id, season_id ORDER BY standingsdate DESC) AS rk
    FROM ranking WHERE season_id BETWEEN 20000 AND 29999)
  WHERE rk = 1)
SELECT coalesce(s.season, r.season) AS season, coalesce(s.team_id, r.team_id) AS team_id,
       s.standings_wins, s.standings_losses, r.record_wins, r.record_losses,
       coalesce(s.standings_wins IS NOT NULL AND r.record_wins IS NOT NULL
                AND s.standings_wins = r.record_wins
                AND s.standings_losses IS NOT DISTINCT FROM r.record_losses, false) AS agrees
FROM snap s FULL JOIN rec r ON s.season = r.season AND s.team_id = r.team_id"""
)

TEAM_STREAKS_SQL = (
    STORED_CTES
    + _SIDES
    + """, r AS (
  SELECT season, team_id, game_date_est, game_id,
         CASE WHEN scored > conceded THEN 'W' WHEN scored < conceded THEN 'L' ELSE 'T' END AS result
  FROM sides WHERE game_date_est IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_date_est, game_id)
          - row_number() OVER (PARTITION BY team_id, season, result ORDER BY game_date_est, game_id) AS island
  FROM r),
runs AS (SELECT season, team_id, result, island, count(*) AS length FROM n GROUP BY ALL)
SELECT season, team_id, sum(length) AS games,
       coalesce(max(length) FILTER (WHERE result = 'W'), 0) AS longest_win_streak,
       coalesce(max(length) FILTER (WHERE result = 'L'), 0) AS longest_loss_streak
FROM runs GROUP BY season, team_id"""
)
