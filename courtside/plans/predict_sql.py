"""Plain-SQL statements (DuckDB dialect) of the prediction tables, used to cross-check the jobs."""

from __future__ import annotations

from courtside.plans.load_sql import STORED_CTES

_PROFILES = """
, hp AS (
  SELECT g.season, upper(t.abbreviation) AS team_code, avg(g.pts_home) AS h_off, avg(g.pts_away) AS h_def,
         count(*) AS home_games
  FROM s_games g JOIN s_teams t ON g.team_id_home = t.team_id GROUP BY ALL),
ap AS (
  SELECT g.season, upper(t.abbreviation) AS team_code, avg(g.pts_away) AS a_off, avg(g.pts_home) AS a_def,
         count(*) AS away_games
  FROM s_games g JOIN s_teams t ON g.team_id_away = t.team_id GROUP BY ALL),
lb AS (
  SELECT season, avg(pts_home) AS lh, avg(pts_away) AS la, count(*) AS games FROM s_games GROUP BY season),
prof AS (
  SELECT coalesce(hp.season, ap.season) AS season, coalesce(hp.team_code, ap.team_code) AS team_code,
         h_off, h_def, a_off, a_def
  FROM hp FULL JOIN ap ON hp.season = ap.season AND hp.team_code = ap.team_code)
"""


def _pyth(x: str, y: str) -> str:
    return f"(pow({x}, 14) / nullif(pow({x}, 14) + pow({y}, 14), 0))"


def _predict_select(req: str) -> str:
    """Columns home_win_prob, home_pts, away_pts for a relation with hs, hc, as_, ac."""
    hp_, ap_ = _pyth("h.h_off", "h.h_def"), _pyth("a.a_off", "a.a_def")
    return f"""
  ({hp_} - {hp_} * {ap_}) / nullif({hp_} + {ap_} - 2 * {hp_} * {ap_}, 0) AS home_win_prob,
  (bh.lh + ba.lh) / 2 * (h.h_off / nullif(bh.lh, 0)) * (a.a_def / nullif(ba.lh, 0)) AS home_pts,
  (bh.la + ba.la) / 2 * (a.a_off / nullif(ba.la, 0)) * (h.h_def / nullif(bh.la, 0)) AS away_pts
FROM {req} r
LEFT JOIN hp h ON h.season = r.hs AND h.team_code = r.hc
LEFT JOIN ap a ON a.season = r.as_ AND a.team_code = r.ac
LEFT JOIN lb bh ON bh.season = r.hs
LEFT JOIN lb ba ON ba.season = r.as_"""


HOME_PROFILES_SQL = STORED_CTES + _PROFILES + "SELECT * FROM hp"
AWAY_PROFILES_SQL = STORED_CTES + _PROFILES + "SELECT * FROM ap"
LEAGUE_BASELINES_SQL = STORED_CTES + _PROFILES + "SELECT * FROM lb"

TEAM_PYTHAGOREAN_SQL = (
    STORED_CTES
    + _PROFILES
    + f"SELECT season, team_code, {_pyth('h_off', 'h_def')} AS home_exp_wp, {_pyth('a_off', 'a_def')} AS away_exp_wp FROM prof"
)

STRENGTH_FACTORS_SQL = (
    STORED_CTES
    + _PROFILES
    + """SELECT p.season, p.team_code, h_off / nullif(lh, 0) AS home_off_factor, h_def / nullif(la, 0) AS home_def_factor,
       a_off / nullif(la, 0) AS away_off_factor, a_def / nullif(lh, 0) AS away_def_factor
FROM prof p LEFT JOIN lb USING (season)"""
)

PREDICT_MATCHUPS_SQL = (
    STORED_CTES
    + _PROFILES
    + """, req AS (
  SELECT request_id, home_season AS hs, upper(home_team) AS hc, away_season AS as_, upper(away_team) AS ac
  FROM matchups),
pred AS (SELECT r.request_id,"""
    + _predict_select("req")
    + """)
SELECT request_id, home_win_prob, home_pts, away_pts, round(100 * home_win_prob, 1) AS win_pct_display,
       round(home_pts, 1) AS home_pts_display, round(away_pts, 1) AS away_pts_display
FROM pred"""
)

ALL_PAIRS_PREDICTIONS_SQL = (
    STORED_CTES
    + _PROFILES
    + """, codes AS (
  SELECT DISTINCT season, team_code FROM (SELECT season, team_code FROM hp UNION ALL SELECT season, team_code FROM ap)
  WHERE season IN (SELECT season FROM lb)),
req AS (
  SELECT c1.season AS hs, c1.team_code AS hc, c2.season AS as_, c2.team_code AS ac
  FROM codes c1 JOIN codes c2 ON c1.season = c2.season AND c1.team_code <> c2.team_code)
SELECT r.hs AS season, r.hc AS home_team, r.ac AS away_team,"""
    + _predict_select("req")
)

PREDICTION_BACKTEST_SQL = (
    STORED_CTES
    + _PROFILES
    + """, req AS (
  SELECT g.game_id, g.season AS hs, upper(th.abbreviation) AS hc, g.season AS as_, upper(ta.abbreviation) AS ac,
         g.pts_home, g.pts_away
  FROM s_games g JOIN s_teams th ON g.team_id_home = th.team_id JOIN s_teams ta ON g.team_id_away = ta.team_id
  WHERE upper(th.abbreviation) <> '' AND upper(ta.abbreviation) <> ''),
pred AS (SELECT r.hs AS season, r.pts_home, r.pts_away,"""
    + _predict_select("req")
    + """),
agg AS (
  SELECT season, count(home_win_prob) AS games,
         count(*) FILTER (WHERE home_win_prob IS NOT NULL AND (home_win_prob > 0.5) = (pts_home > pts_away)) AS correct,
         avg(abs(home_pts - pts_home)) AS home_pts_mae, avg(abs(away_pts - pts_away)) AS away_pts_mae
  FROM pred GROUP BY season)
SELECT season, games, correct, correct / nullif(games, 0) AS accuracy, home_pts_mae, away_pts_mae FROM agg"""
)

HOME_COURT_ADVANTAGE_SQL = (
    STORED_CTES
    + """SELECT season, count(*) AS games, count(*) FILTER (WHERE pts_home > pts_away) AS home_wins,
       count(*) FILTER (WHERE pts_home > pts_away) / count(*) AS home_win_share,
       avg(pts_home - pts_away) AS mean_margin
FROM s_games GROUP BY season"""
)
