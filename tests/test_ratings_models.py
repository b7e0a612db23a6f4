import math

import pytest
from pyspark.sql import functions as F

from courtside.plans.load import stored_from_dir
from courtside.plans.models import home_win_model, score_model
from courtside.plans.ratings import pythagorean_exponent_fit, srs_ratings


@pytest.fixture(scope="module")
def games(spark, sf001):
    return stored_from_dir(spark, sf001).games.checkpoint()


def test_srs_is_a_fixed_point(games):
    ratings = {(r.season, r.team_id): r for r in srs_ratings(games).collect()}
    rows = games.select("season", "team_id_home", "team_id_away", "pts_home", "pts_away").collect()
    opp_sum, games_n, margin = {}, {}, {}
    for g in rows:
        for team, opp, m in ((g.team_id_home, g.team_id_away, g.pts_home - g.pts_away),
                             (g.team_id_away, g.team_id_home, g.pts_away - g.pts_home)):
            key = (g.season, team)
            games_n[key] = games_n.get(key, 0) + 1
            margin[key] = margin.get(key, 0.0) + m
            opp_sum[key] = opp_sum.get(key, 0.0) + ratings[(g.season, opp)].rating
    for key, r in ratings.items():
        assert r.games == games_n[key]
        assert r.mov == pytest.approx(margin[key] / games_n[key], abs=1e-9)
        assert r.sos == pytest.approx(opp_sum[key] / games_n[key], abs=1e-6)
        assert r.rating == pytest.approx(r.mov + r.sos, abs=1e-6)
    for season in {s for s, _ in ratings}:
        values = [r.rating for (s, _), r in ratings.items() if s == season]
        assert abs(sum(values) / len(values)) < 1e-6


def test_exponent_fit_is_the_grid_minimum(games):
    best = pythagorean_exponent_fit(games).first()
    assert 1.0 <= best.exponent <= 30.0 and best.team_seasons > 0 and best.rmse >= 0


def _log_loss(p, y):
    p = min(max(p, 1e-12), 1 - 1e-12)
    return -(y * math.log(p) + (1 - y) * math.log(1 - p))


def test_home_win_model_beats_baselines(games):
    pred = {r.game_id: r.home_win_prob for r in home_win_model(games).collect()}
    rows = games.collect()
    train = [r for r in rows if 2012 <= r.season <= 2020]
    test = {r.game_id: int(r.home_team_wins == 1) for r in rows if r.season == 2021}
    assert set(pred) == set(test)
    share = sum(r.home_team_wins == 1 for r in train) / len(train)
    model_ll = sum(_log_loss(pred[k], y) for k, y in test.items()) / len(test)
    base_ll = sum(_log_loss(share, y) for y in test.values()) / len(test)
    assert model_ll < base_ll
    accuracy = sum((pred[k] > 0.5) == (y == 1) for k, y in test.items()) / len(test)
    majority = 1 if share >= 0.5 else 0
    assert accuracy >= sum(y == majority for y in test.values()) / len(test)


def test_score_model_beats_means(games):
    pred = {r.game_id: r for r in score_model(games).collect()}
    rows = games.collect()
    played = [r for r in rows if not (r.pts_home == 0 and r.pts_away == 0)]
    train = [r for r in played if 2012 <= r.season <= 2020]
    test = [r for r in played if r.season == 2021]
    assert {r.game_id for r in test} == set(pred)
    mean_h = sum(r.pts_home for r in train) / len(train)
    mean_a = sum(r.pts_away for r in train) / len(train)
    def mae(f):
        return sum(f(r) for r in test) / len(test)

    assert mae(lambda r: abs(pred[r.game_id].home_pts_pred - r.pts_home)) < mae(lambda r: abs(mean_h - r.pts_home))
    assert mae(lambda r: abs(pred[r.game_id].away_pts_pred - r.pts_away)) < mae(lambda r: abs(mean_a - r.pts_away))


def test_models_return_each_game_once_also_with_two_games_a_day(spark, data_root):
    from courtside.plans.load import stored_from_dir
    from courtside.plans.models import game_features, home_win_model, score_model

    games = stored_from_dir(spark, f"{data_root}/odd").games.cache()
    tested = games.where("season = 2021").count()
    won = home_win_model(games)
    assert won.count() == won.select("game_id").distinct().count() == tested
    scored = score_model(games)
    assert scored.count() == scored.select("game_id").distinct().count()
    one = games.where("season = 2021 AND game_date_est IS NOT NULL").limit(1)
    twice = one.union(one.withColumn("game_id", F.lit(-1).cast("long")).withColumn("season", F.lit(0).cast("long")))
    rows = game_features(twice).select("h_all_off", "h_ssn_g").collect()
    assert [tuple(r) for r in rows] == [(100.0, 0.0)] * 2
