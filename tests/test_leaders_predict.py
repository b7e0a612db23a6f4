import pytest
from league_fixture import league

from courtside.plans.leaders import weekly_leaders, weekly_leaders_all_seasons, weekly_top_k
from courtside.plans.load import StoredTables


@pytest.fixture(scope="module")
def stored(spark):
    return StoredTables.from_raw(league(spark))


def test_weekly_leaders_keep_ties_and_split_new_year(stored):
    got = sorted(
        (r.season, r.season_week, r.player_name, r.productivity) for r in weekly_leaders_all_seasons(stored).collect()
    )
    assert got == [
        (2017, 201752, "Ann Alpha", 40.0),
        (2017, 201752, "Bob Beta", 40.0),
        (2017, 201753, "Cy Gamma", 34.0),
        (2017, 201801, "Di Delta", 14.0),
        (2019, 201943, "Di Delta", 30.0),
    ]


def test_one_season_equals_its_slice_of_all_seasons(stored):
    one = {tuple(r) for r in weekly_leaders(stored, 2017).collect()}
    everything = {
        (r.season_week, r.player_id, r.player_name, r.productivity)
        for r in weekly_leaders_all_seasons(stored).filter("season = 2017").collect()
    }
    assert one == everything
    assert weekly_leaders(stored, 2020).count() == 0


def test_top_k_with_k_one_equals_leaders(stored):
    a = weekly_top_k(stored, 1).drop("prod_rank")
    b = weekly_leaders_all_seasons(stored)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gapped_ranks(stored):
    ranks = sorted(r.prod_rank for r in weekly_top_k(stored, 5).filter("season_week = 201752").collect())
    assert ranks == [1, 1]


def test_no_python_in_leaders_plan(stored):
    plan = weekly_leaders(stored, 2017)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_leaders_plan_limits_groups_before_shuffle(spark, sf001):
    from courtside.plans.load import stored_from_dir

    df = weekly_leaders_all_seasons(stored_from_dir(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_season_filter_prunes_stored_game_folders(spark, stored):
    from courtside.plans.load import normalising_load
    from courtside.session import new_run_dir
    from courtside.sources.tables import ParquetStore

    target = new_run_dir(spark, "test-pushdown")
    normalising_load(spark, league(spark), target)
    df = weekly_leaders(StoredTables.from_store(ParquetStore(spark, target)), 2017)
    plan = df._jdf.queryExecution().executedPlan().toString()
    games_scan = [line for line in plan.splitlines() if "game_date_est" in line and "FileScan" in line]
    assert games_scan and all("PartitionFilters: [isnotnull(season" in line and "= 2017)" in line for line in games_scan)
    assert sorted(r.player_name for r in df.collect()) == ["Ann Alpha", "Bob Beta", "Cy Gamma", "Di Delta"]
