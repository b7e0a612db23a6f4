"""Joins of box scores with their far fewer games don't sort the box scores."""

import pytest
from courtside.plans.approx import approx_distinct_players
from courtside.plans.histories import player_with_without
from courtside.plans.leaders import weekly_productivity
from courtside.plans.load import StoredTables
from courtside.plans.records import team_season_box_totals
from courtside.schema import RAW_SCHEMAS
from courtside.sources.raw import RawTables


@pytest.mark.parametrize("report", [weekly_productivity, player_with_without, team_season_box_totals, approx_distinct_players])
def test_box_scores_are_not_sorted_for_joins(spark, tmp_path, capsys, report):
    for table in ("teams", "players", "games", "games_details"):
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        report(StoredTables.from_raw(RawTables.read(spark, str(tmp_path)))).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert not [line for line in joins if "game_id" in line]
