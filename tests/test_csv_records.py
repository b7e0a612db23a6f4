import csv
import random

from raw_rows import raw_frame

from courtside.plans.arrivals import plain_csv_load
from courtside.session import new_run_dir
from courtside.sources.csv import NULL_TOKENS
from courtside.sources.csv_records import read_csv_in_order
from courtside.sources.raw import RawTables

NAMES = ["id", "text", "a, b"]


def test_rows_and_their_order_survive_any_cut_of_the_file(spark, tmp_path):
    draw = random.Random(2)
    text = lambda: "".join(draw.choice(['a', ' ', ',', '"', '\n', '\r\n', 'é', "'"]) for _ in range(draw.randrange(12)))
    rows = [(str(i), text(), draw.choice(["x", "NA", text()])) for i in range(400)]
    with open(tmp_path / "rows.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([NAMES, *rows])
    size, old = (tmp_path / "rows.csv").stat().st_size, spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for pieces in (1, 3, 40):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // pieces + 1))
            found = read_csv_in_order(spark, str(tmp_path / "rows.csv"), NULL_TOKENS).orderBy("position")
            assert found.columns == [*NAMES, "position"]
            want = [tuple(None if v in NULL_TOKENS else v for v in row) for row in rows]
            assert [tuple(r)[:3] for r in found.collect()] == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_files_follow_each_other_by_name(spark, tmp_path):
    for name, ids in (("2.csv", [3, 4]), ("1.csv", [1, 2])):
        (tmp_path / name).write_text("id\n" + "".join(f"{i}\n\n" for i in ids))
    assert [r.id for r in read_csv_in_order(spark, str(tmp_path)).orderBy("position").collect()] == ["1", "2", "3", "4"]


def test_texts_of_plain_files_are_parsed_once_and_never_shuffled(spark, tmp_path, capsys):
    for name in ("teams", "players", "games", "games_details"):
        raw_frame(spark, name, [{}]).drop("ingested_at").toPandas().to_csv(tmp_path / f"{name}.csv", index=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        RawTables.read_plain_csv(spark, str(tmp_path)).games_details.explain()
        read_csv_in_order(spark, f"{tmp_path}/games_details.csv").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    parsed, text = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert "from_csv" not in parsed and "Exchange" not in parsed
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_first_row_of_a_plain_file_holds_its_key(spark, tmp_path):
    tables = {
        "teams": [{"team_id": 1, "abbreviation": "AAA", "city": "first"}, {"team_id": 1, "abbreviation": "BBB"}],
        "players": [{"player_id": 5, "player_name": "NA", "team_id": 1, "season": 2020}],
        "games": [
            {"game_id": 9, "team_id_home": 2, "team_id_away": 1, "pts_home": 1.0},
            {"game_id": 9, "team_id_home": 1, "team_id_away": 1, "pts_home": 70.0, "pts_away": 60.0},
            {"game_id": 9, "team_id_home": 1, "team_id_away": 1, "pts_home": 80.0},
        ],
        "games_details": [{"game_id": 9, "player_id": 5, "team_id": 1, "pts": 3.0, "comment": 'two\n"lines"'}],
    }
    for name, rows in tables.items():
        raw_frame(spark, name, rows).drop("ingested_at").toPandas().to_csv(tmp_path / f"{name}.csv", index=False, na_rep="NA")
    target = new_run_dir(spark, "plain")
    for added in (1, 0):
        found = {r.table_name: r for r in plain_csv_load(spark, str(tmp_path), target).collect()}
        assert {name: (r.stored_rows, r.added_rows) for name, r in found.items()} == dict.fromkeys(found, (1, added))
        assert (found["games"].points, found["games_details"].points, found["teams"].points) == (130.0, 3.0, None)
        assert (found["teams"].text_length, found["games_details"].text_length, found["players"].text_length) == (8, 11, 0)
