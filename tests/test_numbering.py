import random

from pyspark.sql import functions as F

from courtside.functions.dates import exact_date
from courtside.operators.numbering import numbered
from courtside.sources.csv import infer_text_types


def test_positions_equal_row_numbers_in_groups_over_many_partitions(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "a", "a", "b", None]), i % 97, i) for i in range(2000)]
    found = numbered(spark.createDataFrame(rows, "g string, x long, y long").repartition(7), ["g"], [F.desc("x"), "y"], size="n")
    by_group = {}
    for g, x, y in rows:
        by_group.setdefault(g, []).append((-x, y))
    want = {(g, -x, y, i, len(of)) for g, of in by_group.items() for i, (x, y) in enumerate(sorted(of), 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_positions_of_one_group_and_of_no_rows(spark):
    rows = spark.range(50).select((99 - F.col("id")).alias("id"))
    assert all(r.place == r.id - 49 for r in numbered(rows, [], ["id"], "place").collect())
    assert numbered(rows.limit(0), [], ["id"]).count() == 0


def test_a_line_break_at_the_end_is_part_of_the_text(spark):
    texts = spark.createDataFrame([("12\n", "1.5\n", "2020-01-02\n")], "a string, b string, day string")
    assert infer_text_types(texts) == [("a", "string"), ("b", "string"), ("day", "string")]
    assert texts.select(exact_date("day")).first()[0] is None
