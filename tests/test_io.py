import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from courtside.session import new_run_dir
from courtside.sources.csv import infer_text_types, read_csv_by_header, read_csv_inferred, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("at", T.TimestampType()),
    ]
)

# Made-up rows with the awkward text a CSV writer must survive.
ODD_ROWS = [
    (1, ' lead, "quoted" it\'s ', None, 0.1, dt.datetime(2020, 1, 1, 1, 2, 3, 123456, tzinfo=dt.timezone.utc)),
    (2, "", "two\nlines", 1e-7, None),
    (3, "Café decomposed", "back\\slash", None, dt.datetime(2021, 5, 6, 0, 0, 0, 1, tzinfo=dt.timezone.utc)),
    (None, "Café", "  trailing  ", -0.0, dt.datetime(1999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)),
]


def test_a_large_table_is_written_as_several_csv_files(spark):
    path = new_run_dir(spark, "csv")
    write_csv(spark.range(600_000).coalesce(1), path)
    back = read_csv_by_header(spark, path, spark.range(0).schema)
    assert back.groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first() == (250_000, 600_000)


def test_csv_round_trip_is_lossless_and_binds_by_name(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = new_run_dir(spark, "test-csv") + "/t"
    write_csv(df.select(*reversed(df.columns)).repartition(3), path)
    assert len(glob.glob(os.path.join(path.replace("file:", ""), "*.csv"))) >= 1
    back = read_csv_by_header(spark, path, SCHEMA)
    assert back.columns == df.columns
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_type_inference_rules(spark):
    rows = [("1", "1.5", "TRUE", "2020-01-01", None, "x"), ("-20", "2", "false", "2020-01-02", None, "1")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    assert infer_text_types(df) == [
        ("a", "long"), ("b", "double"), ("c", "boolean"), ("d", "string"), ("e", "string"), ("f", "string")
    ]
    too_big = spark.createDataFrame([("99999999999999999999",)], "a string")
    assert infer_text_types(too_big) == [("a", "double")]


def test_inferred_csv_read(spark):
    df = spark.createDataFrame([(1, 2.5, "x"), (2, None, "y")], "i long, d double, s string")
    path = new_run_dir(spark, "test-csv-infer") + "/t"
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "double", "string"]


def test_inferred_csv_read_parses_named_dates(spark):
    df = spark.createDataFrame([("2020-01-02", "1"), ("01/02/2020", "2"), (None, "3")], "d string, n string")
    path = new_run_dir(spark, "test-csv-dates") + "/t"
    write_csv(df, path)
    back = {r.n: r.d for r in read_csv_inferred(spark, path, date_columns=("D",)).collect()}
    assert back == {1: dt.date(2020, 1, 2), 2: None, 3: None}
