"""Files the library writes give the same values when its readers read them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dealscope.functions.columns import as_double
from dealscope.operators.shaping import numbered
from dealscope.plans import power
from dealscope.session import scratch_path
from dealscope.sinks.files import CSV_READ, publish_changes, read_published, write_archive, write_csv
from dealscope.sources import readers

ROWS = [("f01", 1), ("f01 ", 2), (" f01", 3), ("", 4), (None, 5), ('a"b,c', 6)]


def test_csv_keeps_text(spark):
    df = spark.createDataFrame(ROWS, "provider string, n int")
    path = write_csv(df, scratch_path(spark, "csv"), single_file=True)
    back = spark.read.schema(df.schema).options(**CSV_READ).csv(path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == ROWS


def test_archive_keeps_text_and_microseconds(spark):
    at = dt.datetime(2024, 3, 1, 2, 3, 4, 123456)
    df = spark.createDataFrame([(*r, at) for r in ROWS], "provider string, n int, at timestamp")
    path = write_archive(df, scratch_path(spark, "archive"), ["provider"])
    back = spark.read.schema(df.schema).json(path).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [(*r, at) for r in ROWS]


def test_series_of_a_very_long_name(spark):
    df = spark.createDataFrame([("é" * 260, 1), ("short", 2)], "client_name string, series int")
    root = scratch_path(spark, "series")
    publish_changes(df, root, "client_name")
    assert {*map(tuple, read_published(spark, root, "client_name", df.schema).collect())} == \
        {("é" * 260, 1), ("short", 2)}


def test_only_decimal_text_is_a_number(spark):
    texts = ["1", "-2.5", "1e3", "NaN", "1d", "0x10p1", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(as_double("t")).collect()] == [1, -2.5, 1000] + [None] * 6


def test_height_before_genesis_fails_a_count(spark):
    claims = spark.createDataFrame([(-1, "f01", 1.0, 1.0)],
                                   "height long, miner_id string, raw_byte_power double, quality_adj_power double")
    with pytest.raises(Exception, match="before chain genesis"):
        power.claims_with_event_time(claims).count()


def test_numbering_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.range(300_000).select((F.col("id") * 7919 % 300_000).alias("n"))
        wrong = numbered(ids, [F.col("n").asc()]).where("position <> n + 1").count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0
