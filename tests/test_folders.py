"""Archives of very many small folders."""

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealscope.session import scratch_path
from dealscope.sinks.files import write_partitioned
from dealscope.sinks.folders import count_lines, file_lister, read_folders

#: Made-up keys with characters that names of folders escape, and missing ones.
KEYS = ["a", "a/b=c", "50%", "x:y", "é", "", None]


def test_keys_come_back_from_folder_names(spark):
    rows = spark.createDataFrame([(k, i, None if i % 2 else 0.5) for i, k in enumerate(KEYS)], "k string, n int, x double")
    path = write_partitioned(rows, scratch_path(spark, "folders"), ["k"])
    want = sorted((k or "", n, x) for k, n, x in rows.collect())
    for back in (read_folders(spark, path, rows.schema, ["k"]), spark.read.schema(rows.schema).json(path)):
        assert sorted((r["k"] or "", r["n"], r["x"]) for r in back.collect()) == want


def test_later_writes_add_files_or_are_refused(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    path = write_partitioned(rows, scratch_path(spark, "folders"), ["k"])
    write_partitioned(rows.withColumn("n", F.col("n") + 2), path, ["k"])
    assert sorted(r["n"] for r in read_folders(spark, path, rows.schema, ["k"]).collect()) == [1, 2, 3, 4]
    with pytest.raises(FileExistsError):
        write_partitioned(rows, path, ["k"], mode="errorifexists")
    assert not [name for name in os.listdir(os.path.dirname(path.removeprefix("file:"))) if name.startswith("_written")]


def test_thousands_of_folders_take_seconds(spark):
    rows = spark.range(6000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("n"))
    started = time.monotonic()
    path = write_partitioned(rows, scratch_path(spark, "folders"), ["k"])
    assert read_folders(spark, path, rows.schema, ["k"]).where("n = 2 * k").count() == 6000
    assert time.monotonic() - started < 25


def test_lines_of_many_reports_are_counted_at_once(spark):
    deep = write_partitioned(spark.range(90).selectExpr("id % 3 a", "id % 30 b", "id"), scratch_path(spark, "deep"), ["a", "b"])
    flat = scratch_path(spark, "flat")
    spark.range(7).repartition(2).write.json(flat)
    empty = write_partitioned(spark.range(0).selectExpr("id a", "id"), scratch_path(spark, "empty"), ["a"])
    paths = {name: path.removeprefix("file:") for name, path in (("deep", deep), ("flat", flat), ("empty", empty))}
    counted = count_lines(spark, paths)
    assert {r["name"]: r["lines"] for r in counted.collect()} == {"deep": 90, "flat": 7, "empty": 0}


def test_files_of_many_folders_are_listed_in_one_batch(tmp_path):
    for name in [*(f"k={i}" for i in range(300)), "_k=1", "_hidden", ".hidden"]:
        (tmp_path / name).mkdir()
        for file in ("part-0.json", "_SUCCESS", ".part-0.json.crc"):
            (tmp_path / name / file).write_text("{}")
    tops = pa.RecordBatch.from_pydict({"name": ["report"], "path": [str(tmp_path)]})
    listed, = file_lister()(iter([tops]))
    assert set(listed["path"].to_pylist()) == {
        str(tmp_path / name / "part-0.json") for name in [*(f"k={i}" for i in range(300)), "_k=1"]}


def test_a_last_line_without_an_end_counts(spark, tmp_path):
    for name, text in (("ended", "a\nb\n"), ("open", "a\nb"), ("none", "")):
        (tmp_path / name).write_text(text)
    counted = count_lines(spark, {name: str(tmp_path / name) for name in ("ended", "open", "none")})
    assert {r["name"]: r["lines"] for r in counted.collect()} == {"ended": 2, "open": 2, "none": 0}
