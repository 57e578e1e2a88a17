"""Fixed-schema readers for every feed, as batch or streaming DataFrames.

A feed is either one Parquet table (``<root>/<feed>.parquet``, a file or a
folder of parts) or a folder of landed files (``<root>/<feed>/``) in JSON
lines, Parquet or CSV. Schemas are declared, never inferred; JSON is read in
permissive mode, so an unreadable line becomes an all-NULL row and a
mistyped field becomes NULL, and no row is dropped or repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.schemas import FEEDS

WATERMARK_DELAY = "1 minute"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def feed_location(spark: SparkSession, root: str, feed: str) -> tuple[str, str]:
    """(path, format) of a feed under ``root``.

    ``<root>/<feed>.parquet`` wins; otherwise ``<root>/<feed>`` is a folder of
    landed JSON-lines files.
    """
    root = root.rstrip("/")
    parquet = f"{root}/{feed}.parquet"
    if path_exists(spark, parquet):
        return parquet, "parquet"
    return f"{root}/{feed}", "json"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
               streaming: bool = False, **options) -> DataFrame:
    """Read ``path`` with a declared schema, as a batch or a stream.

    A stream over a single file reads its folder filtered to that file name,
    because streaming file sources watch folders.
    """
    if not streaming:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    reader = spark.readStream.schema(schema).options(**options).format(fmt)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_feed(spark: SparkSession, root: str, feed: str, streaming: bool = False,
              watermark: bool | None = None) -> DataFrame:
    """Read one feed with its declared schema.

    Streams get a one-minute watermark on the feed's event time unless
    ``watermark`` is False; batch reads get none unless it is True.
    """
    schema, event_time = FEEDS[feed]
    path, fmt = feed_location(spark, root, feed)
    df = read_table(spark, path, schema, fmt, streaming)
    if watermark is None:
        watermark = streaming
    if watermark and event_time:
        df = df.withWatermark(event_time, WATERMARK_DELAY)
    return df
