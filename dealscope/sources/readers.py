"""Feed readers with the derived columns their reports use, plus the
dimension, snapshot and change-log readers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.allocation import latest_bridges
from dealscope.operators.enrich import enrich_asks, enrich_deals, with_event_date
from dealscope.sources.feeds import _hadoop_path, feed_location, read_feed, read_table
from dealscope.sources.schemas import BRIDGE_SNAPSHOT, FEEDS, POWER_CLAIMS


def deals(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The deal feed with date, hour, pair key, numeric money and lifetime value."""
    return enrich_deals(read_feed(spark, root, "deals", streaming))


def asks(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The price-quote feed with its date and numeric prices."""
    return enrich_asks(read_feed(spark, root, "asks", streaming))


def dated_feed(spark: SparkSession, root: str, feed: str,
               streaming: bool = False) -> DataFrame:
    """Any observation feed stamped with the UTC date of its event time."""
    return with_event_date(read_feed(spark, root, feed, streaming), FEEDS[feed][1])


def client_names(spark: SparkSession, root: str) -> DataFrame:
    """The static client name list, exactly as given (batch only)."""
    names = read_feed(spark, root, "client_names")
    return names.select(F.col("clientName").alias("client_name"), "address")


def bridge_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every bridge kind, rows tagged with that version.
    The version is fixed when this is called, once per run."""
    newest = latest_bridges(read_feed(spark, root, "region_bridges"))
    return newest.select("bridge", "version", "miner", "region",
                         F.col("numRegions").alias("num_regions"))


def newest_bridge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every bridge kind in the feed's own column names."""
    return latest_bridges(read_feed(spark, root, "region_bridges"))


def power_claims(spark: SparkSession, root: str, with_line: bool = False) -> DataFrame:
    """The power change log: height, miner and both powers; the state root is
    dropped and rows without a height (blank lines) are skipped.

    Reads ``<root>/power_claims.parquet`` or headerless CSV files under
    ``<root>/power_claims/``. ``with_line`` adds ``line``, the row's position
    in the log (file name, then row), which breaks ties between equal heights.
    """
    path, fmt = feed_location(spark, root, "power_claims")
    if fmt == "parquet":
        df = read_table(spark, path, POWER_CLAIMS, "parquet")
        line = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    else:
        df = read_table(spark, path, POWER_CLAIMS, "csv", header="false")
        line = F.struct(F.col("_metadata.file_name"), F.monotonically_increasing_id())
    cols = [F.col("height"), F.col("miner_id").alias("miner"), "raw_byte_power",
            "quality_adj_power"]
    if with_line:
        cols.append(line.alias("line"))
    return df.where(F.col("height").isNotNull()).select(*cols)


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Numeric names of the version folders under ``root`` (folder metadata
    only; no data passes through the driver)."""
    p, fs = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().isdigit())


def read_latest_snapshot(spark: SparkSession, root: str, name: str,
                         schema=BRIDGE_SNAPSHOT) -> DataFrame:
    """Rows of the numerically highest ``<root>/<epoch>/<name>-<epoch>.json``,
    with that epoch added as ``version``. 1000 beats 999."""
    versions = snapshot_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no snapshot versions under {root}")
    newest = versions[-1]
    df = read_table(spark, f"{root}/{newest}/{name}-{newest}.json", schema, "json")
    return df.withColumn("version", F.lit(newest).cast("long"))


def read_results(spark: SparkSession, path: str, fmt: str = "json",
                 date_from=None, date_to=None, schema=None) -> DataFrame:
    """Read a partitioned report back, recovering key columns from folder
    names; a date range on the ``date`` partition prunes folders unread."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if date_from is not None:
        df = df.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col("date") <= F.lit(date_to).cast("date"))
    return df


#: Names of archived files: ``<feed>-<epoch>.<ext>``, or a folder ``archived=<epoch>``.
ARCHIVED = re.compile(r"[-=](\d+)(\.\w+)?$")


def archived_files(spark: SparkSession, root: str, feeds: Sequence[str],
                   epochs: int = 0) -> dict[str, list[str]]:
    """Archived files of each feed under ``<root>/<feed>/`` whose epoch is at
    least the newest one of all feeds minus ``epochs`` (0 keeps everything).
    They are chosen by their names alone; no file is opened."""
    found = []
    for feed in feeds:
        path, fs = _hadoop_path(spark, f"{root.rstrip('/')}/{feed}")
        for status in fs.listStatus(path) if fs.exists(path) else ():
            if name := ARCHIVED.search(status.getPath().getName()):
                found.append((feed, int(name[1]), status.getPath().toString()))
    newest = max((epoch for _, epoch, _ in found), default=0)
    return {feed: [path for of, epoch, path in found if of == feed and (not epochs or epoch >= newest - epochs)]
            for feed in feeds}


def read_archived(spark: SparkSession, feed: str, paths: list[str]) -> DataFrame:
    """Rows of archived files of a feed; none for no files."""
    schema = FEEDS[feed][0]
    return spark.read.schema(schema).json(paths) if paths else spark.createDataFrame([], schema)
