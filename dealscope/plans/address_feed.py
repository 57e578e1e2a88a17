"""Providers' IP addresses as a feed of deltas, and the table that they add up to.

Each refresh resolves the addresses known by then and publishes only rows that are
new, or newer than in earlier deltas, as a feed file named by its greatest epoch
and its refresh. The merged table follows from the set of deltas, so a delta that
is merged twice changes nothing. Addresses that are no longer announced stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions.columns import chain_time
from dealscope.plans.network import ADDRESS_KEY, multiaddr_ips_delta, resolve_multiaddr_ips
from dealscope.session import scratch_path
from dealscope.sinks.files import complete_folders, write_partitioned

NAME = "multiaddr_ips-"
DELTA = ("epoch long, timestamp timestamp, miner string, maddr string, peerId string, ip string, chain boolean, "
         "dht boolean, refresh long")


def deltas(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all published deltas."""
    paths = complete_folders(spark, root, NAME)
    rows = spark.read.schema(DELTA).json(paths) if paths else spark.createDataFrame([], DELTA)
    return rows.withColumnRenamed("peerId", "peer_id")


def merged(published: DataFrame) -> DataFrame:
    """One row per address and IP: its newest delta's epoch and flags, and its refreshes."""
    newest = F.max_by(F.struct("epoch", "chain", "dht"), F.struct("refresh", "epoch"))
    return published.groupBy(*ADDRESS_KEY).agg(
        newest.alias("newest"), F.min("refresh").alias("first_refresh"), F.max("refresh").alias("last_refresh"),
        F.count_distinct("refresh").alias("deltas")).select(
        *ADDRESS_KEY, "newest.*", "first_refresh", "last_refresh", "deltas")


def refresh(info: DataFrame, dht: DataFrame, root: str, epochs: int | range) -> None:
    """Publish what is new as of a chain epoch; nothing if that is done already or nothing is new.

    A range of epochs stands for a refresh at each of them in turn. All are resolved in
    one pass: a record counts from the first refresh due after it.
    """
    spark = info.sparkSession
    done = {path.split("-")[-2] for path in complete_folders(spark, root, NAME)}
    due = [e for e in (epochs if isinstance(epochs, range) else [epochs]) if str(e) not in done]
    if not due:
        return
    first = F.array_min(F.filter(F.lit(due), lambda e: e >= F.col("epoch"))).cast("long")
    resolved = resolve_multiaddr_ips(*(feed.where(F.col("epoch") <= due[-1]).withColumn("refresh", first)
                                       for feed in (info, dht)), step="refresh")
    known = deltas(spark, root).groupBy(*ADDRESS_KEY).agg(F.max("epoch").alias("epoch"))
    before = Window.partitionBy(*ADDRESS_KEY).orderBy("refresh").rowsBetween(Window.unboundedPreceding, -1)
    new = (multiaddr_ips_delta(resolved, known).withColumn("published", F.max("epoch").over(before))
           .where("published IS NULL OR epoch > published").drop("published"))
    # A folder per refresh, so that each delta is written from its own rows.
    new = spark.read.schema(new.schema).parquet(
        write_partitioned(new, scratch_path(spark, "address_deltas"), ["refresh"], "parquet"))
    for epoch, greatest in sorted(new.groupBy("refresh").agg(F.max("epoch")).collect()):
        rows = new.where(F.col("refresh") == epoch).withColumn("timestamp", chain_time("epoch"))
        (rows.withColumnRenamed("peer_id", "peerId").coalesce(1)
         .write.json(f"{root.rstrip('/')}/{NAME}{greatest}-{epoch}-{uuid.uuid4().hex[:8]}"))
