"""A clean deal table that each load extends by what was published since the last one.

A load writes its rows to a folder of its own and then, as its last step, a new list
of finished loads. The highest of them is the mark from which the next load goes
on. So a load that breaks off leaves no trace for readers and is simply run again,
and a finished one is not repeated. Loads that are due together are made in one pass
over the deals and share a folder.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.session import saved
from dealscope.sinks.files import read_snapshot, snapshot_versions, write_snapshot

LOADS = "load_height long, path string"


def finished_loads(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Height and folder of every finished load, one row a load."""
    if not snapshot_versions(spark, f"{root}/loads"):
        return []
    return sorted(map(tuple, read_snapshot(spark, f"{root}/loads", "parquet", LOADS).collect()))


def loaded(spark: SparkSession, root: str, schema, aside: bool = False) -> DataFrame:
    """Rows of all finished loads with their load_height, or those that were set aside."""
    columns = spark.createDataFrame([], schema).withColumns(
        {"load_height": F.lit(0).cast("long"), "aside": F.lit(False)})
    paths = list(dict.fromkeys(path for _, path in finished_loads(spark, root)))
    rows = spark.read.schema(columns.schema).parquet(*paths) if paths else columns
    return rows.where(F.col("aside") == aside).drop("aside")


def load(deals: DataFrame, root: str, heights: int | range) -> bool:
    """Load deals published above the mark and up to a height; False if that is done already.

    A range of heights stands for a load up to each of them in turn. Copies of a deal
    are stored once, by the first load that finds one. Rows without a deal ID or height
    are set aside; those without a height in the first load that finds them.
    """
    spark = deals.sparkSession
    before = finished_loads(spark, root)
    due = heights if isinstance(heights, range) else range(heights, heights + 1)
    if before:
        due = due[bisect_right(due, before[-1][0]):]
    if not due:
        return False
    published = F.col("messageHeight") <= due[-1]
    if before:
        published &= F.col("messageHeight") > before[-1][0]
    # Numbered, so that the first copies are picked by ID and number alone: whole rows are never sorted or grouped.
    new = saved(deals.where(published | F.col("messageHeight").isNull())
                .withColumn("number", F.monotonically_increasing_id()), "new_deals")
    known = loaded(spark, root, deals.schema).select("dealId")
    first = (new.where("dealId IS NOT NULL AND messageHeight IS NOT NULL").groupBy("dealId")
             .agg(F.min_by("number", "messageHeight").alias("number")).join(known, "dealId", "left_anti"))
    rows = new.join(first.select("number").hint("shuffle_hash"), "number", "left_semi")
    aside = loaded(spark, root, deals.schema, aside=True).where("messageHeight IS NULL")
    lost = new.where("messageHeight IS NULL").select(deals.columns).exceptAll(aside.select(deals.columns))
    nameless = new.where("dealId IS NULL AND messageHeight IS NOT NULL").select(deals.columns)
    path = f"{root.rstrip('/')}/deals/load-{due[-1]}-{uuid.uuid4().hex[:8]}"
    # The first height due that is not below the row's own, and the very first for rows without one.
    load_height = F.greatest(F.lit(due[0]), F.col("messageHeight") + (due[-1] - F.col("messageHeight")) % due.step)
    (rows.select(deals.columns).withColumn("aside", F.lit(False))
     .union(nameless.union(lost).withColumn("aside", F.lit(True)))
     .withColumn("load_height", load_height.cast("long")).write.parquet(path))
    finished = [*before, *[(height, path) for height in due]]
    write_snapshot(spark.createDataFrame(finished, LOADS).coalesce(1), f"{root}/loads", "parquet")
    return True
