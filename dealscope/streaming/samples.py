"""One row per deal and day, kept in three layouts while the deal feed streams in.

All layouts of a micro-batch are written by one job into one part (see
``sinks.parts``), so a deal-day is in all of them or in none. Copies that arrive
later, also days later, are recognised by what is stored for their day. Within a
layout, a folder per day holds rows sorted by the layout's keys: a folder per key
would make one for nearly every deal, since labels hardly repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.plans.deals import samples
from dealscope.sinks.parts import adding, current_parts
from dealscope.streaming.reports import ONE_MINUTE

#: Layout -> the keys that its rows are found by, beside the day.
LAYOUTS = {"by_piece_size": ("piece_size",), "by_provider": ("provider", "piece_size"),
           "by_label": ("label", "provider")}
ROW = ("deal_id long, piece_cid string, piece_size long, provider string, label string, start_epoch long, "
       "start_time timestamp, end_epoch long, end_time timestamp, layout string, date date")


def read(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of all layouts."""
    parts = current_parts(spark, root)
    if not parts:
        return spark.createDataFrame([], ROW)
    return spark.read.schema(f"{ROW}, part string").option("basePath", root).parquet(*parts).drop("part")


def write_new(batch: DataFrame, root: str, path: str) -> None:
    """Write the deal-days that are not stored yet, once in each layout."""
    rows = samples(batch)
    dates = [r["date"] for r in rows.select("date").distinct().collect()]
    stored = read(batch.sparkSession, root).where((F.col("layout") == "by_piece_size") & F.col("date").isin(dates))
    new = rows.join(stored.select("date", "deal_id"), ["date", "deal_id"], "left_anti")
    by_keys = [F.when(F.col("layout") == name, F.struct(*keys)) for name, keys in LAYOUTS.items()]
    (new.withColumn("layout", F.explode(F.array(*map(F.lit, LAYOUTS)))).hint("rebalance", "layout", "date")
     .sortWithinPartitions("layout", "date", *by_keys).write.partitionBy("layout", "date").parquet(path))


def keep(deals: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the deal-days of a deal stream to all layouts."""
    add = adding(root, lambda batch, path: write_new(batch, root, path))
    return (deals.writeStream.queryName("deal_samples").foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start())


def counts(stored: DataFrame) -> DataFrame:
    """Deal-days per layout and key; columns that are no key of the layout are NULL."""
    keys = {c: F.when(F.col("layout").isin([name for name, keys in LAYOUTS.items() if c in keys]), F.col(c)).alias(c)
            for c in ("label", "provider", "piece_size")}
    return stored.groupBy("layout", *keys.values(), "date").agg(F.count("*").alias("deals"))
