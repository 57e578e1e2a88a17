"""Report shaping: newest rows, newest closed window, numbered order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import scratch_path


def last_n_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows in ascending ``order`` (NULLs first), returned
    ascending. Spark keeps a top-n per partition, so only ``n`` rows per
    partition ever meet in one task."""
    newest_first = [F.col(c).desc_nulls_last() for c in order]
    oldest_first = [F.col(c).asc_nulls_first() for c in order]
    return df.orderBy(*newest_first).limit(n).orderBy(*oldest_first)


def latest_closed_window(df: DataFrame, as_of: Column) -> DataFrame:
    """All rows of the newest window that had closed by ``as_of``: among rows
    with window_end <= as_of, those with the greatest window_start."""
    closed = df.where(F.col("window_end") <= as_of)
    newest = closed.agg(F.max("window_start")).scalar()
    return closed.where(F.col("window_start") == newest)


def newest_closed_window_start(df: DataFrame, time_col: str, days: int, as_of: Column) -> Column:
    """Start of the newest ``days``-day window (windows start at every UTC
    midnight) that holds a row and had closed by ``as_of``, as a scalar.

    Computed from the event times alone, so a report need not aggregate every
    window to find its newest one: a row on day d lies in windows starting
    d - days + 1 .. d, the closed ones start no later than
    floor_day(as_of - days), and the answer is the greatest such start.
    """
    day_us = 86_400_000_000
    day = F.floor(F.unix_micros(F.col(time_col)) / F.lit(day_us)).cast("long")
    last_start = F.floor((F.unix_micros(as_of) - F.lit(days * day_us)) / F.lit(day_us)).cast("long")
    starts = (df.where(F.col(time_col).isNotNull())
              .select(day.alias("d"), last_start.alias("s"))
              .where(F.col("d") <= F.col("s") + F.lit(days - 1))
              .agg(F.max(F.least("d", "s")).alias("start")))
    return F.timestamp_micros(starts.scalar() * F.lit(day_us))


def rows_of_window(df: DataFrame, time_col: str, start: Column, days: int) -> DataFrame:
    """Rows whose event time falls in the ``days``-day window starting at ``start``."""
    end = start + F.make_dt_interval(days=F.lit(days))
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position",
             partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in ``order`` without gathering them in one task.

    Rows are range-partitioned, sorted and written once to the scratch folder,
    numbered within their partition; a running total of partition sizes (one row
    per partition, so safe to broadcast) gives every partition its offset. Both
    steps read the same files, so they agree on where each partition ends.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    part = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", part)
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(part.cast("long"), 33) + 1))
    path = scratch_path(df.sparkSession, "numbered")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))
