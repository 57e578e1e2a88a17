"""Dense daily snapshots rebuilt from a sparse change log.

A change log holds a row whenever a provider's claimed power changes. At
every UTC midnight (chain epoch 240 + 2880 k) a provider's state is its claim
with the greatest height at or before that boundary; among claims of equal
height the later row wins. Each provider is reduced to one claim per
boundary index before anything is expanded, so the per-provider window
below holds at most one row per day however many claims there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.columns import chain_time

FIRST_MIDNIGHT_EPOCH = 240
EPOCHS_PER_DAY = 2880


def boundary_index(height: str = "height"):
    """Index k of the first midnight boundary at or after ``height``."""
    k = F.ceil((F.col(height) - F.lit(FIRST_MIDNIGHT_EPOCH)) / F.lit(EPOCHS_PER_DAY))
    return F.greatest(F.lit(0), k).cast("long")


def boundary_epoch(k: str = "k"):
    return F.lit(FIRST_MIDNIGHT_EPOCH) + F.lit(EPOCHS_PER_DAY) * F.col(k)


def claim_snapshots(claims: DataFrame) -> DataFrame:
    """Each provider's state at every boundary from its first claim on.

    ``claims`` has height, miner, raw_byte_power, quality_adj_power and
    ``line``, the row's position in the log (a tiebreak among equal heights).
    Boundaries run up to the first one at or after the greatest height of any
    provider. Returns k, epoch, timestamp, miner and both powers.
    """
    per_day = (claims.withColumn("k", boundary_index())
               .groupBy("miner", "k")
               .agg(F.max_by(F.struct("raw_byte_power", "quality_adj_power"),
                             F.struct("height", "line")).alias("s")))
    last_k = claims.agg(F.max(boundary_index()).alias("last_k"))
    by_miner = Window.partitionBy("miner").orderBy("k")
    ranges = per_day.withColumn(
        "until", F.coalesce(F.lead("k").over(by_miner) - 1, last_k.scalar()))
    dense = ranges.select("miner", "s", F.explode(F.sequence("k", "until")).alias("k"))
    return dense.select(
        "k", boundary_epoch().alias("epoch"), chain_time(boundary_epoch()).alias("timestamp"),
        "miner", F.col("s.raw_byte_power").alias("raw_byte_power"),
        F.col("s.quality_adj_power").alias("quality_adj_power"))


def report_changes(snapshots: DataFrame) -> DataFrame:
    """Snapshots worth publishing: a provider's first state when it has power,
    then every state except a repeat of all-zero power, so a fall to zero is
    reported once."""
    by_miner = Window.partitionBy("miner").orderBy("k")
    prev_k = F.lag("k").over(by_miner)
    prev_raw = F.lag("raw_byte_power").over(by_miner)
    prev_qa = F.lag("quality_adj_power").over(by_miner)
    had_prev = prev_k.isNotNull() & (prev_k == F.col("k") - 1)
    has_power = (F.col("raw_byte_power") > 0) | (F.col("quality_adj_power") > 0)
    all_zero = ((F.col("raw_byte_power") == 0) & (F.col("quality_adj_power") == 0)
                & (prev_raw == 0) & (prev_qa == 0))
    flagged = snapshots.withColumn(
        "_emit", F.when(had_prev, ~F.coalesce(all_zero, F.lit(False))).otherwise(
            F.coalesce(has_power, F.lit(False))))
    return flagged.where("_emit").drop("_emit")
