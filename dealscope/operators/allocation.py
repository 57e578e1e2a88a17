"""Sharing provider activity across the provider's locations.

A bridge maps a provider to each of its locations, with ``numRegions`` the
provider's location count in that snapshot. Facts left-join the bridge on
the provider, one row per matching location; providers without a location
(and bridge rows without a region) fall into region 'none'. Amounts are then
divided by ``numRegions``, except in 'none', which keeps them whole.

All four bridge kinds are handled in one pass: facts are tagged with every
kind (a per-row generator, not a join) and joined on (bridge, provider).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Bridge kinds: provider location, country/state/province, and their
# synthetic counterparts inferred from funding wallets.
BRIDGE_KINDS = ("region", "csp", "syn_region", "syn_csp")
NO_REGION = "none"


def latest_bridges(bridges: DataFrame) -> DataFrame:
    """Rows of each bridge kind's highest version, repeats and NULL regions kept.

    Versions compare as numbers. The per-kind maxima hold one row per bridge
    kind, so broadcasting them is safe.
    """
    newest = bridges.groupBy("bridge").agg(F.max("version").alias("version"))
    return bridges.join(F.broadcast(newest), ["bridge", "version"], "left_semi")


def tag_bridge_kinds(df: DataFrame, kinds: Sequence[str] = BRIDGE_KINDS) -> DataFrame:
    """One copy of every row per bridge kind, in column ``bridge``."""
    return df.withColumn("bridge", F.explode(F.array(*[F.lit(k) for k in kinds])))


def join_locations(facts: DataFrame, bridge_rows: DataFrame, provider_col: str,
                   kinds: Sequence[str] = BRIDGE_KINDS) -> DataFrame:
    """Left-join facts to the newest bridge rows of every kind.

    Adds ``bridge``, ``region`` ('none' when unmatched or NULL) and
    ``num_regions``. The bridge side holds one row per (provider, location),
    a dimension.
    """
    right = (bridge_rows.select(
        F.col("bridge").alias("_bridge"), F.col("miner").alias("_miner"),
        F.col("region").alias("_region"), F.col("numRegions").alias("num_regions")))
    tagged = tag_bridge_kinds(facts, kinds)
    joined = tagged.join(
        right,
        (tagged["bridge"] == right["_bridge"]) & (tagged[provider_col] == right["_miner"]),
        "left")
    return (joined.withColumn("region", F.coalesce(F.col("_region"), F.lit(NO_REGION)))
            .drop("_bridge", "_miner", "_region"))


def allocated(amount: str | Column) -> Column:
    """``amount`` shared by the provider's location count; whole in 'none';
    NULL when the count is 0 or NULL."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.col("region") == NO_REGION, a).otherwise(
        F.try_divide(a, F.col("num_regions").cast("double")))


def split_count() -> Column:
    """A provider's share of one location: 1 in 'none', else 1 / numRegions."""
    return F.when(F.col("region") == NO_REGION, F.lit(1.0)).otherwise(
        F.try_divide(F.lit(1.0), F.col("num_regions").cast("double")))
