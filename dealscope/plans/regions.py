"""Regional reports: deal and power activity shared across provider locations.

Deals and power samples are first reduced to one partial aggregate per
provider and day; only those rows meet the bridge. Sums, counts and
extremes are exact after the reduction; distinct counts travel as
HyperLogLog sketches. A deal counts once in each of its provider's
locations, so location deal counts add up to more than the true total, while
allocated size and value add up to the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.columns import utc_date
from dealscope.operators.metrics import sketch_input
from dealscope.operators.allocation import (BRIDGE_KINDS, NO_REGION, allocated, join_locations,
                                            split_count)
from dealscope.session import checkpoint_root

ORDER = ("bridge", "date", "region")


def day_sums() -> list[Column]:
    """What a provider's deals of a day add to its locations' totals."""
    return [F.count(F.lit(1)).alias("n"), F.sum("piece_size_double").alias("size"),
            F.sum("lifetime_value").alias("value")]


def day_statistics() -> list[Column]:
    """What a provider's deals of a day add to its locations' statistics."""
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            F.sum("price").alias("s_price"), F.count("price").alias("n_price"),
            F.hll_sketch_agg(sketch_input("label")).alias("labels"),
            F.hll_sketch_agg(sketch_input("client")).alias("clients"),
            F.hll_sketch_agg(sketch_input("client_provider")).alias("pairs")]


def located_splits(days: DataFrame, bridges: DataFrame, day: str | Column = "date") -> DataFrame:
    """Provider-days (``day_sums``) shared across the providers' locations."""
    joined = join_locations(days, bridges, "provider", BRIDGE_KINDS)
    return joined.groupBy("bridge", "provider", day, "region").agg(
        F.sum("n").alias("count"),
        F.sum("size").alias("sum_piece_size"),
        F.sum("value").alias("sum_lifetime_value"),
        F.sum(allocated("size")).alias("piece_size"),
        F.sum(allocated("value")).alias("lifetime_value"))


def deal_splits(deals: DataFrame, bridges: DataFrame) -> DataFrame:
    """Per (bridge, provider, date, region): joined deal rows, whole sums of
    size and value, and the allocated sums. ``bridges`` holds the newest
    version of each kind (``latest_bridges``)."""
    days = (deals.where(F.col("messageTime").isNotNull())
            .groupBy("provider", "date").agg(*day_sums()))
    return located_splits(days, bridges)


def deal_totals(splits: DataFrame) -> DataFrame:
    """Per (bridge, date, region): deals, distinct providers and allocated
    size and value, sorted by (bridge, date, region)."""
    out = splits.groupBy(*ORDER).agg(
        F.sum("count").alias("deals"),
        F.count("provider").alias("providers"),
        F.sum("piece_size").alias("piece_size"),
        F.sum("lifetime_value").alias("lifetime_value"))
    return out.orderBy(*ORDER)


def _deal_location_days(deals: DataFrame, bridges: DataFrame) -> DataFrame:
    """Provider-day partial aggregates of deals (counts, sums, price range,
    distinct-value sketches), joined to every bridge kind's locations."""
    per_day = (deals.where(F.col("messageTime").isNotNull())
               .groupBy("provider", "date").agg(*day_sums(), *day_statistics()))
    return join_locations(per_day, bridges, "provider", BRIDGE_KINDS)


def location_statistics(providers: Column) -> list[Column]:
    return [
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        (F.sum("s_price") / F.sum("n_price")).alias("avg_price"),
        F.hll_sketch_estimate(F.hll_union_agg("labels")).alias("approx_labels"),
        providers.alias("approx_providers"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("approx_pairs"),
    ]


def deal_stats(deals: DataFrame, bridges: DataFrame) -> DataFrame:
    """Per (bridge, date, region): joined deal rows, price range and mean, and
    approximate distinct labels, providers, clients and pairs. Nothing is
    weighted by the location count."""
    joined = _deal_location_days(deals, bridges)
    return joined.groupBy(*ORDER).agg(F.sum("n").alias("count"), *location_statistics(F.count_distinct("provider")))


def regional_report(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Statistics left-joined to totals on (bridge, date, region); the totals'
    deal count wins. Sorted by (bridge, date, region), text by bytes."""
    t = totals.select(*ORDER, "deals", "providers", "piece_size", "lifetime_value")
    joined = stats.join(t, list(ORDER), "left")
    return joined.select(
        *ORDER, F.coalesce("deals", "count").alias("count"), "providers", "piece_size",
        "lifetime_value", "min_price", "max_price", "avg_price", "approx_labels",
        "approx_providers", "approx_clients", "approx_pairs").orderBy(*ORDER)


def deal_report(deals: DataFrame, bridges: DataFrame) -> DataFrame:
    """The regional report in one pass: statistics and totals come from the
    same joined provider-day rows, so every statistics key has its totals and
    one aggregation yields both."""
    joined = _deal_location_days(deals, bridges)
    out = joined.groupBy(*ORDER).agg(
        F.sum("n").alias("count"),
        F.count_distinct("provider").alias("providers"),
        F.sum(allocated("size")).alias("piece_size"),
        F.sum(allocated("value")).alias("lifetime_value"),
        *location_statistics(F.count_distinct("provider")))
    return out.select(*ORDER, "count", "providers", "piece_size", "lifetime_value",
                      "min_price", "max_price", "avg_price", "approx_labels",
                      "approx_providers", "approx_clients", "approx_pairs").orderBy(*ORDER)


def active_power(power: DataFrame) -> DataFrame:
    """Samples where either power is above zero."""
    return power.where((F.col("rawBytePower") > 0) | (F.col("qualityAdjPower") > 0))


def power_day_sums() -> list[Column]:
    return [F.sum("rawBytePower").alias("s_raw"), F.count("rawBytePower").alias("n_raw"),
            F.sum("qualityAdjPower").alias("s_qa"), F.count("qualityAdjPower").alias("n_qa")]


def located_averages(days: DataFrame, bridges: DataFrame, day: str | Column = "date") -> DataFrame:
    """Provider-days (``power_day_sums``) as means, shared across the locations."""
    joined = join_locations(days, bridges, "miner", BRIDGE_KINDS).withColumn(
        "split_count", split_count())
    grouped = joined.groupBy("bridge", "miner", day, "region", "split_count").agg(
        (F.sum("s_raw") / F.sum("n_raw")).alias("avg_raw_byte_power"),
        (F.sum("s_qa") / F.sum("n_qa")).alias("avg_quality_adj_power"),
        F.max(F.when(F.col("region") == NO_REGION, F.lit(1)).otherwise(F.col("num_regions")))
        .alias("_divisor"))
    share = F.when(F.col("split_count").isNotNull(), F.col("_divisor").cast("double"))
    return grouped.withColumns({
        "raw_byte_power": F.try_divide(F.col("avg_raw_byte_power"), share),
        "quality_adj_power": F.try_divide(F.col("avg_quality_adj_power"), share)}).drop("_divisor")


def power_averages(power: DataFrame, bridges: DataFrame) -> DataFrame:
    """Per (bridge, miner, date, region, split_count): mean powers of active
    samples, whole and shared by the provider's location count."""
    days = (active_power(power).where(F.col("timestamp").isNotNull())
            .groupBy("miner", utc_date("timestamp").alias("date")).agg(*power_day_sums()))
    return located_averages(days, bridges)


def power_totals(averages: DataFrame) -> DataFrame:
    """Per (bridge, date, region): miners, summed split counts and allocated
    powers, sorted by (bridge, date, region)."""
    out = averages.groupBy(*ORDER).agg(
        F.count("miner").alias("miners"),
        F.sum("split_count").alias("split_count"),
        F.sum("raw_byte_power").alias("raw_byte_power"),
        F.sum("quality_adj_power").alias("quality_adj_power"))
    return out.orderBy(*ORDER)


def daily_overview(deal_tot: DataFrame, power_tot: DataFrame) -> DataFrame:
    """Deal totals beside power totals per (bridge, date, region), keys from
    either side."""
    d = deal_tot.select(*ORDER, "deals", "providers", "piece_size", "lifetime_value")
    p = power_tot.select(*ORDER, "miners", "split_count", "raw_byte_power",
                         "quality_adj_power")
    return d.join(p, list(ORDER), "full_outer")


def regions_above(hierarchy: DataFrame) -> DataFrame:
    """Per (bridge, code): ``reached``, the set of the code itself and every
    code above it. ``hierarchy`` holds one version per bridge.

    Each step joins the known paths with themselves, so paths double in length
    until none is new; loops and several parents only repeat known pairs.
    """
    checkpoint_root(hierarchy.sparkSession)
    paths = (hierarchy.where("code IS NOT NULL AND parent IS NOT NULL")
             .select("bridge", "code", F.col("parent").alias("above")).distinct().checkpoint())
    known, found = -1, paths.count()
    while found > known:
        onward = paths.select("bridge", F.col("code").alias("above"), F.col("above").alias("next"))
        longer = paths.join(onward, ["bridge", "above"]).select(
            "bridge", "code", F.col("next").alias("above"))
        paths = paths.union(longer).distinct().checkpoint()
        known, found = found, paths.count()
    above = paths.groupBy("bridge", "code").agg(F.collect_set("above").alias("above"))
    return above.select("bridge", "code",
                        F.array_union(F.array("code"), F.col("above")).alias("reached"))


def hierarchy_totals(splits: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per (bridge, date, code): providers and allocated size and value of a
    location and everything below it. Synthetic bridges use the hierarchy of
    the bridge they stand in for; unlisted locations count for themselves."""
    above = regions_above(hierarchy).select(F.col("bridge").alias("_kind"),
                                            F.col("code").alias("_code"), "reached")
    kind = F.regexp_replace(splits["bridge"], "^syn_", "")
    joined = splits.join(above, (kind == above["_kind"]) & (splits["region"] == above["_code"]),
                         "left")
    spread = joined.withColumn("code", F.explode(F.coalesce("reached", F.array("region"))))
    amounts = [F.sum(c).alias(c) for c in ("piece_size", "lifetime_value")]
    return (spread.groupBy("bridge", "date", "code", "provider").agg(*amounts)
            .groupBy("bridge", "date", "code").agg(F.count("provider").alias("providers"), *amounts))


def restated_totals(deals: DataFrame, bridges: DataFrame) -> DataFrame:
    """Per (bridge, version, date, region): deal totals with that version's
    locations, and the allocated size under the bridge's version before.

    Providers listed in a version meet its rows by provider. The others fall
    into 'none'; they are summed per day and set of versions that lack them,
    and only these sums are repeated for each version.
    """
    days = (deals.where(F.col("messageTime").isNotNull())
            .groupBy("provider", "date").agg(*day_sums()))
    versions = bridges.select("bridge", "version").distinct()
    version = F.struct("bridge", "version")
    located = bridges.select("bridge", "version", F.col("miner").alias("provider"),
                             F.coalesce("region", F.lit(NO_REGION)).alias("region"),
                             F.col("numRegions").alias("num_regions"))
    listed = (days.join(located, "provider")
              .groupBy("bridge", "version", "date", "region", "provider")
              .agg(F.sum("n").alias("deals"), F.sum(allocated("size")).alias("piece_size"))
              .withColumn("providers", F.lit(1)).drop("provider"))

    known = (bridges.where("miner IS NOT NULL").groupBy(F.col("miner").alias("provider"))
             .agg(F.collect_set(version).alias("known")))
    every = versions.agg(F.sort_array(F.collect_list(version))).scalar()
    lacking = F.when(F.col("known").isNull(), every).otherwise(F.array_except(every, F.col("known")))
    unlisted = (days.join(known, "provider", "left").groupBy("date", lacking.alias("lacking"))
                .agg(F.sum("n").alias("deals"), F.count("provider").alias("providers"),
                     F.sum("size").alias("piece_size"))
                .withColumn("in", F.explode("lacking"))
                .select("in.*", "date", F.lit(NO_REGION).alias("region"), "deals", "providers",
                        "piece_size"))

    keys = ["bridge", "version", "date", "region"]
    sums = ("deals", "providers", "piece_size")
    totals = listed.unionByName(unlisted).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    following = versions.select("bridge", "version", F.lead("version").over(
        Window.partitionBy("bridge").orderBy("version")).alias("next"))
    both = totals.join(following, ["bridge", "version"]).withColumn("as", F.explode(F.array(
        F.struct(F.col("version").alias("v"), *sums, F.lit(None).cast("double").alias("before")),
        F.struct(F.col("next").alias("v"), *[F.lit(None).cast("long").alias(c) for c in sums[:2]],
                 F.lit(None).cast("double").alias("piece_size"),
                 F.col("piece_size").alias("before")))))
    return (both.where("as.v IS NOT NULL")
            .groupBy("bridge", F.col("as.v").alias("version"), "date", "region")
            .agg(*[F.max(f"as.{c}").alias(c) for c in sums],
                 F.max("as.before").alias("previous_piece_size")))
