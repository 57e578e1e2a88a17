"""Provider power reports: windowed means, latest power, backfilled history
and the per-provider views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import chain_time, id_number, utc_date
from dealscope.operators.asof import claim_snapshots, report_changes
from dealscope.operators.latest import latest_by_key
from dealscope.operators.metrics import (DAY, sliding_means, window_counts,
                                         window_means, sliding_counts)
from dealscope.operators.shaping import numbered

POWER_MEANS = {"avg_raw_byte_power": "rawBytePower",
               "avg_quality_adj_power": "qualityAdjPower"}


def hourly(power: DataFrame) -> DataFrame:
    """Plain mean of each provider's samples per UTC hour, zeros included."""
    return window_means(power, "timestamp", "1 hour", ["miner"], POWER_MEANS)


def daily(power: DataFrame) -> DataFrame:
    """Plain mean of each provider's samples per UTC day, zeros included."""
    return window_means(power, "timestamp", DAY, ["miner"], POWER_MEANS)


def seven_day(power: DataFrame) -> DataFrame:
    """Means over 7-day windows starting every UTC midnight."""
    return sliding_means(power, "timestamp", ["miner"], POWER_MEANS)


def latest(power: DataFrame) -> DataFrame:
    """Per miner: the newest sample's powers and the highest each ever reached."""
    return latest_by_key(
        power, ["miner"],
        {"epoch": "epoch", "timestamp": "timestamp", "raw_byte_power": "rawBytePower",
         "quality_adj_power": "qualityAdjPower"},
        extra={"max_raw_byte_power": F.max("rawBytePower"),
               "max_quality_adj_power": F.max("qualityAdjPower")})


def daily_csv_rows(daily_rows: DataFrame) -> DataFrame:
    """Daily power shaped for a four-column SQL table: IDs starting 'f' only."""
    return (daily_rows.where(F.col("miner").startswith("f"))
            .select("date", F.col("miner").alias("provider"),
                    F.col("avg_raw_byte_power").alias("raw_byte_power"),
                    F.col("avg_quality_adj_power").alias("quality_adj_power")))


def provider_series(power: DataFrame, miner: str) -> DataFrame:
    """One provider's hourly mean quality-adjusted power, in time order. The
    provider filter runs before the aggregation and reaches the scan."""
    rows = hourly(power.where(F.col("miner") == F.lit(miner)))
    return rows.select("window_start", "avg_quality_adj_power").orderBy("window_start")


def providers_in_id_order(power: DataFrame) -> DataFrame:
    """Distinct providers numbered in numeric order of their IDs (f02345
    before f013456), non-numeric IDs last."""
    miners = (power.where(F.col("miner").isNotNull()).select("miner").distinct()
              .withColumn("n", id_number("miner")))
    out = numbered(miners, [F.col("n").asc_nulls_last(), F.col("miner").asc()])
    return out.select("position", "miner", "n").orderBy("position")


def claims_with_event_time(claims: DataFrame) -> DataFrame:
    """Claims with the time their height starts and its UTC date; a height
    before chain genesis fails the job."""
    # A filter is kept whatever columns are read later, so even a count fails.
    valid = F.when(F.col("height") < 0,
                   F.raise_error(F.lit("power claim height before chain genesis"))
                   .cast("boolean")).otherwise(True)
    timed = claims.where(valid).withColumn("event_time", chain_time("height"))
    return timed.select("height", "miner_id", "raw_byte_power", "quality_adj_power",
                        "event_time", utc_date("event_time").alias("date"))


def claim_snapshot_rows(claims: DataFrame) -> DataFrame:
    """Each provider's claimed power at every UTC midnight from its first
    claim on, carried forward."""
    return claim_snapshots(claims).select("epoch", "timestamp", "miner",
                                          "raw_byte_power", "quality_adj_power")


def history_backfill(claims: DataFrame) -> DataFrame:
    """Daily snapshots in the power feed's shape, a fall to zero reported once."""
    return report_changes(claim_snapshots(claims)).select(
        "epoch", "timestamp", "miner", "raw_byte_power", "quality_adj_power")


def scorecard(deal_daily_by_provider: DataFrame, power_daily_rows: DataFrame) -> DataFrame:
    """Deals made beside mean power per (provider, date), keys from either side."""
    d = deal_daily_by_provider.select(
        F.col("provider").alias("d_provider"), F.col("date").alias("d_date"),
        F.col("count").alias("deals"), "sum_piece_size")
    p = power_daily_rows.select("miner", F.col("date").alias("p_date"),
                                "avg_raw_byte_power", "avg_quality_adj_power")
    joined = d.join(p, (d["d_provider"] == p["miner"]) & (d["d_date"] == p["p_date"]),
                    "full_outer")
    return joined.select(F.coalesce("d_provider", "miner").alias("provider"),
                         F.coalesce("d_date", "p_date").alias("date"),
                         "deals", "sum_piece_size", "avg_raw_byte_power",
                         "avg_quality_adj_power")


def dht_daily(dht: DataFrame) -> DataFrame:
    """DHT lookups per provider and UTC day, found or not."""
    return window_counts(dht, "timestamp", DAY, ["miner"])


def dht_seven_day(dht: DataFrame) -> DataFrame:
    """DHT lookups per provider over 7-day windows starting every midnight."""
    return sliding_counts(dht, "timestamp", ["miner"])


def feed_counts(**feeds: DataFrame) -> DataFrame:
    """Row count of each named feed, all rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("feed"),
                                                              "count")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_with_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (miner, date): the mean of the live samples (``daily``), or
    where there is none the power that the rebuilt history (rows in the power
    feed's format) has for that date. Repeated history changes nothing."""
    past = latest_by_key(history.withColumn("date", utc_date("timestamp")), ["miner", "date"],
                         {"past_raw": "rawBytePower", "past_qa": "qualityAdjPower"})
    rows = live.withColumn("live", F.lit(True)).join(past, ["miner", "date"], "full")
    return rows.select(
        "miner", "date",
        F.when(F.col("live"), F.col("avg_raw_byte_power")).otherwise(F.col("past_raw")).alias("avg_raw_byte_power"),
        F.when(F.col("live"), F.col("avg_quality_adj_power")).otherwise(F.col("past_qa"))
        .alias("avg_quality_adj_power"),
        F.when(F.col("live"), "live").otherwise("history").alias("source"))
