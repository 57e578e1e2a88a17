"""Long-running jobs that keep groups of reports current from landed feeds.

Each job reads its feeds as streams with a one-minute watermark and starts
one query per report, each with its own checkpoint under
``<checkpoints>/<report>`` and its output under ``<out>/<report>``.
Dimensions (client names, bridges) are read once when the job starts; a
new bridge version takes effect on the next start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealscope.functions.columns import utc_date
from dealscope.operators.allocation import join_locations
from dealscope.operators.metrics import (DAY, DISTINCT_COLUMNS, SEVEN_DAYS, approx_distinct,
                                         deal_metrics, stream_seven_day_counts,
                                         stream_seven_day_means, stream_seven_day_metrics,
                                         window_counts, window_means)
from dealscope.plans import deals as deal_plans
from dealscope.plans import network, power as power_plans, regions
from dealscope.sinks.files import folder_key
from dealscope.sources import readers
from dealscope.sources.feeds import read_feed
from dealscope.sources.schemas import FEEDS
from dealscope.streaming.reports import start_append, start_snapshot, wait_all

HOUR = "1 hour"


class ReportRunner:
    """Starts a job's reports, one query and checkpoint folder per report,
    and remembers where each writes and in which form."""

    def __init__(self, out: str, checkpoints: str, trigger: dict | None,
                 partitions: int | None = None):
        self.out = out.rstrip("/")
        self.checkpoints = checkpoints.rstrip("/")
        self.trigger = trigger
        self.partitions = partitions
        self.queries: dict[str, StreamingQuery] = {}
        self.kinds: dict[str, str] = {}

    def append(self, name: str, df: DataFrame, partition_by=(), fmt="json", wide=False):
        """Text keys name folders ``by_<key>`` (see ``folder_key``); the rows keep
        them as they are, whatever their length or script."""
        text = [c for c in partition_by if df.schema[c].dataType == T.StringType()]
        df = df.withColumns({f"by_{c}": folder_key(df, c) for c in text})
        partition_by = [f"by_{c}" if c in text else c for c in partition_by]
        self.kinds[name] = fmt
        self.queries[name] = start_append(
            df, name, f"{self.out}/{name}", f"{self.checkpoints}/{name}",
            partition_by, fmt, self.trigger, self.partitions, wide)

    def snapshot(self, name: str, df: DataFrame, shape=None, single_file=False,
                 partition_by=()):
        self.kinds[name] = "snapshot"
        self.queries[name] = start_snapshot(
            df, name, f"{self.out}/{name}", f"{self.checkpoints}/{name}", shape,
            single_file=single_file, trigger=self.trigger, partitions=self.partitions,
            partition_by=partition_by)

    def paths(self) -> dict:
        """Report name -> (output folder, kind: json, csv or snapshot)."""
        return {name: (f"{self.out}/{name}", self.kinds[name]) for name in self.queries}


def _running_count(feed: DataFrame, name: str) -> DataFrame:
    """Running row count of a feed (complete-mode state of one number)."""
    return feed.groupBy(F.lit(name).alias("feed")).agg(F.count(F.lit(1)).alias("count"))


def _csv_rows(df: DataFrame) -> DataFrame:
    return df.drop("window_start", "window_end")


def deal_stream_reports(deals: DataFrame, names: DataFrame, bridges: DataFrame,
                        run: ReportRunner) -> None:
    """All deal reports over a deal stream."""
    verified = {"verifiedDeal": "verified_deal"}

    def m(duration, keys=(), distinct=None, with_hour=False):
        kw = {} if distinct is None else {"distinct": distinct}
        out = deal_metrics(deals, duration, keys, with_hour=with_hour, **kw)
        return out.withColumnsRenamed({**verified, "client_provider": "pair"})

    run.append("deals_hourly", m(HOUR), ["date"])
    run.append("deals_hourly_by_verified", m(HOUR, ["verifiedDeal"]), ["date"])
    run.append("deals_daily", m(DAY), ["date"])
    run.append("deals_daily_by_verified", m(DAY, ["verifiedDeal"]), ["date"])
    run.append("deals_weekly", m(SEVEN_DAYS), ["date"])
    run.append("deals_weekly_by_verified", m(SEVEN_DAYS, ["verifiedDeal"]), ["date"])
    run.append("deals_daily_by_provider", m(DAY, ["provider"]), ["date", "provider"])
    by_pv = m(DAY, ["provider", "verifiedDeal"])
    run.append("deals_daily_by_provider_verified", by_pv, ["date", "provider"])
    run.append("deals_daily_by_provider_verified_csv", _csv_rows(by_pv), fmt="csv")
    run.append("deals_7day_by_provider", stream_seven_day_metrics(deals, ["provider"]),
               ["window_start"], wide=True)
    run.append("deals_daily_by_client", m(DAY, ["client"]), ["date", "client"])
    run.append("deals_daily_by_client_verified", m(DAY, ["client", "verifiedDeal"]),
               ["date", "client"])
    run.append("deals_hourly_by_pair_verified",
               m(HOUR, ["client_provider", "verifiedDeal"], with_hour=True), ["date", "hour"], wide=True)
    run.append("deals_daily_by_pair", m(DAY, ["client_provider"]), ["date"], wide=True)
    run.append("deals_daily_by_pair_verified", m(DAY, ["client_provider", "verifiedDeal"]),
               ["date"], wide=True)
    named = deal_plans.with_client_names(deals, names)
    run.append("deals_daily_by_client_name", deal_metrics(named, DAY, ["client_name"]),
               ["client_name", "date"])
    run.append("deals_hourly_by_client_name",
               deal_metrics(named, HOUR, ["client_name"], with_hour=True),
               ["client_name", "date"])
    deal_region_streams(deals, bridges, run)


def deal_region_streams(deals: DataFrame, bridges: DataFrame, run: ReportRunner,
                        appends: bool = True) -> None:
    """Regional deal totals rewritten each batch (open day and late rows
    included); with ``appends``, closed days' splits and statistics are also
    appended as they close. The state holds sums per provider and day; only
    these meet the bridges."""
    timed = deals.where(F.col("messageTime").isNotNull())
    if appends:
        closed = timed.groupBy(F.window("messageTime", DAY).alias("window"), "provider")
        splits = regions.located_splits(closed.agg(*regions.day_sums()), bridges, same_day())
        run.append("deal_region_splits", splits.select(
            "bridge", "provider", utc_date("window.start").alias("date"), "region", "count",
            "sum_piece_size", "sum_lifetime_value", "piece_size", "lifetime_value"),
            ["region", "date"])
        days = closed.agg(*regions.day_sums(), *regions.day_statistics())
        stats = join_locations(days, bridges, "provider").groupBy(same_day(), "bridge", "region").agg(
            F.sum("n").alias("count"), *regions.location_statistics(approx_distinct("provider")))
        run.append("deal_region_stats", stats.select(
            "bridge", utc_date("window.start").alias("date"), "region", "count", "min_price",
            "max_price", "avg_price", *DISTINCT_COLUMNS))
    run.snapshot("deal_region_totals", timed.groupBy("provider", "date").agg(*regions.day_sums()),
                 shape=lambda days: regions.deal_totals(regions.located_splits(days, bridges)),
                 partition_by=["bridge"])


def same_day() -> Column:
    """The day window of rows that are already summed by day windows."""
    return F.window(F.window_time("window"), DAY).alias("window")


def power_stream_reports(power: DataFrame, run: ReportRunner,
                         with_regions: DataFrame | None = None) -> None:
    """Daily power means (JSON and CSV) and the latest power snapshot."""
    daily = window_means(power, "timestamp", DAY, ["miner"], power_plans.POWER_MEANS)
    run.append("power_daily", daily, ["date", "miner"])
    run.append("power_daily_csv", _csv_rows(daily), fmt="csv")
    run.snapshot("latest_power", power_plans.latest(power))
    if with_regions is not None:
        active = regions.active_power(power).where(F.col("timestamp").isNotNull())
        closed = active.groupBy(F.window("timestamp", DAY).alias("window"), "miner")
        averages = regions.located_averages(closed.agg(*regions.power_day_sums()), with_regions,
                                            same_day())
        run.append("power_region_averages", averages.select(
            "bridge", "miner", utc_date("window.start").alias("date"), "region", "split_count",
            "avg_raw_byte_power", "avg_quality_adj_power", "raw_byte_power",
            "quality_adj_power"), ["date"])
        days = active.groupBy("miner", utc_date("timestamp").alias("date"))
        run.snapshot("power_region_totals", days.agg(*regions.power_day_sums()),
                     shape=lambda sums: regions.power_totals(
                         regions.located_averages(sums, with_regions)),
                     partition_by=["bridge"])


def power_window_streams(power: DataFrame, run: ReportRunner) -> None:
    """Hourly and 7-day power means, each window appended once when it closes,
    in a folder per provider and first day of the window."""
    means = power_plans.POWER_MEANS
    run.append("power_hourly", window_means(power, "timestamp", HOUR, ["miner"], means),
               ["date", "miner"])
    run.append("power_7day", stream_seven_day_means(power, "timestamp", ["miner"], means),
               ["date", "miner"])


def feed_health(spark: SparkSession, feeds: str) -> DataFrame:
    """Running record count and newest event time per observation feed and UTC
    date, over all feeds as one stream. Rows without a time, such as unreadable
    lines, count under a NULL date; no watermark, so late rows count too."""
    timed = [read_feed(spark, feeds, name, streaming=True, watermark=False)
             .select(F.lit(name).alias("feed"), F.col(time_column).alias("time"))
             for name, (_, time_column) in FEEDS.items() if time_column]
    return (reduce(DataFrame.unionByName, timed)
            .groupBy("feed", utc_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("time").alias("newest_time")))


def deals_job(spark: SparkSession, feeds: str, out: str, checkpoints: str,
              trigger: dict | None = None, partitions: int | None = None) -> dict:
    """Every deal report and the latest asks, from the deal and ask feeds."""
    run = ReportRunner(out, checkpoints, trigger, partitions)
    deals = readers.deals(spark, feeds, streaming=True)
    names = read_feed(spark, feeds, "client_names")
    bridges = readers.newest_bridge_rows(spark, feeds)
    deal_stream_reports(deals, names, bridges, run)
    asks = readers.asks(spark, feeds, streaming=True)
    run.snapshot("latest_asks", network.latest_asks(asks), single_file=True)
    run.snapshot("feed_record_counts", _running_count(asks, "asks"))
    wait_all(list(run.queries.values()), drain=bool(trigger and trigger.get("availableNow")))
    return run.paths()


def production_job(spark: SparkSession, feeds: str, out: str, checkpoints: str,
                   trigger: dict | None = None,
                   partitions: int | None = None) -> dict:
    """Power, provider info, DHT, address IPs and both geolocation feeds:
    archives, daily reports and latest snapshots."""
    run = ReportRunner(out, checkpoints, trigger, partitions)
    power = readers.dated_feed(spark, feeds, "power_samples", streaming=True)
    power_stream_reports(power, run)
    power_window_streams(power, run)
    info = readers.dated_feed(spark, feeds, "provider_info", streaming=True)
    run.snapshot("latest_provider_info", network.latest_provider_info(info))
    dht = readers.dated_feed(spark, feeds, "dht_addrs", streaming=True)
    run.snapshot("latest_dht_addrs", network.latest_dht(dht))
    run.append("dht_counts_daily", window_counts(dht, "timestamp", DAY, ["miner"]), ["date"])
    run.append("dht_counts_7day", stream_seven_day_counts(dht, "timestamp", ["miner"]),
               ["window_start"], wide=True)
    ips = readers.dated_feed(spark, feeds, "multiaddr_ips", streaming=True)
    run.snapshot("latest_multiaddr_ips", network.latest_multiaddr_ips(ips))
    geo = readers.dated_feed(spark, feeds, "geolite2_lookups", streaming=True)
    run.append("geolite2_archive", geo, ["ip", "date"])
    run.snapshot("latest_geolite2", network.latest_geolite2(geo))
    baidu = readers.dated_feed(spark, feeds, "baidu_lookups", streaming=True)
    run.append("baidu_archive", baidu, ["ip", "date"])
    run.snapshot("latest_baidu", network.latest_baidu(baidu))
    run.snapshot("feed_record_counts", _running_count(power, "power")
                 .unionByName(_running_count(info, "info")))
    wait_all(list(run.queries.values()), drain=bool(trigger and trigger.get("availableNow")))
    return run.paths()


def staging_job(spark: SparkSession, feeds: str, out: str, checkpoints: str,
                trigger: dict | None = None, partitions: int | None = None) -> dict:
    """Base and regional reports for power and deals, against separate
    staging folders (``out`` and ``checkpoints`` name them)."""
    run = ReportRunner(out, checkpoints, trigger, partitions)
    bridges = readers.newest_bridge_rows(spark, feeds)
    power = readers.dated_feed(spark, feeds, "power_samples", streaming=True)
    power_stream_reports(power, run, with_regions=bridges)
    deals = readers.deals(spark, feeds, streaming=True)
    run.append("deals_daily", deal_metrics(deals, DAY), ["date"])
    run.append("deals_hourly", deal_metrics(deals, HOUR), ["date"])
    deal_region_streams(deals, bridges, run)
    wait_all(list(run.queries.values()), drain=bool(trigger and trigger.get("availableNow")))
    return run.paths()


def power_only_job(spark: SparkSession, feeds: str, out: str, checkpoints: str,
                   trigger: dict | None = None,
                   partitions: int | None = None) -> dict:
    """Only the base power reports: daily means with CSV, latest power."""
    run = ReportRunner(out, checkpoints, trigger, partitions)
    power = readers.dated_feed(spark, feeds, "power_samples", streaming=True)
    power_stream_reports(power, run)
    wait_all(list(run.queries.values()), drain=bool(trigger and trigger.get("availableNow")))
    return run.paths()


def deals_daily_by_verified_stream(spark: SparkSession, feeds: str, out: str,
                                   checkpoint: str, trigger: dict | None = None,
                                   partitions: int | None = None) -> None:
    """Daily deal metrics by verified flag, appended as days close. Run it
    again with the same ``checkpoint`` to resume after a stop: windows
    already emitted are not emitted again."""
    deals = readers.deals(spark, feeds, streaming=True)
    rows = deal_metrics(deals, DAY, ["verifiedDeal"]).withColumnRenamed(
        "verifiedDeal", "verified_deal")
    q = start_append(rows, "deals_daily_by_verified", out, checkpoint, ["date"],
                     trigger=trigger or {"availableNow": True}, partitions=partitions)
    wait_all([q], drain=bool((trigger or {"availableNow": True}).get("availableNow")))
