"""Deal reports: windowed metrics by time and keys, per-deal rows, and the
short tables behind the daily report.

Every function takes the deal feed after ``enrich_deals`` (see
``sources.readers.deals``). Rows without messageTime are ignored; repeated
rows count each time, as the feed's consumers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import utc_date, utc_hour
from dealscope.operators.metrics import (DAY, FOUR_DISTINCT, LABELS_AND_CLIENTS,
                                         SEVEN_DAYS, VALUE_METRICS, deal_metrics,
                                         merge_deal_metrics, partial_deal_metrics,
                                         sliding_deal_metrics, window_columns)
from dealscope.operators.shaping import (last_n_rows, newest_closed_window_start,
                                         rows_of_window)

HOUR = "1 hour"


def _verified(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("verifiedDeal", "verified_deal")


def _pair(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("client_provider", "pair")


def hourly(deals: DataFrame) -> DataFrame:
    return deal_metrics(deals, HOUR)


def hourly_by_verified(deals: DataFrame) -> DataFrame:
    return _verified(deal_metrics(deals, HOUR, ["verifiedDeal"]))


def daily(deals: DataFrame) -> DataFrame:
    return deal_metrics(deals, DAY)


def daily_by_verified(deals: DataFrame) -> DataFrame:
    return _verified(deal_metrics(deals, DAY, ["verifiedDeal"]))


def weekly(deals: DataFrame) -> DataFrame:
    """7-day windows aligned to 1970-01-01, so weeks start Thursday 00:00 UTC."""
    return deal_metrics(deals, SEVEN_DAYS)


def weekly_by_verified(deals: DataFrame) -> DataFrame:
    return _verified(deal_metrics(deals, SEVEN_DAYS, ["verifiedDeal"]))


def daily_by_provider(deals: DataFrame) -> DataFrame:
    return deal_metrics(deals, DAY, ["provider"])


def daily_by_provider_verified(deals: DataFrame) -> DataFrame:
    return _verified(deal_metrics(deals, DAY, ["provider", "verifiedDeal"]))


def seven_day_by_provider(deals: DataFrame) -> DataFrame:
    """Per provider, 7-day windows starting every UTC midnight (each deal in
    seven windows), rolled up from daily partial aggregates."""
    return sliding_deal_metrics(deals, ["provider"], LABELS_AND_CLIENTS)


def daily_by_client(deals: DataFrame) -> DataFrame:
    return deal_metrics(deals, DAY, ["client"])


def daily_by_client_verified(deals: DataFrame) -> DataFrame:
    return _verified(deal_metrics(deals, DAY, ["client", "verifiedDeal"]))


def hourly_by_pair_verified(deals: DataFrame) -> DataFrame:
    out = deal_metrics(deals, HOUR, ["client_provider", "verifiedDeal"], with_hour=True)
    return _pair(_verified(out))


def daily_by_pair(deals: DataFrame) -> DataFrame:
    return _pair(deal_metrics(deals, DAY, ["client_provider"]))


def daily_by_pair_verified(deals: DataFrame) -> DataFrame:
    return _pair(_verified(deal_metrics(deals, DAY, ["client_provider", "verifiedDeal"])))


def with_client_names(deals: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join on client = address: unnamed clients drop out, and an
    address listed under k names yields k rows. The name list is a hand-kept
    dimension."""
    right = names.select(F.col("clientName").alias("client_name"),
                         F.col("address").alias("_address"))
    return deals.join(right, deals["client"] == right["_address"], "inner").drop("_address")


def by_client_name(deals: DataFrame, names: DataFrame, duration: str,
                   with_hour: bool = False) -> DataFrame:
    """Deal metrics per window and client name.

    Deals of clients without a name are left out first, since most have none.
    The others are reduced to one mergeable partial result per (window,
    client); only those rows meet the names (an address under k names
    yields k rows), and the partials merge per (window, name). Distinct
    clients are counted exactly, since the client is part of every partial.
    """
    sketched = ("approx_labels", "approx_providers", "approx_pairs")
    addresses = F.broadcast(names.select(F.col("address").alias("client")))
    partials = partial_deal_metrics(
        deals.join(addresses, "client", "left_semi"),
        [F.window("messageTime", duration).alias("window"), "client"], sketched)
    named = with_client_names(partials, names)
    merged = merge_deal_metrics(named, ["window", "client_name"], sketched,
                                exact={"approx_clients": F.count_distinct("client")})
    hour = [utc_hour(F.col("window.start")).alias("hour")] if with_hour else []
    return merged.select(*window_columns(), *hour, "client_name", *VALUE_METRICS,
                         *FOUR_DISTINCT)


def daily_by_client_name(deals: DataFrame, names: DataFrame) -> DataFrame:
    return by_client_name(deals, names, DAY)


def hourly_by_client_name(deals: DataFrame, names: DataFrame) -> DataFrame:
    return by_client_name(deals, names, HOUR, with_hour=True)


def samples(deals: DataFrame) -> DataFrame:
    """One row per (UTC day, dealId) from the copy with the newest messageTime,
    so re-delivered copies collapse. Every deal-day appears."""
    record = F.struct(
        F.col("pieceCid").alias("piece_cid"), F.col("pieceSize").alias("piece_size"),
        "provider", "label", F.col("startEpoch").alias("start_epoch"),
        F.col("startTime").alias("start_time"), F.col("endEpoch").alias("end_epoch"),
        F.col("endTime").alias("end_time"))
    out = (deals.where(F.col("messageTime").isNotNull() & F.col("dealId").isNotNull())
           .groupBy(utc_date("messageTime").alias("date"), F.col("dealId").alias("deal_id"))
           .agg(F.max_by(record, "messageTime").alias("r")))
    return out.select("date", "deal_id", "r.*")


def recent_daily_rows(deals: DataFrame, n: int = 14) -> DataFrame:
    """The newest ``n`` rows of daily metrics by verified flag, oldest first
    (NULL, false, true within a day). With both flags, 14 rows are 7 days."""
    rows = daily_by_verified(deals).select("window_start", "verified_deal", "count",
                                           "sum_piece_size")
    return last_n_rows(rows, ["window_start", "verified_deal"], n)


def size_units_daily(deals: DataFrame, n: int = 9) -> DataFrame:
    """Daily volume by verified flag in bytes, KiB, MiB, GiB and TiB for the
    ``n`` newest (date, flag) rows, as the daily report shows them."""
    daily_rows = (deals.where(F.col("messageTime").isNotNull())
                  .groupBy(utc_date("messageTime").alias("date"),
                           F.col("verifiedDeal").alias("verified_deal"))
                  .agg(F.count(F.lit(1)).alias("count"),
                       F.sum("piece_size_double").alias("bytes")))
    b = F.col("bytes")
    units = daily_rows.select("date", "verified_deal", "count", "bytes",
                              (b / 1024).alias("kib"), (b / 1024 ** 2).alias("mib"),
                              (b / 1024 ** 3).alias("gib"), (b / 1024 ** 4).alias("tib"))
    return last_n_rows(units, ["date", "verified_deal"], n)


def recent_pair_activity(deals: DataFrame, days: int = 14) -> DataFrame:
    """Hourly deal count and mean size per pair and verified flag, on the
    ``days`` newest dates that have deals."""
    timed = deals.where(F.col("messageTime").isNotNull())
    dates = (timed.select("date").distinct().orderBy(F.col("date").desc())
             .limit(days))
    recent = timed.join(F.broadcast(dates), "date", "left_semi")
    out = (recent.groupBy(F.window("messageTime", HOUR).alias("window"),
                          F.col("client_provider").alias("pair"),
                          F.col("verifiedDeal").alias("verified_deal"))
           .agg(F.count(F.lit(1)).alias("count"),
                F.avg("piece_size_double").alias("mean_piece_size")))
    dash = F.instr("pair", "-")
    return out.select(
        F.col("window.start").alias("window_start"), "pair",
        F.substring_index("pair", "-", 1).alias("client"),
        F.when(dash > 0, F.expr("substring(pair, instr(pair, '-') + 1)")).alias("provider"),
        "verified_deal", "count", "mean_piece_size")


def provider_latest_window(deals: DataFrame, as_of=None) -> DataFrame:
    """Each provider's 7-day metrics in the newest 7-day window closed by
    ``as_of`` (default: newest messageTime minus one minute). Only that
    window's seven days of deals are aggregated."""
    rows = newest_closed_window(deals, "messageTime", 7, seven_day_by_provider, as_of)
    return rows.select("window_start", "provider", "count", "sum_piece_size",
                       "sum_lifetime_value")


def newest_closed_window(df: DataFrame, time_col: str, days: int, report, as_of=None):
    """``report`` rows of the newest ``days``-day window closed by ``as_of``
    (default: newest event time minus one minute), computed from that
    window's rows only."""
    if as_of is None:
        as_of = default_as_of(df, time_col)
    start = newest_closed_window_start(df, time_col, days, as_of)
    rows = report(rows_of_window(df, time_col, start, days))
    return rows.where(F.col("window_start") == start)


def default_as_of(df: DataFrame, time_col: str):
    """Newest event time minus the one-minute watermark delay, as a scalar
    subquery evaluated by Spark."""
    newest = df.agg(F.max(time_col)).scalar()
    return newest - F.expr("INTERVAL 1 MINUTE")


def after_height(deals: DataFrame, mark) -> DataFrame:
    """Incremental load: deals published strictly above ``mark``, a height or
    a DataFrame of deals already loaded (its highest messageHeight)."""
    if isinstance(mark, DataFrame):
        mark = mark.agg(F.max("messageHeight")).scalar()
    else:
        mark = F.lit(mark)
    return (deals.where(F.col("messageHeight") > mark)
            .select("dealId", "messageHeight", "messageTime", "provider", "client",
                    "pieceCid", "pieceSize"))
