"""One stored table of partial deal results, from which every deal report is answered.

Each micro-batch of new feed files adds one part: mergeable sums, extremes and a
label sketch per hour, provider, client and verified flag. So the feed is read
once, whatever the number of reports, and late rows and open windows count as soon
as they arrive.

Parts are kept as ``sinks.parts`` has it; ``compact`` merges them into one, which
readers then take instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.functions.columns import pair_key
from dealscope.operators.metrics import (DAY, FOUR_DISTINCT, LABELS_AND_CLIENTS,
                                         SEVEN_DAYS, VALUE_METRICS, combine_partials, distinct_agg,
                                         merge_deal_metrics, partial_deal_metrics, sketch_input,
                                         spread_to_windows)
from dealscope.plans.deals import HOUR, with_client_names
from dealscope.sinks.parts import adding, batches_of, current_parts, new_part
from dealscope.streaming.reports import ONE_MINUTE

LABELS = ("approx_labels",)
KEYS = ("hour", "provider", "client", "verifiedDeal")

#: Report -> window and keys, as the reports over the feed itself have them.
REPORTS = {
    "deals_hourly": (HOUR, ()),
    "deals_hourly_by_verified": (HOUR, ("verifiedDeal",)),
    "deals_daily": (DAY, ()),
    "deals_daily_by_verified": (DAY, ("verifiedDeal",)),
    "deals_weekly": (SEVEN_DAYS, ()),
    "deals_weekly_by_verified": (SEVEN_DAYS, ("verifiedDeal",)),
    "deals_daily_by_provider": (DAY, ("provider",)),
    "deals_daily_by_provider_verified": (DAY, ("provider", "verifiedDeal")),
    "deals_daily_by_client": (DAY, ("client",)),
    "deals_daily_by_client_verified": (DAY, ("client", "verifiedDeal")),
    "deals_daily_by_pair": (DAY, ("client_provider",)),
    "deals_daily_by_pair_verified": (DAY, ("client_provider", "verifiedDeal")),
    "deals_hourly_by_pair_verified": (HOUR, ("client_provider", "verifiedDeal")),
}
NAMED_REPORTS = {"deals_daily_by_client_name": DAY, "deals_hourly_by_client_name": HOUR}


def partials(deals: DataFrame) -> DataFrame:
    """The partial results that a batch of the enriched deal feed adds."""
    hour = F.window("messageTime", HOUR).start.alias("hour")
    return partial_deal_metrics(deals, [hour, *KEYS[1:]], LABELS)


def extend(deals: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add every new file of a deal stream to the store, each once."""
    add = adding(store, lambda batch, path: partials(batch).write.parquet(path))
    return (deals.writeStream.queryName("deal_store").foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start())


def read(spark: SparkSession, store: str) -> DataFrame:
    """Partial results of all stored batches; a key has a row in every part that it occurs in."""
    parts = current_parts(spark, store)
    if not parts:
        raise FileNotFoundError(f"no deals stored under {store}")
    return spark.read.parquet(*parts)


def compact(spark: SparkSession, store: str) -> None:
    """Merge all parts into one. Older parts stay, for readers that have begun with them."""
    parts = current_parts(spark, store)
    if len(parts) > 1:
        merged = new_part(store, batches_of(parts[0])[0], batches_of(parts[-1])[1])
        combine_partials(spark.read.parquet(*parts), KEYS, LABELS).write.parquet(merged)


def window_report(stored: DataFrame, duration: str, keys: tuple[str, ...]) -> DataFrame:
    """Deal metrics per window and keys."""
    counts = {name: distinct_agg(name, keys) for name in FOUR_DISTINCT if name not in LABELS}
    window = F.window("hour", duration).alias("window")
    return (merge_deal_metrics(stored, [window, *keys], LABELS, counts)
            .withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")}))


def seven_day_by_provider(stored: DataFrame) -> DataFrame:
    """Metrics over 7-day windows that start at every midnight, from one partial result a day."""
    clients = {"approx_clients": F.hll_sketch_agg(sketch_input("client"))}
    days = combine_partials(stored, [F.window("hour", DAY).start.alias("day"), "provider"], LABELS, clients)
    merged = merge_deal_metrics(spread_to_windows(days, 7), ["window_start", "provider"], LABELS_AND_CLIENTS)
    return merged.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 7 DAYS"))


def reports(stored: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """Every deal report, open windows and late rows included."""
    rows = stored.withColumn("client_provider", pair_key())
    named = with_client_names(rows, names)
    found = {name: window_report(rows, *window_and_keys) for name, window_and_keys in REPORTS.items()}
    found |= {name: window_report(named, duration, ("client_name",)) for name, duration in NAMED_REPORTS.items()}
    return found | {"deals_7day_by_provider": seven_day_by_provider(rows)}


def all_reports(stored: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of every deal report in one table; keys and counts that a report lacks are NULL."""
    keys = {"provider": "provider", "client": "client", "client_provider": "pair", "client_name": "client_name",
            "verifiedDeal": "verified_deal"}

    def rows(report: str, found: DataFrame) -> DataFrame:
        def own(column: str, kind: str) -> Column:
            return F.col(column) if column in found.columns else F.lit(None).cast(kind)

        return found.select(
            F.lit(report).alias("report"), "window_start", "window_end",
            *[own(c, "boolean" if c == "verifiedDeal" else "string").alias(name) for c, name in keys.items()],
            *VALUE_METRICS, *[own(c, "long").alias(c) for c in FOUR_DISTINCT])

    return reduce(DataFrame.union, [rows(*item) for item in reports(stored, names).items()])
