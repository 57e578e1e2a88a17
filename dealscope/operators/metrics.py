"""Windowed metrics over event feeds.

Deal metrics (per group: row count; sum, avg, min and max of piece size;
avg, min and max of price; sum, avg, min and max of lifetime value;
approximate distinct labels, providers, clients and pairs) are computed in
one aggregation whose partial results combine before the shuffle. Distinct
counts use HyperLogLog sketches that are exact for small groups.

Sliding windows are rolled up from one pre-aggregate per day instead of
copying each row into every window that holds it: sums, counts and extremes
merge exactly, and distinct counts merge through HyperLogLog sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import utc_date, utc_hour

# Output name -> source column of the approximate distinct counts.
DISTINCT_COLUMNS = {
    "approx_labels": "label",
    "approx_providers": "provider",
    "approx_clients": "client",
    "approx_pairs": "client_provider",
}
FOUR_DISTINCT = tuple(DISTINCT_COLUMNS)
LABELS_AND_CLIENTS = ("approx_labels", "approx_clients")

VALUE_METRICS = (
    "count", "sum_piece_size", "avg_piece_size", "min_piece_size", "max_piece_size",
    "avg_price", "min_price", "max_price", "sum_lifetime_value", "avg_lifetime_value",
    "min_lifetime_value", "max_lifetime_value",
)

DAY = "1 day"
SEVEN_DAYS = "7 days"


def sketch_input(column: str) -> Column:
    """Text for a HyperLogLog sketch. Sketches skip empty strings, so every
    value gets a constant prefix: distinct values stay distinct, '' counts,
    and NULL stays NULL (not counted)."""
    return F.concat(F.lit("#"), F.col(column))


def distinct_agg(name: str, keys: Sequence[str]) -> Column:
    source = DISTINCT_COLUMNS[name]
    if source in keys:
        # The column is a group key: it has one value per group.
        return F.when(F.col(source).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return approx_distinct(source)


def approx_distinct(column: str) -> Column:
    """Approximate count of distinct non-NULL values.

    A DataSketches HyperLogLog sketch (lgConfigK 12): exact while a group has
    few values (the sketch keeps them as a list), about 1.6% relative error
    beyond; partial sketches merge before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(column)))


def _value_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum("piece_size_double").alias("sum_piece_size"),
        F.avg("piece_size_double").alias("avg_piece_size"),
        F.min("piece_size_double").alias("min_piece_size"),
        F.max("piece_size_double").alias("max_piece_size"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("lifetime_value").alias("sum_lifetime_value"),
        F.avg("lifetime_value").alias("avg_lifetime_value"),
        F.min("lifetime_value").alias("min_lifetime_value"),
        F.max("lifetime_value").alias("max_lifetime_value"),
    ]


def window_columns(window: str = "window") -> list[Column]:
    """Flatten a window struct into window_start, window_end and date."""
    return [F.col(f"{window}.start").alias("window_start"),
            F.col(f"{window}.end").alias("window_end"),
            utc_date(F.col(f"{window}.start")).alias("date")]


def deal_metrics(deals: DataFrame, duration: str, keys: Sequence[str] = (),
                 distinct: Sequence[str] = FOUR_DISTINCT,
                 with_hour: bool = False, time_col: str = "messageTime") -> DataFrame:
    """Deal metrics per event-time window of ``duration`` and ``keys``.

    ``deals`` must carry the columns of ``enrich_deals``. Rows without event
    time are ignored; NULL keys form their own groups. Windows are aligned to
    the Unix epoch, so days start at 00:00 UTC and 7-day windows on Thursdays.
    ``slide`` makes overlapping windows (used on streams; batch reports roll
    sliding windows up with ``sliding_deal_metrics``).
    """
    grouped = deals.where(F.col(time_col).isNotNull()).groupBy(
        F.window(time_col, duration).alias("window"), *keys)
    out = grouped.agg(*_value_aggs(), *[distinct_agg(d, keys).alias(d) for d in distinct])
    hour = [utc_hour(F.col("window.start")).alias("hour")] if with_hour else []
    return out.select(*window_columns(), *hour, *keys, *VALUE_METRICS, *distinct)


def partial_deal_metrics(deals: DataFrame, group: Sequence, distinct: Sequence[str],
                         time_col: str = "messageTime") -> DataFrame:
    """Mergeable deal metrics per ``group``: counts and sums with their
    non-NULL counts, extremes, and HyperLogLog sketches for ``distinct``."""
    sketches = [F.hll_sketch_agg(sketch_input(DISTINCT_COLUMNS[d])).alias(d) for d in distinct]
    return (deals.where(F.col(time_col).isNotNull()).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("piece_size_double").alias("s_size"),
                 F.count("piece_size_double").alias("n_size"),
                 F.min("piece_size_double").alias("min_piece_size"),
                 F.max("piece_size_double").alias("max_piece_size"),
                 F.sum("price").alias("s_price"),
                 F.count("price").alias("n_price"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.sum("lifetime_value").alias("s_value"),
                 F.count("lifetime_value").alias("n_value"),
                 F.min("lifetime_value").alias("min_lifetime_value"),
                 F.max("lifetime_value").alias("max_lifetime_value"),
                 *sketches))


def _combined(sketches: Sequence[str]) -> list[Column]:
    """Aggregates that make one partial result of many."""
    sums = ("count", "s_size", "n_size", "s_price", "n_price", "s_value", "n_value")
    values = ("piece_size", "price", "lifetime_value")
    return [*[F.sum(c).alias(c) for c in sums],
            *[F.min(f"min_{c}").alias(f"min_{c}") for c in values],
            *[F.max(f"max_{c}").alias(f"max_{c}") for c in values],
            *[F.hll_union_agg(d).alias(d) for d in sketches]]


def combine_partials(partials: DataFrame, group: Sequence, sketches: Sequence[str],
                     more: dict[str, Column] | None = None) -> DataFrame:
    """``partial_deal_metrics`` rows summed up per ``group``, still mergeable;
    ``more`` adds further aggregates."""
    return partials.groupBy(*group).agg(
        *_combined(sketches), *[c.alias(name) for name, c in (more or {}).items()])


def merge_deal_metrics(partials: DataFrame, group: Sequence, distinct: Sequence[str],
                       exact: dict[str, Column] | None = None) -> DataFrame:
    """Combine ``partial_deal_metrics`` rows per ``group`` into the final
    metric columns; ``exact`` adds distinct counts computed directly."""
    return combine_partials(partials, group, distinct, exact).withColumns({
        **{d: F.hll_sketch_estimate(d) for d in distinct},
        "sum_piece_size": F.col("s_size"),
        "avg_piece_size": F.col("s_size") / F.col("n_size"),
        "avg_price": F.col("s_price") / F.col("n_price"),
        "sum_lifetime_value": F.col("s_value"),
        "avg_lifetime_value": F.col("s_value") / F.col("n_value"),
    })


def sliding_deal_metrics(deals: DataFrame, keys: Sequence[str] = (),
                         distinct: Sequence[str] = LABELS_AND_CLIENTS,
                         days: int = 7, time_col: str = "messageTime") -> DataFrame:
    """Deal metrics over ``days``-day windows starting at every UTC midnight.

    Pre-aggregates per (day, keys), then spreads each day's partial result to
    the ``days`` windows that hold it and merges. Batch only; streams use
    ``stream_seven_day_metrics``.
    """
    day = F.window(time_col, DAY).start.alias("day")
    daily = partial_deal_metrics(deals, [day, *keys], distinct, time_col)
    merged = merge_deal_metrics(spread_to_windows(daily, days), ["window_start", *keys],
                                distinct)
    return merged.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
        utc_date("window_start").alias("date"), *keys, *VALUE_METRICS, *distinct)


def spread_to_windows(daily: DataFrame, days: int) -> DataFrame:
    """Copy each per-day row to the ``days`` windows starting on that day or
    up to ``days - 1`` days before it."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset")
    return (daily.select("*", offset)
            .withColumn("window_start",
                        F.col("day") - F.make_dt_interval(days=F.col("_offset")))
            .drop("_offset", "day"))


def window_means(df: DataFrame, time_col: str, duration: str, keys: Sequence[str],
                 values: dict[str, str]) -> DataFrame:
    """Plain means of ``values`` (output name -> column) per window and keys."""
    out = (df.where(F.col(time_col).isNotNull())
           .groupBy(F.window(time_col, duration).alias("window"), *keys)
           .agg(*[F.avg(c).alias(name) for name, c in values.items()]))
    return out.select(*window_columns(), *keys, *values)


def _mean_parts(values: dict[str, str]) -> list[Column]:
    return [f(c).alias(f"{p}_{name}") for name, c in values.items() for p, f in (("s", F.sum), ("n", F.count))]


def _merged_means(parts: DataFrame, group: Sequence, values: dict[str, str]) -> DataFrame:
    merged = parts.groupBy(*group).agg(*[F.sum(f"{p}_{name}").alias(f"{p}_{name}") for name in values for p in "sn"])
    return merged.withColumns({name: F.col(f"s_{name}") / F.col(f"n_{name}") for name in values})


def sliding_means(df: DataFrame, time_col: str, keys: Sequence[str],
                  values: dict[str, str], days: int = 7) -> DataFrame:
    """Means over ``days``-day windows starting at every UTC midnight, rolled
    up from per-day sums and counts."""
    day = F.window(time_col, DAY).start.alias("day")
    daily = df.where(F.col(time_col).isNotNull()).groupBy(day, *keys).agg(*_mean_parts(values))
    merged = _merged_means(spread_to_windows(daily, days), ["window_start", *keys], values)
    return merged.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
        utc_date("window_start").alias("date"), *keys, *values)


# On streams, 7-day windows are merged from closed days: a row becomes part of one
# sum per day and key, and only finished days meet the seven windows that hold them.

def _closed_days_to_windows() -> Column:
    return F.window(F.window_time("window"), SEVEN_DAYS, DAY).alias("window")


def _days(df: DataFrame, time_col: str, keys: Sequence[str]):
    return df.where(F.col(time_col).isNotNull()).groupBy(F.window(time_col, DAY).alias("window"), *keys)


def stream_seven_day_metrics(deals: DataFrame, keys: Sequence[str],
                             distinct: Sequence[str] = LABELS_AND_CLIENTS) -> DataFrame:
    """``sliding_deal_metrics`` of a stream, each window when it closes."""
    days = partial_deal_metrics(deals, [F.window("messageTime", DAY).alias("window"), *keys], distinct)
    merged = merge_deal_metrics(days, [_closed_days_to_windows(), *keys], distinct)
    return merged.select(*window_columns(), *keys, *VALUE_METRICS, *distinct)


def stream_seven_day_means(df: DataFrame, time_col: str, keys: Sequence[str],
                           values: dict[str, str]) -> DataFrame:
    """``sliding_means`` of a stream, each window when it closes."""
    days = _days(df, time_col, keys).agg(*_mean_parts(values))
    return _merged_means(days, [_closed_days_to_windows(), *keys], values).select(
        *window_columns(), *keys, *values)


def stream_seven_day_counts(df: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
    """``sliding_counts`` of a stream, each window when it closes."""
    days = _days(df, time_col, keys).agg(F.count(F.lit(1)).alias("count"))
    return (days.groupBy(_closed_days_to_windows(), *keys).agg(F.sum("count").alias("count"))
            .select(*window_columns(), *keys, "count"))


def window_counts(df: DataFrame, time_col: str, duration: str,
                  keys: Sequence[str]) -> DataFrame:
    """Row count per window and keys."""
    out = (df.where(F.col(time_col).isNotNull())
           .groupBy(F.window(time_col, duration).alias("window"), *keys).count())
    return out.select(*window_columns(), *keys, "count")


def sliding_counts(df: DataFrame, time_col: str, keys: Sequence[str],
                   days: int = 7) -> DataFrame:
    """Row counts over ``days``-day windows starting at every UTC midnight."""
    day = F.window(time_col, DAY).start
    daily = (df.where(F.col(time_col).isNotNull())
             .groupBy(day.alias("day"), *keys).agg(F.count(F.lit(1)).alias("count")))
    merged = spread_to_windows(daily, days).groupBy("window_start", *keys).agg(
        F.sum("count").alias("count"))
    return merged.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
        utc_date("window_start").alias("date"), *keys, "count")
