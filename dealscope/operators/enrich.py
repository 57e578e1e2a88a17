"""Derived columns that every report of a feed relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import (as_double, lifetime_value, pair_key,
                                         utc_date, utc_hour)


def with_event_date(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``date``, the UTC date of the event time (NULL if it is NULL)."""
    return df.withColumn("date", utc_date(time_col))


def enrich_deals(deals: DataFrame) -> DataFrame:
    """Add the columns deal reports use.

    date and hour (UTC) of messageTime; client_provider, the pair key; price,
    provider_collateral_double and client_collateral_double, the money texts
    read as doubles; piece_size_double; lifetime_value (see
    ``functions.lifetime_value``).
    """
    return deals.withColumns({
        "date": utc_date("messageTime"),
        "hour": utc_hour("messageTime"),
        "client_provider": pair_key("client", "provider"),
        "price": as_double("storagePricePerEpoch"),
        "provider_collateral_double": as_double("providerCollateral"),
        "client_collateral_double": as_double("clientCollateral"),
        "piece_size_double": F.col("pieceSize").cast("double"),
    }).withColumn(
        "lifetime_value",
        lifetime_value("price", "startEpoch", "endEpoch", "pieceSize"))


def enrich_asks(asks: DataFrame) -> DataFrame:
    """Add ``date`` and both quoted prices as doubles."""
    return with_event_date(asks).withColumns({
        "price_double": as_double("price"),
        "verified_price_double": as_double("verifiedPrice"),
    })
