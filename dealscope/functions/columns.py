"""Scalar column helpers: money text, chain time, UTC calendar fields, keys.

Dates and hours are computed from the instant itself (microseconds since the
Unix epoch), so results are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chain time: epoch e starts at Unix second GENESIS_UNIX_SECONDS + EPOCH_SECONDS * e.
GENESIS_UNIX_SECONDS = 1598306400
EPOCH_SECONDS = 30

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Plain and scientific decimal numbers; casting alone also takes 'NaN' or '1d'.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_double(c: str | Column) -> Column:
    """Numeric text as a double; NULL when the text is not a decimal number."""
    return F.when(_col(c).rlike(_DECIMAL), _col(c).try_cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (NULL stays NULL)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    hours = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def pair_key(client: str | Column = "client", provider: str | Column = "provider") -> Column:
    """Client and provider joined by '-', skipping NULL parts; never NULL."""
    return F.concat_ws("-", _col(client), _col(provider))


def lifetime_value(price: str | Column, start_epoch: str | Column,
                   end_epoch: str | Column, piece_size: str | Column) -> Column:
    """Total deal value in whole tokens.

    price is in the token's smallest unit per GiB per epoch; the product is
    evaluated in doubles from left to right, exactly in this order, so the
    rounding matches every consumer of the published figures.
    """
    duration = (_col(end_epoch) - _col(start_epoch)).cast("double")
    return (_col(price) * duration * _col(piece_size).cast("double")
            / F.lit(1e18) / F.lit(1024.0) / F.lit(1024.0) / F.lit(1024.0))


def chain_time(epoch: str | Column) -> Column:
    """Timestamp at which a chain epoch starts."""
    seconds = F.lit(GENESIS_UNIX_SECONDS) + F.lit(EPOCH_SECONDS) * _col(epoch)
    return F.timestamp_seconds(seconds)


def chain_epoch_of(ts: str | Column) -> Column:
    """Chain epoch in progress at a timestamp (floored); fails before genesis."""
    seconds = F.unix_seconds(_col(ts))
    epoch = F.floor((seconds - F.lit(GENESIS_UNIX_SECONDS)) / F.lit(EPOCH_SECONDS))
    return F.when(seconds < F.lit(GENESIS_UNIX_SECONDS),
                  F.raise_error(F.lit("time before chain genesis"))).otherwise(epoch)


def midnight_epochs(first: int, last: int) -> range:
    """Chain epochs of the UTC midnights from the first at or after ``first`` to
    the first at or after ``last``."""
    day = 86400 // EPOCH_SECONDS
    start, end = (e + (-e - GENESIS_UNIX_SECONDS // EPOCH_SECONDS) % day for e in (first, last))
    return range(start, end + 1, day)


def id_number(miner: str | Column) -> Column:
    """Numeric part of a provider ID ('f0' + digits) as a long, NULL if not numeric."""
    return F.substring(_col(miner), 3, (1 << 31) - 1).try_cast("long")
