"""Column expressions shared by every report. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from dealscope.functions.columns import (
    GENESIS_UNIX_SECONDS,
    EPOCH_SECONDS,
    as_double,
    chain_epoch_of,
    chain_time,
    id_number,
    lifetime_value,
    pair_key,
    utc_date,
    utc_hour,
)

__all__ = [
    "GENESIS_UNIX_SECONDS", "EPOCH_SECONDS", "as_double", "chain_epoch_of", "chain_time",
    "id_number", "lifetime_value", "pair_key", "utc_date", "utc_hour",
]
