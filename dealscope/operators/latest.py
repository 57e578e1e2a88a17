"""Latest state per key, decided by event time rather than arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ORDER = ("timestamp", "epoch")


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  columns: dict[str, str | Column] | Sequence[str],
                  order: Sequence[str] = DEFAULT_ORDER,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key with ``columns`` taken from the newest row.

    The newest row has the greatest ``order`` tuple. Its fields win even when
    they are NULL, so a failed observation clears older values. Of rows that tie,
    the same one wins in every run, whatever their order. ``columns``
    maps output names to source columns (a list keeps names). ``extra`` adds
    plain aggregates over all of the key's rows. ``max_by`` combines partial
    results before the shuffle, so a hot key costs no more than any other.
    Works on streams (complete or update mode).
    """
    if not isinstance(columns, dict):
        columns = {c: c for c in columns}
    fields = {k: F.col(v) if isinstance(v, str) else v for k, v in columns.items()}
    types = df.select(*[c.alias(k) for k, c in fields.items()]).schema
    tie = F.xxhash64(*[fields[t.name] for t in types if not isinstance(t.dataType, T.MapType)])
    record = F.struct(*[c.alias(k) for k, c in fields.items()])
    aggs = [F.max_by(record, F.struct(*[F.col(c) for c in order], tie)).alias("_latest")]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_latest.{k}").alias(k) for k in columns],
                      *(extra or {}).keys())
