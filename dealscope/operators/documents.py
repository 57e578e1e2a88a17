"""Published JSON documents built with Spark's JSON writer.

Two shapes: a keyed document ``{header..., <name>: {key: record}}`` and a row
list ``{header..., rows: [record, ...]}`` sorted by its key columns. A
document is one row, so it holds one record per key of a dimension
(providers, IPs, locations), never fact rows; ``shards`` splits a document
by a hash of its key when a dimension outgrows one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(header: dict[str, Column]) -> list[Column]:
    return [c.alias(k) for k, c in header.items()]


def keyed_document(records: DataFrame, key: str, name: str, header: dict[str, Column],
                   values: Sequence[str] | str | None = None, keep_nulls: bool = False,
                   group_cols: Sequence[str] = (), shards: int = 1) -> DataFrame:
    """One JSON document per group: ``{header, name: {key: record}}``.

    ``values`` lists the record's columns (all but key and group columns by
    default); a single column name makes bare values. NULL keys are dropped.
    Records omit NULL fields unless ``keep_nulls``.
    """
    if values is None:
        values = [c for c in records.columns if c != key and c not in group_cols]
    value = F.col(values) if isinstance(values, str) else F.struct(*values)
    groups = list(group_cols)
    if shards > 1:
        records = records.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)))
        groups.append("shard")
    entries = F.collect_list(F.struct(F.col(key).alias("key"), value.alias("value")))
    grouped = (records.where(F.col(key).isNotNull()).groupBy(*groups)
               .agg(F.map_from_entries(entries).alias(name)))
    doc = F.struct(*_header(header), F.col(name))
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return grouped.select(*groups, F.to_json(doc, options).alias("document"))


def row_list_document(records: DataFrame, sort_cols: Sequence[str], header: dict[str, Column],
                      group_cols: Sequence[str] = (), list_name: str = "rows") -> DataFrame:
    """One JSON document per group: ``{header, rows: [records]}``, records
    sorted by ``sort_cols`` and omitting NULL fields."""
    rest = [c for c in records.columns if c not in sort_cols and c not in group_cols]
    record = F.struct(*sort_cols, *rest)
    grouped = records.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(record)).alias(list_name))
    doc = F.struct(*_header(header), F.col(list_name))
    return grouped.select(*group_cols, F.to_json(doc).alias("document"))
