"""Comparing the rows of each group with one another, and joining up the links.

Groups can be large and uneven. A group beyond ``GROUP_ROWS`` is dealt into
shares, and each two shares meet in a task of their own, so that no task holds a
whole group and every pair of rows still meets exactly once. Tasks return counts
and the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.session import saved

GROUP_ROWS = 1000


def in_units(rows: DataFrame, group: str, row: str) -> DataFrame:
    """Deal rows to units (sorted by ``unit``) in which all pairs are to be compared.

    ``share`` is negative where all rows of the unit meet; elsewhere only rows of
    different shares do.
    """
    large = (rows.groupBy(group).agg(F.ceil(F.count("*") / GROUP_ROWS).alias("shares"))
             .where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    own, other = F.col("share"), F.col("other")
    return (rows.join(large, group, "left")
            .withColumn("share", F.pmod(F.xxhash64(row), shares))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
            .withColumn("unit", F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
            .withColumn("share", F.when(own == other, F.lit(-1)).otherwise(own))
            .drop("shares", "other")
            .repartition("unit").sortWithinPartitions("unit"))


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no unit is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        units = batch["unit"].to_numpy()
        cut = int(np.searchsorted(units, units[-1]))
        if held and (cut or held[-1]["unit"][-1].as_py() != units[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def close_pairs(table: pa.Table, close: Callable[[np.ndarray, np.ndarray], np.ndarray]
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers of a unit for which close() holds, by distance in the table."""
    unit, share = table["unit"].to_numpy(), table["share"].to_numpy()
    left, step = np.arange(len(unit)), 1
    while len(left := left[left + step < len(unit)]):
        left = left[unit[left] == unit[left + step]]
        right = left + step
        meet = (share[left] < 0) | (share[left] != share[right])
        a, b = left[meet], right[meet]
        if len(a):
            hit = close(a, b)
            yield a[hit], b[hit]
        step += 1


class Forest:
    """Joins rows by links and keeps one link per joined row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        new = root[left] != root[right]
        for a, b in zip(left[new].tolist(), right[new].tolist(), strict=True):
            while a != root[a]:
                a = root[a]
            while b != root[b]:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if new.any():
            while (root[root] != root).any():
                root[:] = root[root]


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b: long), as node and root, its smallest node.

    Alternates two steps on all nodes at once: a node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. The links shrink
    to stars around the roots in about a logarithmic number of rounds. Nodes
    without a link are absent.
    """
    edges = saved(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = saved(small.where("a <> b").distinct(), "links")
        if (new := digest(edges)) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def digest(edges: DataFrame) -> tuple:
    mixed: Column = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mixed % 1_000_000_007), F.bit_xor(mixed)).first())
