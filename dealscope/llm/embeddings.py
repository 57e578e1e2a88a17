"""Near-duplicate vectors by spherical-cap filters.

Filters are unit directions from random product codes: the dimensions are rotated
and dealt to blocks, each block has its own random directions, and a filter joins
one of each. A vector passes the filters whose direction lies within a cap around
it. They are found by list decoding: block by block, only prefixes that can still
exceed the threshold go on. Vectors meet in the filters that they share, and
pairs are verified in double precision.

The cap is the smaller the more vectors there are, so that the vectors of a
filter stay about as many. Filters of one code depend on each other, so there are
``CODES`` codes, each dealing the dimensions anew, and their size is found by
trial: it grows until random pairs at the threshold share no filter with a chance
of ``MISSED`` at most. The rotation makes this hold wherever the vectors' weight lies.

Vectors that are null or zero, or have null or non-finite components, have no
link; so have those whose number of dimensions differs from each other. Equal
vectors are compared once and then count for all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.groups import Forest, close_pairs, components, in_units, whole_units
from dealscope.session import saved

#: Chance that two vectors at the threshold share no filter.
MISSED = float(np.exp(-6))
#: Random pairs on which this chance is measured.
TRIALS = 4000
#: Vectors that pass a filter on average.
FILTER_ROWS = 30
CODES, BLOCKS = 64, 2
#: Vectors with fewer dimensions are embedded in so many, where directions are plenty.
LEAST_DIMENSIONS = 32


@dataclass
class Filters:
    rotation: np.ndarray  # (dimensions, rotated dimensions)
    deals: np.ndarray  # (codes, rotated dimensions): their order before they are cut into blocks
    directions: np.ndarray  # (codes, blocks, directions, block dimensions)
    threshold: float


def cap(share: float, dimensions: int) -> float:
    """Cosine that a random direction exceeds with this chance."""
    angles = np.linspace(0, np.pi, 400_001)
    below = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return float(np.cos(np.interp(share, below / below[-1], angles)))


def filters_for(total: int, dimensions: int, similarity: float) -> Filters:
    """Filters for so many vectors, as few as find similar pairs reliably."""
    rng = np.random.default_rng(7)
    size = -(-max(dimensions, LEAST_DIMENSIONS) // BLOCKS)
    rotation = np.linalg.qr(rng.standard_normal((BLOCKS * size, dimensions)))[0].T
    deals = np.array([rng.permutation(BLOCKS * size) for _ in range(CODES)])
    threshold = cap(min(0.05, FILTER_ROWS / max(total, 1)), BLOCKS * size)
    left, side = unit(rng.standard_normal((TRIALS, dimensions))), rng.standard_normal((TRIALS, dimensions))
    side = unit(side - np.einsum("ij,ij->i", side, left)[:, None] * left)
    right = unit(similarity * left + np.sqrt(1 - similarity ** 2) * side)
    each = 4
    while True:
        directions = unit(rng.standard_normal((CODES, BLOCKS, each, size))) / np.sqrt(BLOCKS)
        found = Filters(rotation, deals, directions, threshold)
        shared = shared_filters(left, right, found)
        if (shared == 0).mean() <= MISSED:
            return found
        # Independent filters would need this mean; dependent ones need more.
        each = int(np.ceil(each * max(1.1, np.sqrt(-np.log(MISSED) / max(shared.mean(), 0.1)))))


def shared_filters(left: np.ndarray, right: np.ndarray, filters: Filters) -> np.ndarray:
    """Number of filters that both vectors of each pair pass."""
    counts, step = [], slice_rows(filters)
    for at in range(0, len(left), step):
        (a, f), (b, g) = (passed(side[at:at + step], filters) for side in (left, right))
        most = CODES * filters.directions.shape[2] ** BLOCKS
        both = np.intersect1d(a * most + f, b * most + g, assume_unique=True) // most
        counts.append(np.bincount(both, minlength=len(left[at:at + step])))
    return np.concatenate(counts)


def first_shared(passes: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least filter that both rows of each pair pass; the filters of row i are passes[ends[i]:ends[i + 1]]."""
    if not len(left):
        return np.zeros(0, "i8")
    most, keys = int(passes.max()) + 1, []
    for rows in (left, right):
        sizes = ends[rows + 1] - ends[rows]
        pair = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(pair)) + np.repeat(ends[rows] - (np.cumsum(sizes) - sizes), sizes)
        keys.append(pair * most + passes[at])
    both = np.intersect1d(*keys, assume_unique=True)
    return both[np.unique(both // most, return_index=True)[1]] % most


def slice_rows(filters: Filters) -> int:
    """Vectors to decode at once, fewer where there are many directions."""
    return max(1, 80_000 // max(40, filters.directions.shape[2]))


def passed(vectors: np.ndarray, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter numbers of all filters that the unit vectors exceed, by row."""
    turned, found = vectors @ filters.rotation, []
    for number, (deal, directions) in enumerate(zip(filters.deals, filters.directions, strict=True)):
        blocks, each, size = directions.shape
        scores = np.matmul(turned[:, deal].reshape(-1, blocks, size).transpose(1, 0, 2), directions.transpose(0, 2, 1))
        best = scores.max(axis=2)
        rows, chosen, sums = np.arange(len(vectors)), np.full(len(vectors), number), np.zeros(len(vectors))
        for b in range(blocks):
            needed = filters.threshold - best[b + 1:].sum(axis=0)[rows]
            at, last = np.nonzero(scores[b][rows] + sums[:, None] > needed[:, None])
            sums = sums[at] + scores[b][rows[at], last]
            rows, chosen = rows[at], chosen[at] * each + last
        found.append((rows, chosen))
    rows, chosen = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(rows, kind="stable")
    return rows[order], chosen[order]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype("f8")
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    similarity: float = 0.9) -> DataFrame:
    """Number of direct links and component (its smallest key) of every vector."""
    rows = table.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("v", lambda x: x != 0)
    distinct = saved(rows.where(usable).groupBy("v")
                     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = distinct.select("node", F.lit(0).cast("long").alias("other"), F.lit(0).cast("long").alias("links")).limit(0)
    sizes = distinct.groupBy(F.size("v").alias("d")).count().orderBy("d").collect()
    for size in sizes:
        links = links.union(linked(distinct.where(F.size("v") == size["d"]), size["count"], size["d"], similarity))
    links = saved(links, "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("others"))
    roots = components(links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(counts, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = named.join(names, "root").select(
        "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where(usable).join(found, "v").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked(distinct: DataFrame, total: int, dimensions: int, similarity: float) -> DataFrame:
    """Links that join similar vectors, and counts of all similar ones.

    Rows (node, other, links): ``other`` is a node linked to this one or null, and
    the sum of ``links`` is the number of rows whose vectors are similar.
    """
    filters = filters_for(total, dimensions, similarity)
    step = slice_rows(filters)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                row, passes = passed(unit_vectors(batch["v"], dimensions), filters)
                ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))
                lists = pa.ListArray.from_arrays(
                    pa.array([0, *ends.tolist()], pa.int32()), pa.array(passes))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passes), taken["node"], taken["copies"], taken["v"], lists.take(pa.array(row))],
                    ["filter", "node", "copies", "v", "passes"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            table = table.combine_chunks()
            column = lambda name: table[name].chunk(0)
            vectors, forest = unit_vectors(column("v"), dimensions), Forest(table.num_rows)
            here, node, copies = (column(c).to_numpy() for c in ("filter", "node", "copies"))
            passes = column("passes").flatten().to_numpy()
            ends = column("passes").offsets.to_numpy() - column("passes").offsets[0].as_py()
            links = np.zeros(table.num_rows, "i8")
            similar = lambda a, b: np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity
            for a, b in close_pairs(table, similar):
                forest.join(a, b)
                # A pair that shares several filters counts in the first of them.
                first = first_shared(passes, ends, a, b) == here[a]
                np.add.at(links, a[first], copies[b[first]])
                np.add.at(links, b[first], copies[a[first]])
            root = forest.root
            joined = root != np.arange(len(root))
            some = joined | (links > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[root[some]], mask=~joined[some]), pa.array(links[some])],
                ["node", "other", "links"])

    passing = distinct.select("node", "copies", "v").mapInArrow(
        decode, "filter long, node long, copies long, v array<double>, passes array<long>")
    return in_units(passing, "filter", "node").mapInArrow(verify, "node long, other long, links long")
