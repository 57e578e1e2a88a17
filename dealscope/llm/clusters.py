"""Clusters of vectors around their means, with exact whole-number arithmetic.

Vectors and centroids go through the Walsh-Hadamard transform, which only adds
and subtracts. Squared distances between transforms are those between vectors
times the length, and most of a difference shows in the coarse coefficients,
which come first. So differences add up from coarse to fine: as soon as a
centroid's sum exceeds the whole distance of a better one it is out, and only
the rest go on to the last coefficient.

Vectors of another length, and those that are null or hold null or non-finite
components, belong to no cluster. Repeated rows and null keys are clustered like
any others. With fewer vectors than centroids there are fewer clusters; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.vectors import complete, matrix, totals, whole_numbers
from dealscope.session import saved

#: Coefficients added between two looks at which centroids are out.
STEP = 8


def butterflies(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of rows whose length is a power of two; twice is the length times the rows."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(shape)
        half *= 2
    return rows


def coarse_first(length: int) -> np.ndarray:
    """Order of the coefficients by how often their pattern changes sign."""
    patterns = butterflies(np.eye(length, dtype="i8"))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1))


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals) of each row, and its squared distance; all are coefficients."""
    length = rows.shape[1]
    sums = ((rows[:, None, :STEP] - centroids[None, :, :STEP]) ** 2).sum(axis=2)
    bound = ((rows - centroids[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(sums <= bound[:, None])
    left = sums[row, centroid]
    for start in range(STEP, length, STEP):
        part = slice(start, start + STEP)
        left = left + ((rows[row, part] - centroids[centroid, part]) ** 2).sum(axis=1)
        stays = left <= bound[row]
        row, centroid, left = row[stays], centroid[stays], left[stays]
    whole = np.full(sums.shape, np.iinfo("i8").max)
    whole[row, centroid] = left
    best = whole.argmin(axis=1)
    return best, whole[np.arange(len(rows)), best] // length


def moved(coefficients: DataFrame, centroids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Centroids (as vectors) that are the means of their rows; those without rows stay."""
    length = len(order)
    now = butterflies(centroids)[:, order]

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        rows, total = matrix(batch["coefficients"], length), np.zeros((len(now), length + 1), "i8")
        np.add.at(total, nearest(rows, now)[0], np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        return total

    total = totals(coefficients, sums, (len(now), length + 1)).astype(object)
    sums_of_vectors = butterflies(total[:, np.argsort(order)]) // length
    return np.array([s // n if n else old for s, n, old in zip(sums_of_vectors, total[:, length], centroids, strict=True)],
                    "i8")


def clustered(table: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10,
              length: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every vector of the given length, a power of two.

    Centroids start as the vectors whose keys have the smallest SHA-256 under the
    seed. Columns: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), and a checksum of
    the cluster's centroid.
    """
    order = coarse_first(length)

    @F.arrow_udf("array<int>")
    def transformed(found: pa.Array) -> pa.Array:
        rows = butterflies(matrix(found, length))[:, order].astype("i4")
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="i4") * length, rows.ravel())

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def placed(found: pa.Array) -> pa.Array:
        best, distance = nearest(matrix(found, length), coefficients_of)
        return pa.StructArray.from_arrays([pa.array(best.astype("i4")), pa.array(distance)], ["cluster", "distance"])

    usable = complete(F.col(vector)) & (F.size(vector) == length)
    rows = saved(table.where(usable).select(
        F.col(key).alias("vec_id"), transformed(whole_numbers(F.col(vector), scale)).alias("coefficients")), "vectors")
    mark = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(mark, "coefficients").limit(clusters).select("coefficients").collect()
    if not first:
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))))
    centroids = butterflies(np.array([r[0] for r in first], "i8")[:, np.argsort(order)]) // length
    for _ in range(rounds):
        before, centroids = centroids, moved(rows, centroids, order)
        if (before == centroids).all():  # further rounds would change nothing
            break
    coefficients_of = butterflies(centroids)[:, order]
    found = saved(rows.select("vec_id", placed("coefficients").alias("found")).select("vec_id", "found.*"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = found.sparkSession.createDataFrame(
        [(c, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, d in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                            "inertia", "centroid_sha256")
