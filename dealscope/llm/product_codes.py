"""Short codes for vectors: each part of a vector names an entry of a codebook.

Codebooks are fitted to all vectors in rounds. The distinct parts are written
once, in lexicographic order and with their number of copies, so that a task
holds neighbours, which form a trie with few branches near the root. Going
through it depth first, a node adds one dimension to the distances between its
prefix and all entries, and everything below shares that sum. Small subtrees are
finished at once: the nearest entry takes the part, weighted by its copies.

Vectors that are null or hold null or non-finite components have no code.
Shorter vectors count as filled up with zeros. Repeated rows, null keys and null
labels get codes like any others; with fewer vectors than entries, codebooks are
shorter. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.vectors import complete, matrix, totals, whole_numbers
from dealscope.session import saved

#: Parts below a trie node that are finished together at most, and how many a branch must have to be worth its step.
SUBTREE, BRANCH = 2048, 16
#: Whole numbers up to here are exact in floating point, whose products are faster.
EXACT = 1 << 53


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equals) of each part, and its squared distance.

    parts: distinct rows in lexicographic order.
    """
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = "f8" if 4 * parts.shape[1] * largest ** 2 < EXACT else "i8"
    parts, entries = parts.astype(kind), entries.astype(kind)
    # What the dimensions from each depth on add to a distance, but for the part's own share.
    tails = np.cumsum((entries ** 2)[:, ::-1], axis=1)[:, ::-1]
    codes, distances = np.empty(len(parts), "i8"), np.empty(len(parts), "i8")
    open_nodes = [(0, len(parts), 0, np.zeros(len(entries), kind))]
    while open_nodes:
        first, last, depth, above = open_nodes.pop()
        if last - first > BRANCH:
            column = parts[first:last, depth]
            starts = [first, *(first + 1 + np.flatnonzero(column[1:] != column[:-1])).tolist(), last]
            if last - first > SUBTREE or last - first >= BRANCH * (len(starts) - 1):
                open_nodes += [(a, b, depth + 1, above + (parts[a, depth] - entries[:, depth]) ** 2)
                               for a, b in zip(starts, starts[1:], strict=False)]
                continue
        found = np.tile(above, (last - first, 1))
        if depth < parts.shape[1]:
            rest = parts[first:last, depth:]
            found += (rest ** 2).sum(axis=1)[:, None] + tails[:, depth] - 2 * (rest @ entries[:, depth:].T)
        codes[first:last] = best = found.argmin(axis=1)
        distances[first:last] = found[np.arange(last - first), best]
    return codes, distances


def distinct_parts(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Parts by position with their number of copies, neighbours together."""
    each = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                                    lambda i: F.slice("vector", i * width + 1, width)))
    return (vectors.select(each.alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("copies"))
            .repartitionByRange("position", "part").sortWithinPartitions("position", "part"))


def refined(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (position, entry, dimension) whose entries are the means of their parts."""
    positions, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((positions, entries, width + 1), "i8")
        position, rows = batch["position"].to_numpy(), matrix(batch["part"], width)
        copies = batch["copies"].to_numpy()[:, None]
        for p in np.unique(position).tolist():
            at = position == p
            codes, _ = nearest(rows[at], books[p])
            np.add.at(total[p], codes, np.hstack([rows[at], np.ones((at.sum(), 1), "i8")]) * copies[at])
        return total

    total = totals(parts, sums, (positions, entries, width + 1))
    count = total[..., width:]
    return np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Code and error of every vector, in place of the vector."""
    width = books.shape[2]

    @F.arrow_udf("struct<code:string,error:bigint>")
    def codes(found: pa.Array) -> pa.Array:
        rows, code, error = matrix(found, len(books) * width), np.zeros((len(found), len(books)), "u1"), np.zeros(len(found), "i8")
        for p, entries in enumerate(books):
            parts, place = np.unique(rows[:, p * width:(p + 1) * width], axis=0, return_inverse=True)
            best, distance = nearest(parts, entries)
            code[:, p] = best[place.ravel()]
            error += distance[place.ravel()]
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)],
                                          ["code", "error"])

    return vectors.withColumn("found", codes("vector")).select("vec_id", "label", "found.*")


def compressed(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
               parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Code (two hex digits for each part) and error of every vector.

    Codebooks start as the parts of the vectors with the smallest keys; there are
    at most 256 entries. Columns: vec_id, code, error, label_error (over all
    vectors with an equal label) and a checksum of the codebooks.
    """
    whole = table.where(complete(F.col(vector))).select(
        F.col(key).alias("vec_id"), F.col(label).alias("label"), whole_numbers(F.col(vector), scale).alias("vector"))
    whole = saved(whole, "vectors")
    width = -(-(whole.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    missing = F.lit(parts * width) - F.size("vector")
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), missing)))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    books = np.array([r[0] for r in first], "i8").reshape(-1, parts, width).transpose(1, 0, 2)
    if len(first):
        distinct = saved(distinct_parts(whole, parts, width), "parts")
        for _ in range(rounds):
            books = refined(distinct, books)
    found = saved(coded(whole, books), "codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")))
