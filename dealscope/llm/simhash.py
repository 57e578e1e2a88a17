"""Near-duplicate documents by SimHash fingerprints.

Bit positions are grouped by how strongly they agree over the corpus, and the
allowed distance is dealt to the groups as unequal thresholds: two fingerprints
within the distance agree in at least one group up to its threshold. Dynamic
programming picks the thresholds, and the number of groups, with the least
expected work, which follows from how often each bit is set in all fingerprints.
Each fingerprint probes the values around its own in every group that has a
threshold; those that meet are verified on all bits.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows get equal results; null keys are no component's name unless it has
no other. Documents with equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.groups import Forest, close_pairs, components, in_units, whole_units
from dealscope.llm.shared import row_key
from dealscope.session import saved

BITS = 64
SEED = 42
#: Cost of sending a row to a task, in comparisons of two fingerprints.
ROW_COST = 200
SPREAD = np.arange(BITS, dtype="u8")


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text's word shingles; repeated shingles count each time."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", shingle) for t in texts], "u8").view("i8"))

    return fingerprints(text)


def simhash(text: str, shingle: int) -> int:
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = (map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
              if len(words) > shingle else [b" ".join(words)])
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], "<u8")
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    return int(((2 * ones > len(hashes)).astype("u8") << SPREAD).sum())


def agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of two bits set (64 by 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (batch["fp"].to_numpy().view("u8")[:, None] >> SPREAD & 1).astype("f8")
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(both.ravel().astype("i8"))], ["cell", "n"])

    rows = prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for row in rows:
        both[row["cell"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def bit_groups(share: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits to groups of like size, correlated bits together."""
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for g in range(count):
        group = [min(left, key=lambda b: abs(p[b] - 0.5))]
        left.remove(group[0])
        while len(group) < (BITS - sum(map(len, groups))) // (count - g):
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and their thresholds with the least expected work.

    With m groups the thresholds must sum to distance - m + 1; a group of
    threshold -1 is not probed.
    """
    share = both / max(total, 1)
    p = share.diagonal()
    best: tuple[float, list] = (np.inf, [])
    for m in range(1, distance + 2):
        groups = bit_groups(share, m)
        costs = []
        for group in groups:
            differ = np.array([1.0])  # chance of 0, 1, ... differing bits in the group
            for b in group:
                d = 2 * p[b] * (1 - p[b])
                differ = np.convolve(differ, [1 - d, d])
            cost = [0.0]
            for t in range(distance + 1):
                probes = sum(comb(len(group), k) for k in range(min(t, len(group)) + 1))
                meeting = total * total / 2 * differ[:2 * t + 1].sum() * probes
                cost.append(total * probes * ROW_COST + meeting)
            costs.append(cost)
        # least[s]: cheapest thresholds, each raised by one, that sum to s so far.
        goal = distance + 1
        least = {0: (0.0, [])}
        for cost in costs:
            new: dict[int, tuple[float, list]] = {}
            for s, (sum_so_far, chosen) in least.items():
                for t, c in enumerate(cost[:goal - s + 1]):
                    new[s + t] = min(new.get(s + t, (np.inf, [])), (sum_so_far + c, [*chosen, t - 1]))
            least = new
        best = min(best, (least[goal][0], list(zip(groups, least[goal][1], strict=True))))
    return [(group, t) for group, t in best[1] if t >= 0]


def similar(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within the distance of each other."""
    groups = plan(*agreement(prints), distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch["fp"].to_numpy().view("u8")
            for number, (group, threshold) in enumerate(groups):
                mask = np.bitwise_or.reduce(np.uint64(1) << SPREAD[group])
                # The group's number takes the place of the bits outside it.
                for k in range(threshold + 1):
                    for flipped in combinations(group, k):
                        change = np.uint64(sum(1 << b for b in flipped))
                        key = ((fp ^ change) & mask).view("i8")
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(fp), number)), pa.array(key), batch["fp"]],
                            ["part", "value", "fp"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            fp = table["fp"].to_numpy()
            raw, forest = fp.view("u8"), Forest(len(fp))
            for a, b in close_pairs(table, lambda a, b: np.bitwise_count(raw[a] ^ raw[b]) <= distance):
                forest.join(a, b)
            linked = forest.root != np.arange(len(fp))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fp[linked]), pa.array(fp[forest.root[linked]])], ["a", "b"])

    probes = (prints.select("fp").mapInArrow(probe, "part long, value long, fp long")
              .select(F.xxhash64("part", "value").alias("bucket"), "fp"))
    return in_units(probes, "bucket", "fp").select("unit", "share", "fp").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and component (its smallest key) of every document; one of each is kept."""
    docs = saved(docs.select(F.col(key).alias("doc_id"), row_key(F.col(key), F.col(text)).alias("row_key"),
                             fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    prints = saved(docs.groupBy("fp").agg(
        F.min("doc_id").alias("least"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("first")),
        "distinct-fingerprints")
    roots = components(similar(prints, distance)).withColumnRenamed("node", "fp")
    named = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"), F.min("first").alias("first"))
    return (docs.join(named.drop("first").join(names, "root").select("fp", "component_id", "first"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
                    (F.col("row_key") == F.col("first.row_key")).alias("kept"), "row_key"))
