"""Removal of long byte strings that also start elsewhere in the corpus.

A string of ``length`` bytes that occurs twice contains the same shorter strings
in both places, and so the same anchor: the one of them whose checksum is
smallest. Starts with a common anchor form a run. Runs are compared by anchor: in
equal ones every start repeats. Where runs of an anchor differ, which happens at
the ends of a repeat, one of each kind is sent with its text, and the strings at
all of its starts are compared: together where an anchor has few kinds, else as
one row per string, counted by checksum, so that the rows sent grow only in
proportion to the kinds. No suffix has to be sorted, and mostly checksums and
positions are gathered from the corpus. Two strings count as equal if their
64-bit checksums agree.

Null texts are empty. Texts shorter than ``length`` stay whole. Rows that repeat
key and text are occurrences of their own, so that both lose what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.groups import GROUP_ROWS, whole_units
from dealscope.llm.shared import row_key
from dealscope.session import saved

#: Length of anchors, as a share of the strings that are compared.
ANCHOR = 0.36
#: Starts handled at once; positions take the low bits of an anchor's rank.
SPAN = 1 << 19
LOW = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(3).integers(0, 1 << 64, 256, dtype="u8")


def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, "u8")
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Checksums:
    """Checksums of all strings of a text, by start and length."""

    up = powers(BASE, 1 << 12)
    down = powers(pow(BASE, -1, 1 << 64), 1 << 12)

    def __init__(self, text: np.ndarray):
        if len(text) >= len(Checksums.up):
            size = 1 << int(len(text)).bit_length()
            Checksums.up, Checksums.down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(text) + 1, "u8")
        np.cumsum(LETTERS[text] * self.up[:len(text)], out=self.sums[1:])

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def runs(text: np.ndarray, length: int) -> np.ndarray:
    """Anchor, checksum, first start and number of starts of each run (a row each)."""
    anchor = int(length * ANCHOR)
    width, found = length - anchor + 1, []
    for first in range(0, len(text) - length + 1, SPAN):
        part = text[first:first + SPAN + length - 1]
        sums, starts = Checksums(part), np.arange(len(part) - anchor + 1)
        anchors = sums.at(starts, starts + anchor)
        # The smallest value of each window, the last of equal ones.
        rank = anchors & ~LOW | LOW - starts.astype("u8")
        blocks = np.pad(rank, (0, -len(rank) % width), constant_values=~np.uint64(0)).reshape(-1, width)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(part) - length + 1
        chosen = (LOW - (np.minimum(after[:count], before[width - 1:width - 1 + count]) & LOW)).astype("i8")
        start = np.flatnonzero(np.diff(chosen, prepend=-1))
        size = np.diff(start, append=count)
        found.append(np.stack([anchors[chosen[start]].view("i8"),
                               sums.at(start, start + size - 1 + length).view("i8") ^ size, start + first, size]))
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), "i8")


def as_bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), "u1")


def lists(found: list[np.ndarray], names: list[str]) -> pa.Array:
    """Arrays of structs from one (fields, rows) table each."""
    offsets = np.cumsum([0, *(f.shape[1] for f in found)], dtype="i4")
    columns = np.concatenate([np.zeros((len(names), 0), "i8"), *found], axis=1)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(map(pa.array, columns), names))


def repeated_starts(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and size of the parts of runs whose strings occur twice in a unit."""
    column = lambda name: table[name].to_numpy()
    unit, size = column("unit"), column("size")
    content = np.frombuffer(b"".join(table["text"].to_pylist()), "u1")
    owner = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    at = within + np.repeat(np.cumsum(size - 1 + length) - (size - 1 + length), size)
    sums = Checksums(content).at(at, at + length)
    order = np.lexsort((sums, unit[owner]))
    same = (sums[order][1:] == sums[order][:-1]) & (unit[owner[order]][1:] == unit[owner[order]][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    found = np.flatnonzero(twice)
    first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner[found], prepend=-1) != 0))
    begin = found[first]
    return (column("row")[owner[begin]], column("start")[owner[begin]] + within[begin],
            np.diff(first, append=len(found)))


def crowded_repeats(sent: DataFrame, length: int) -> DataFrame:
    """Row, start and size of the parts of runs whose strings occur twice, whatever the number of runs."""

    @F.arrow_udf("array<bigint>")
    def strings(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            content = np.frombuffer(text.as_py(), "u1")
            starts = np.arange(len(content) - length + 1)
            found.append(Checksums(content).at(starts, starts + length).view("i8"))
        return pa.array(found, pa.list_(pa.int64()))

    each = sent.select("row", "start", F.posexplode(strings("text")).alias("at", "string"))
    twice = each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    # Neighbouring starts differ from their rank among the run's repeated ones by the same number.
    rank = F.row_number().over(Window.partitionBy("row", "start").orderBy("at"))
    return (each.join(twice, "string").withColumn("gap", F.col("at") - rank).groupBy("row", "start", "gap")
            .agg(F.min("at").alias("first"), F.count("*").alias("size"))
            .select("row", (F.col("start") + F.col("first")).alias("start"), "size"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                    crowd: int = GROUP_ROWS) -> DataFrame:
    """What is left of each document's bytes, and how many were removed in how many runs.

    Up to ``crowd`` kinds of runs of an anchor are compared in one task.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"),
                       row_key(F.col(key), F.col(text)).alias("row"))

    @F.arrow_udf("array<struct<anchor:bigint,sum:bigint,start:bigint,size:bigint>>")
    def all_runs(texts: pa.Array) -> pa.Array:
        return lists([runs(as_bytes(t), length) for t in texts], ["anchor", "sum", "start", "size"])

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        found = []
        for value, part in zip(texts, parts, strict=True):
            content = (value.as_py() or "").encode()
            found.append([content[p["start"]:p["start"] + p["size"] - 1 + length] for p in part.as_py()])
        return pa.array(found, pa.list_(pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, repeated_starts(table, length))], ["row", "start", "size"])

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def removed(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for value, parts in zip(texts, repeats, strict=True):
            content = as_bytes(value)
            change = np.zeros(len(content) + 1, "i4")
            for part in parts.as_py() or ():
                change[part["start"]] += 1
                change[part["start"] + part["size"] - 1 + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype("i1"), prepend=0) == 1))
            rows.append((int(gone.sum()), spans, hashlib.sha256(content[~gone].tobytes()).hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())],
            ["n_removed", "n_spans", "kept_sha256"])

    found = docs.select("row", F.explode(all_runs("text")).alias("r")).select("row", "r.*")
    anchors = saved(found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("sum") == F.max("sum")).alias("even"))
                    .where("n > 1").select("anchor", "even"), "anchors")
    shared = saved(found.join(anchors, "anchor"), "repeated-anchors")
    place = F.struct("row", "start", "size")
    kinds = saved(shared.where("not even").groupBy("anchor", "sum")
                  .agg(F.count("*").alias("n"), F.min(place).alias("first")), "uneven-runs")
    parts = (kinds.select("anchor", "first.*").groupBy("row")
             .agg(F.collect_list(F.struct("anchor", "start", "size")).alias("parts")))
    texts = docs.join(parts, "row")
    sent = saved(texts.select("row", F.explode(F.arrays_zip("parts", cut("text", "parts").alias("text"))).alias("p"))
                 .select("row", "p.parts.*", "p.text"), "run-texts")
    crowded = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    ends = (sent.join(crowded, "anchor", "left_anti").withColumnRenamed("anchor", "unit")
            .repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(compare, "row long, start long, size long")
            .union(crowded_repeats(sent.join(crowded, "anchor", "left_semi"), length)))
    whole = shared.where("not even").join(kinds.where("n > 1").select("anchor", "sum"), ["anchor", "sum"])
    repeats = (shared.where("even").select("row", "start", "size")
               .union(whole.select("row", "start", "size")).union(ends)
               .groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("repeats")))
    return (docs.join(repeats, "row", "left")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    removed("text", "repeats").alias("r")).select("doc_id", "n_bytes", "r.*"))
