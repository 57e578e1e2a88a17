"""Packing tokenised documents into sequences of a fixed length.

A document longer than a sequence fills whole sequences first; its rest is one
piece. Which rests share a sequence is a cutting-stock problem over the
histogram of their lengths: a linear program chooses how often each pattern of
lengths is cut, and new patterns are priced in by a knapsack over the program's
dual values. Lengths are rounded up to 1/``CLASSES`` of a sequence there; so that
short pieces lose little by it, those of one length are bundled first. The rounded
patterns are then dealt to the bundles by their rank among those of like size.
Only the histogram, which has a row per length whatever the corpus, reaches the
driver.

Null and empty texts are documents of one token, the end mark. Repeated rows and
null keys are packed like any others; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.bpe import byte_letters
from dealscope.session import saved

#: Length classes that patterns are made of; a class is a range of token counts.
CLASSES = 256
#: Pieces ranked by one task at a time.
RANKED_PIECES = 20_000
#: Share by which the linear program may miss its optimum.
TOLERANCE = 1e-3
#: Share of a sequence that bundles of short pieces fill at most.
BUNDLE = 4
#: Runs of white space from here on are encoded apart: the splitting pattern gives up on longer ones.
LONG_SPACE = 100_000
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"[{SPACE}]{{{LONG_SPACE},}}")
#: How byte-level tokenizers split a text before merging, and a pattern that splits nothing.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ONE_WORD = r"(?s:.+)"


@lru_cache(maxsize=4)
def tokens(content: str, words: str = WORDS) -> tiktoken.Encoding:
    """A byte-level tokenizer's JSON file as an encoder that is fast on long texts.

    Its ids rank the merges, which is all that the encoder needs.
    """
    spec = json.loads(content)
    byte = {letter: b for b, letter in byte_letters().items()}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    for token in special:
        ranks.pop(token.encode(), None)
    return tiktoken.Encoding("byte-level", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def encoded(content: str, text: str) -> bytes:
    """Token ids of a whole text as unsigned 32-bit integers."""
    encoder = tokens(content)
    if not LONG_RUN.search(text):
        return encoder.encode_to_numpy(text, allowed_special="all").tobytes()
    ids = []
    for part in re.split("(" + "|".join(map(re.escape, encoder.special_tokens_set)) + ")", text):
        done = 0
        for run in LONG_RUN.finditer(part):
            # The last space before further text belongs to that text's first word.
            end = run.end() - (run.end() < len(part))
            ids += encoder.encode(part[done:run.start()], allowed_special="all")
            ids += tokens(content, ONE_WORD).encode(part[run.start():end])
            done = end
        ids += encoder.encode(part[done:], allowed_special="all")
    return np.array(ids, "<u4").tobytes()


def cut(spark: SparkSession, text: Column, tokenizer: str, length: int, end_id: int) -> Column:
    """Pieces of each text's tokens: an array of start, length, checksum and total."""
    content = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    names = ("start", "length", "ids_crc32", "doc_tokens")

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for text in texts:
            ids = memoryview(encoded(content.value, text.as_py() or "") + end)
            total = len(ids) // 4
            for start in range(0, total, length):
                piece = ids[4 * start:4 * (start + length)]
                rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
            offsets.append(len(rows))
        columns = np.array(rows, "i8").reshape(-1, 4).T
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(map(pa.array, columns), names))

    return pieces(text)


def best_pattern(values: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits CLASSES units, by knapsack."""
    best, choice = np.zeros(CLASSES + 1), np.full(CLASSES + 1, -1)
    for room in range(1, CLASSES + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room], choice[room] = best[room - 1], -1
        if fits:
            gains = best[room - sizes[:fits]] + values[:fits]
            if (i := int(gains.argmax())) >= 0 and gains[i] > best[room] + 1e-12:
                best[room], choice[room] = gains[i], i
    pattern, room = np.zeros(len(sizes)), CLASSES
    while room > 0:
        if choice[room] < 0:
            room -= 1
            continue
        pattern[choice[room]] += 1
        room -= sizes[choice[room]]
    return float(best[CLASSES]), pattern


def patterns(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes (ascending), patterns (a row each) and how often each is used.

    counts: pieces of each size, in units of which a sequence holds CLASSES.
    """
    sizes = np.array(sorted(counts))
    demand = np.array([counts[s] for s in sizes], "f8")
    each = CLASSES // sizes
    basis, inverse = np.diag(each).astype("f8"), np.diag(1 / each)
    used = demand / each
    while True:
        value, pattern = best_pattern(inverse.sum(axis=0), sizes)
        if value <= 1 + TOLERANCE:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    times = np.floor(used + 1e-9).astype("i8")
    basis = np.rint(basis).astype("i8")
    left = demand.astype("i8") - basis @ times
    rest: list[np.ndarray] = []
    # Rounding down leaves less than one use of each pattern: first fit, largest first.
    while (left > 0).any():
        room, one = CLASSES, np.zeros(len(sizes), "i8")
        for i in range(len(sizes) - 1, -1, -1):
            one[i] = min(left[i], room // sizes[i])
            room -= one[i] * sizes[i]
        left -= one
        rest.append(one)
    rows = np.array([*basis.T, *rest])
    times = np.concatenate([times, np.ones(len(rest), "i8")])
    # Rounding errors can make a pattern cut more than there is: ranks just end earlier.
    return sizes, rows[times > 0], times[times > 0]


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: its place in its document and in its sequence."""
    spark, unit = docs.sparkSession, -(-length // CLASSES)
    found = docs.select(F.col(key).alias("doc_id"),
                        F.explode(cut(spark, F.col(text), tokenizer, length, end_id)).alias("p"))
    pieces = saved(found.select("doc_id", "p.*"), "pieces")
    lengths = dict(sorted(pieces.groupBy("length").count().collect()))
    if not lengths:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    ranked = with_rank(pieces, -(-sum(lengths.values()) // RANKED_PIECES))
    # Of each length: pieces in a bundle, size of the bundle, and its first rank among bundles of that size.
    per_bundle, size_of, first_rank = (np.zeros(length + 1, "i8") for _ in range(3))
    counts: dict[int, int] = {}
    for n, pieces_of_length in lengths.items():
        per_bundle[n] = max(1, length // BUNDLE // n)
        size_of[n] = -(-n * min(per_bundle[n], pieces_of_length) // unit)
        first_rank[n] = counts.get(size := int(size_of[n]), 0)
        counts[size] = int(first_rank[n]) + -(-pieces_of_length // int(per_bundle[n]))
    sizes, rows, times = patterns(counts)
    cuts = np.cumsum(rows * times[:, None], axis=0)
    first_sequence = np.cumsum(times) - times

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, n = np.zeros(len(frame), "i8"), frame["length"].to_numpy()
            ranks = first_rank[n] + frame["rank"].to_numpy() // per_bundle[n]
            for size, at in frame.groupby(size_of[n]).indices.items():
                column, rank = np.searchsorted(sizes, size), ranks[at]
                row = np.searchsorted(cuts[:, column], rank, "right")
                before = cuts[row, column] - rows[row, column] * times[row]
                sequence[at] = first_sequence[row] + (rank - before) // rows[row, column]
            yield frame.drop(columns="rank")[columns].assign(sequence_id=sequence)

    columns = pieces.columns
    placed = ranked.mapInPandas(place, pieces.withColumn("sequence_id", F.lit(0).cast("long")).schema)
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def with_rank(pieces: DataFrame, shares: int) -> DataFrame:
    """Number the pieces of each length from 0, each length in many shares."""
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shares)))
    before = (Window.partitionBy("length").orderBy("share")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (shared.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (shared.withColumn("place", F.row_number().over(order) - 1)
            .join(starts, ["length", "share"])
            .withColumn("rank", F.col("place") + F.col("first")).drop("place", "first", "share"))
