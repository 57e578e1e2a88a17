"""Exact duplicate documents by naming blocks.

Texts are cut into blocks of a fixed size. All distinct blocks are sorted, and a
block's number in that order is its name; then each two adjacent names get a
name of their own in the same way, until one name is left for each document.
Equal texts end with equal names and different texts never do.

Names are looked up by a 64-bit key of the block instead of the block itself.
Keys are checked to be different for all distinct blocks and drawn anew if two
ever share one, so that the result does not rest on luck.

Null texts are empty ones. Of equal texts the row with the smallest key stays;
rows that repeat both key and text all belong to the group but only the first
one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import row_key
from dealscope.session import saved

BLOCK = 4096
#: Runs of white space other than a single space, which most words have between them.
WHITE_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def blocks(text: Column) -> Column:
    """The text's UTF-8 bytes in blocks; an empty text has one empty block."""
    raw = F.encode(text, "UTF-8")
    last = F.greatest(F.octet_length(text) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / BLOCK).cast("int")),
                       lambda i: F.substring(raw, i * BLOCK + 1, F.lit(BLOCK)))


def in_order(distinct: DataFrame, *columns: str) -> DataFrame:
    """Give sorted distinct rows their numbers; equal input gives equal numbers."""
    return (distinct.sortWithinPartitions(*columns)
            .withColumn("name", F.monotonically_increasing_id()))


def identities(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text of each row by ``size`` (in blocks) and ``name``, its identity."""
    spark = docs.sparkSession
    docs = docs.withColumn(text, normalised(F.col(text)))
    found = blocks(F.col(text))
    distinct = docs.select(F.explode(found).alias("block")).distinct()
    for seed in count():
        keyed = in_order(distinct, "block").select(F.xxhash64(F.lit(seed), "block").alias("key"), "name")
        names = saved(keyed, "blocks")
        if names.count() == names.select("key").distinct().count():
            break
    kept = [c for c in docs.columns if c != text]
    rows = saved(docs.select(*kept, F.sha2(text, 256).alias("text_sha256"),
                             F.transform(found, lambda b: F.xxhash64(F.lit(seed), b)).alias("keys"))
                 .withColumn("row", F.monotonically_increasing_id()), "block-keys")
    parts = saved(rows.select("row", F.size("keys").alias("size"), F.posexplode("keys").alias("at", "key"))
                  .join(names, "key").select("row", "size", "at", "name"), "names")
    done, width = spark.createDataFrame([], "row long, size int, name long"), 1
    while True:
        done = done.union(parts.where(F.col("size") <= width).select("row", "size", "name"))
        parts = parts.where(F.col("size") > width)
        if parts.isEmpty():
            break
        side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = saved(parts.groupBy("row", "size", F.floor(F.col("at") / 2).cast("int").alias("at"))
                      .agg(side(0).alias("left"), side(1).alias("right")), "pairs")
        names = saved(in_order(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        parts = saved(pairs.join(names, ["left", "right"]).select("row", "size", "at", "name"), "names")
        width *= 2
    return rows.drop("keys").join(done, "row")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the document that stands for it, and whether it stays."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"),
                       row_key(F.col(key), F.col(text)).alias("row_key"))
    named = saved(identities(rows, "text"), "identities")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    groups = (named.groupBy("size", "name").agg(first.alias("first"), F.count("*").alias("group_size")))
    return (named.join(groups, ["size", "name"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "row_key"))
