"""Documents published as files of JSON records under one manifest.

A document is a set of records under a key (source, name, client name, date). Its
records lie in a folder of their own, in as many files as their size asks for, so
no task and no group holds a whole document. Publishing again writes only
documents that are new or whose content changed; the manifest, which says where
each document's records are, is replaced last. So readers see complete documents
only, and publishing equal data writes nothing.

The order of records, approximate counts and the rounding of sums are no content:
records are compared as ``functions.content`` has it. A digest per document settles most cases without reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions.content import close, fractions, frame
from dealscope.session import saved
from dealscope.sinks.files import (VERSION_KEY, new_version, read_snapshot, snapshot_versions, write_partitioned,
                                   write_snapshot)
from dealscope.sinks.folders import read_folders

KEY = ["source", "name", "client_name", "date"]
RECORD = "source string, name string, client_name string, date date, record string"
MANIFEST = ("source string, name string, client_name string, date date, records long, digest string, "
            f"document string, {VERSION_KEY} string")


def folder(key: list[str]) -> Column:
    """A folder name that tells documents apart, NULL and empty parts included."""
    parts = F.concat_ws("-", *[F.regexp_replace(F.col(c).cast("string"), r"[^\w.-]", "_") for c in key])
    return F.concat(F.substring(parts, 1, 80), F.lit("-"), F.substring(F.sha2(F.to_json(F.struct(*key)), 256), 1, 32))


def rounded(x: Column) -> Column:
    """A double to its first 30 binary digits, about nine decimal ones. Numbers
    too large for the step between stay as they are."""
    far = x * F.lit(2.0 ** 23 + 1)
    return F.nanvl(far - (far - x), x)


def summaries(records: DataFrame) -> DataFrame:
    """Number of records and digest of each document, whatever the order of its records."""
    # A column of its own, so that each record is taken apart once and not for every aggregate.
    mixed = records.select("document", *KEY, F.xxhash64(frame("record"), F.transform(fractions("record"), rounded))
                           .alias("mixed"))
    digest = F.concat_ws(":", F.count("*"), F.bit_xor("mixed"), F.sum(F.col("mixed").bitwiseAND(0xFFFFFFFF)))
    return mixed.groupBy("document").agg(*[F.first(c).alias(c) for c in KEY], F.count("*").alias("records"),
                                         digest.alias("digest"))


def differing(new: DataFrame, old: DataFrame) -> DataFrame:
    """Documents (column document) with records that the other side has not, but for rounding."""
    def numbered(rows: DataFrame, side: str) -> DataFrame:
        parts = rows.select("document", frame("record").alias("frame"), fractions("record").alias(side))
        return parts.withColumn("number", F.row_number().over(Window.partitionBy("document", "frame").orderBy(side)))

    both = numbered(new, "new").join(numbered(old, "old"), ["document", "frame", "number"], "full")
    return both.where(~F.coalesce(close("new", "old"), F.lit(False))).select("document").distinct()


def publish(records: DataFrame, root: str) -> DataFrame:
    """Write new and changed documents of ``records`` (see ``RECORD``) and return one
    row per document: its key, number of records and status."""
    spark = records.sparkSession
    records = saved(records.withColumn("document", folder(KEY)), "records")
    current = saved(summaries(records), "summaries")
    published = manifest(spark, root)
    before = published.select("document", F.col("digest").alias("old_digest"), F.col(VERSION_KEY).alias("old_version"))
    compared = current.join(before, "document", "left")
    doubtful = compared.where("digest <> old_digest").select("document")
    changed = differing(records.join(doubtful, "document", "left_semi"),
                        stored(spark, root, published.join(doubtful, "document", "left_semi")))
    status = F.when(F.col("old_digest").isNull(), "new").when(F.col("differs"), "changed").otherwise("unchanged")
    result = saved(compared.join(changed.withColumn("differs", F.lit(True)), "document", "left")
                   .withColumn("status", status), "status")

    version = new_version()
    fresh = result.where("status <> 'unchanged'")
    gone = published.join(result, "document", "left_anti")
    if fresh.isEmpty() and gone.isEmpty():
        return result.select(*KEY, "records", "status")
    written = records.join(fresh.select("document"), "document", "left_semi")
    write_partitioned(written, f"{root}/records/{VERSION_KEY}={version}", ["document"], mode="errorifexists")
    at = F.when(F.col("status") == "unchanged", F.col("old_version")).otherwise(F.lit(version))
    digest = F.when(F.col("status") == "unchanged", F.col("old_digest")).otherwise(F.col("digest"))
    write_snapshot(result.select(*KEY, "records", digest.alias("digest"), "document", at.alias(VERSION_KEY)),
                   f"{root}/manifest", "parquet", version=version)
    return result.select(*KEY, "records", "status")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Where the records of each published document are; empty before the first publication."""
    if not snapshot_versions(spark, f"{root}/manifest"):
        return spark.createDataFrame([], MANIFEST)
    return read_snapshot(spark, f"{root}/manifest", "parquet", MANIFEST)


def stored(spark: SparkSession, root: str, documents: DataFrame) -> DataFrame:
    """Records of those documents, which are rows of the manifest."""
    versions = [r[0] for r in documents.select(VERSION_KEY).distinct().collect()]  # one per publication
    schema = f"{RECORD}, document string, {VERSION_KEY} string"
    if not versions:
        return spark.createDataFrame([], schema)
    rows = read_folders(spark, f"{root}/records", spark.createDataFrame([], schema).schema, ["document", VERSION_KEY],
                        [f"{root}/records/{VERSION_KEY}={v}" for v in versions])
    return rows.join(documents.select("document", VERSION_KEY), ["document", VERSION_KEY], "left_semi")
