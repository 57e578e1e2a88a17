"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder, reads whole tables and returns
one row per document, vector, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (archives, bpe, clusters, embeddings, exact_dedup, html_text, language, packing,
                           product_codes, repeats, secrets, simhash, url_filter)
from dealscope.llm.shared import tokenizer_file
from dealscope.session import saved, scratch_path

#: Which hosts and paths are allowed or blocked before the character model judges.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; checksums of the ids and the text."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    ids = table(spark, folder, "documents").select(
        "doc_id", bpe.encode(spark, F.col("text"), tokenizer).alias("token_ids"))
    both = ids.withColumn("decoded", bpe.decode(spark, F.col("token_ids"), tokenizer))
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked at a cosine of 0.9 or more, and the components they form."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs are allowed, by rule or by the character model."""
    return url_filter.judged(table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.fit(docs.where("held_out is not true"))
    found = docs.select("doc_id", "held_out", language.predicted(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, white space aside."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents")).drop("row_key")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in 3 bits or fewer."""
    return simhash.near_duplicates(table(spark, folder, "documents")).drop("row_key")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    docs = table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    counts = (count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex"))
    known = F.filter("found", lambda s: s["kind"] != "novel")
    return docs.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces in sequences of 2048."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return (html_text.extracted(table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less all 200-byte strings that occur more than once."""
    return repeats.without_repeats(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read the records back."""
    packages = archives.written(table(spark, folder, "pages"), scratch_path(spark, "archives"))
    found = archives.records(saved(packages, "packages"))
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "url")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes that name entries of fitted codebooks."""
    return product_codes.compressed(table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 8 clusters around their means."""
    return clusters.clustered(table(spark, folder, "embeddings"))
