"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that its predecessor kept and the
data folder, and returns the documents that go on; the last returns the pieces
of the training sequences. ``run`` writes each stage's result to the shared
checkpoint folder, so that a lost executor costs part of one stage only.

Documents without text or without a letter go; of equal and of similar texts one
stays, also of repeated rows. An empty table gives no pieces. Further columns pass
through whatever their names, up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import exact_dedup, language, packing, secrets, simhash
from dealscope.llm.shared import beside, kept_rows, tokenizer_file
from dealscope.session import saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents whose ``lang`` is missing, and drop those without text in any.

    Where no document names its language there is nothing to learn from, and all
    documents with a letter stay as they are.
    """
    model = language.fit(docs) if "lang" in docs.columns else None
    if model is None:
        return docs.where(F.col("text").rlike(language.LETTER))
    found = beside(docs, found=language.predicted(spark, F.col("text"), model)).where(
        F.col("found.lang") != language.UNKNOWN)
    named = F.coalesce("doc.lang", "found.lang").alias("lang")
    return found.select(*[named if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return kept_rows(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar fingerprints."""
    return kept_rows(docs, simhash.near_duplicates(docs).where("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a mark; all documents stay."""
    marked = beside(docs, spans=secrets.secret_spans(F.col("text")))
    clean = secrets.redacted(F.col("doc.text"), F.col("spans"))
    new = {"text": clean, "n_chars": F.length(clean)}
    return marked.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"doc.`{c}`")
                           for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
