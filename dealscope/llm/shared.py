"""What several corpus operators need: keys of documents and file contents."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def row_key(key: Column, text: Column) -> Column:
    """A number that finds a document again, whose key may be null or repeated."""
    return F.xxhash64(key, text)


def beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """Documents as one column ``doc`` with new columns beside it, whose names thus clash with none."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       *[c.alias(name) for name, c in columns.items()])


def kept_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose row_key is among the chosen ones; repeated rows stay once."""
    marked = beside(docs, row_key=row_key(F.col("doc_id"), F.col("text")))
    kept = marked.join(chosen.select("row_key"), "row_key", "left_semi")
    repeats = Window.partitionBy("row_key", "doc.doc_id").orderBy("doc.doc_id")
    return kept.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("doc.*")
