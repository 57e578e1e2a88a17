"""All stages of the training-data pipeline over a small folder; texts and keys are made up."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dealscope.llm.shared import tokenizer_file
from dealscope.session import saved, scratch_path

COLUMNS = "doc_id long, text string, lang string, n_chars int, _row_key long, _spans string, _lang int, found string, doc int"
WORDS = {"en": "the house and of rain over green hills with all that was".split(),
         "de": "das haus und der regen über grünen hügeln mit allem was war".split()}
KEY = "Zk3vQ9xT7bLw2RmY8pHs5NdG"


def table():
    rng = random.Random(3)
    texts = [(lang, " ".join(rng.choice(words) for _ in range(60))) for lang, words in WORDS.items() for _ in range(20)]
    rows = [(i, t, lang) for i, (lang, t) in enumerate(texts)]
    first = texts[0][1]
    rows += [(100, first.replace(" ", "  "), None), (101, first + " end", "en"), (102, f"{texts[1][1]} API_KEY={KEY} x", None),
             (103, None, "en"), (104, "", None), (105, "12 ½ !", "de"), rows[7]]
    return [(i, t, lang, len(t or ""), 1, "x", 2, "y", 3) for i, t, lang in rows]


def test_stages_keep_their_columns_and_do_their_work(spark):
    docs = spark.createDataFrame(table(), COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), name.replace(" ", "-"))
        assert docs.dtypes == spark.createDataFrame([], COLUMNS).dtypes
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert docs.count() == len(kept) and {*range(1, 40)} <= set(kept) and not {100, 103, 104, 105} & set(kept)
    assert kept[102]["lang"] == "en" and KEY not in kept[102]["text"] and kept[102]["n_chars"] == len(kept[102]["text"])
    assert all(r["_row_key"] == 1 and r["_spans"] == "x" and r["found"] == "y" for r in kept.values())
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    pieces = {(r["doc_id"], r["ids_crc32"]) for r in corpus_pipeline.packed(spark, docs, "").collect()}
    ids = {i: np.array([*library.encode(r["text"], add_special_tokens=False).ids, 1], "<u4") for i, r in kept.items()}
    assert pieces == {(i, zlib.crc32(x.tobytes())) for i, x in ids.items()}


def test_an_empty_table_gives_no_pieces(spark):
    folder = scratch_path(spark, "empty-corpus")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
