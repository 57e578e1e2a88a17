"""Publishing writes what changed, and readers see whole documents."""

import glob
import json
from dealscope.session import scratch_path
from dealscope.sinks import documents

ROWS = "source string, name string, client_name string, date date, record string"


def publish(spark, root, rows):
    """Rows are (name, record); returns the status per document."""
    table = spark.createDataFrame([("s", n, None, None, json.dumps(r, separators=(",", ":"))) for n, r in rows], ROWS)
    return {r["name"]: (r["records"], r["status"]) for r in documents.publish(table, root).collect()}


def published(spark, root):
    rows = documents.stored(spark, root, documents.manifest(spark, root)).collect()
    return sorted(((r["name"], json.loads(r["record"])["k"]) for r in rows), key=str)


def test_only_new_and_changed_documents_are_written(spark):
    root = scratch_path(spark, "changed-documents")
    first = [("a", {"k": 1, "x": 0.1 + 0.2, "approx_n": 5}), ("a", {"k": 2, "x": 1e300}), ("b", {"k": 1, "x": "1.5"}),
             (None, {"k": 1}), ("", {"k": 1}), ("c", {"k": 7}), ("c", {"k": 7})]
    assert {s for _, s in publish(spark, root, first).values()} == {"new"}
    files = len(glob.glob(f"{root.removeprefix('file:')}/**/*", recursive=True))

    # Other order, rounding and approximate counts: the same content.
    again = [("a", {"k": 2, "x": 1e300}), ("a", {"k": 1, "x": 0.3, "approx_n": 6}), *reversed(first[2:])]
    assert {s for _, s in publish(spark, root, again).values()} == {"unchanged"}
    assert len(glob.glob(f"{root.removeprefix('file:')}/**/*", recursive=True)) == files

    found = publish(spark, root, [("a", {"k": 1, "x": 0.3001}), ("a", {"k": 2, "x": 1e300}), ("b", {"k": 1, "x": "1.6"}),
                                  (None, {"k": 1}), ("c", {"k": 7}), ("d", {"k": 1})])
    assert found == {"a": (2, "changed"), "b": (1, "changed"), None: (1, "unchanged"), "c": (1, "changed"), "d": (1, "new")}
    assert published(spark, root) == [("a", 1), ("a", 2), ("b", 1), ("c", 7), ("d", 1), (None, 1)]


def test_rounding_at_the_edge_of_a_digest_is_no_change(spark):
    root = scratch_path(spark, "edge-documents")
    edge = 1.000000005  # the digest rounds its neighbours apart
    publish(spark, root, [("a", {"k": 1, "x": edge * (1 + 4e-16)})])
    assert publish(spark, root, [("a", {"k": 1, "x": edge * (1 - 4e-16)})]) == {"a": (1, "unchanged")}


def test_records_are_taken_apart_once_for_their_digest(spark):
    records = spark.createDataFrame([], f"{documents.RECORD}, document string")
    plan = documents.summaries(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
