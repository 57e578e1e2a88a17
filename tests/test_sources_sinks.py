"""Readers and writers: declared schemas, round trips, versions, CSV logs."""

import os

import pytest
from pyspark.sql import functions as F
from dealscope.session import scratch_path
from dealscope.sinks.files import (is_complete, write_partitioned,
                                   write_version)
from dealscope.sources import readers
from dealscope.sources.feeds import read_feed
from dealscope.sources.schemas import BRIDGE_SNAPSHOT, DEALS, FEEDS


def test_every_feed_reads_with_declared_schema(spark, tiny):
    for feed, (schema, _) in FEEDS.items():
        df = read_feed(spark, tiny, feed)
        assert df.schema == schema, feed


def test_json_feed_keeps_every_line(spark):
    root = scratch_path(spark, "json-feed")
    folder = os.path.join(root, "deals")
    os.makedirs(folder)
    with open(os.path.join(folder, "deals-1.json"), "w") as fh:
        # Made-up lines for the test: one good, one unreadable, one with a mistyped field.
        fh.write('{"dealId": 1, "messageTime": "2024-03-01T00:00:00Z", "pieceSize": 1024, '
                 '"storagePricePerEpoch": "5"}\n')
        fh.write('not json at all\n')
        fh.write('{"dealId": "seven", "messageTime": "2024-03-01T00:00:30Z"}\n')
    deals = readers.deals(spark, root)
    rows = deals.orderBy(F.col("messageTime").asc_nulls_first()).collect()
    assert len(rows) == 3
    assert deals.schema.fields[:17] == DEALS.fields
    assert rows[0].dealId is None and rows[0].messageTime is None
    assert rows[1].dealId == 1 and rows[1].price == 5.0
    assert rows[2].dealId is None


def test_newest_snapshot_version_wins_numerically(spark):
    root = scratch_path(spark, "snapshots")
    for version, region in ((999, "old"), (1000, "new")):
        df = spark.createDataFrame([("f01", region, 1)], BRIDGE_SNAPSHOT)
        write_version(df, root, version, "miner-regions")
    got = readers.read_latest_snapshot(spark, root, "miner-regions").collect()
    assert [(r.region, r.version) for r in got] == [("new", 1000)]


def test_write_version_leaves_existing_version_untouched(spark):
    root = scratch_path(spark, "versions")
    write_version(spark.createDataFrame([("f01", "A", 1)], BRIDGE_SNAPSHOT), root, 5, "b")
    write_version(spark.createDataFrame([("f09", "Z", 1)], BRIDGE_SNAPSHOT), root, 5, "b")
    got = spark.read.schema(BRIDGE_SNAPSHOT).json(f"{root}/5/b-5.json").collect()
    assert [r.miner for r in got] == ["f01"]


def test_headerless_claim_csv(spark):
    root = scratch_path(spark, "claims")
    folder = os.path.join(root, "power_claims")
    os.makedirs(folder)
    with open(os.path.join(folder, "100__200.csv"), "w") as fh:
        fh.write("150,f01,bafyroot,10,20\n\n160,f02,bafyroot,0,0\n")
    claims = readers.power_claims(spark, root).orderBy("height").collect()
    assert [(r.height, r.miner, r.raw_byte_power) for r in claims] == [(150, "f01", 10.0),
                                                                       (160, "f02", 0.0)]


def test_publish_changes_adds_only_changed_keys(spark):
    from dealscope.sinks.files import publish_changes, read_published
    root = scratch_path(spark, "publish")
    schema = "name string, v int"
    first = publish_changes(spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], schema),
                            root, "name")
    second = publish_changes(spark.createDataFrame([("x", 9), ("y", 2), (None, 3)], schema),
                             root, "name")
    assert spark.read.schema(schema).json(first).count() == 3
    assert [(r.name, r.v) for r in spark.read.schema(schema).json(second).collect()] == [("x", 9)]
    got = sorted((r.name or "", r.v) for r in read_published(spark, root, "name", schema).collect())
    assert got == [("", 3), ("x", 9), ("y", 2)]


def test_snapshots_are_new_versions(spark):
    from dealscope.sinks.files import read_snapshot, write_snapshot
    root = scratch_path(spark, "snap")
    write_snapshot(spark.createDataFrame([(1,)], "v int"), root)
    write_snapshot(spark.createDataFrame([(2,)], "v int"), root)
    assert [r.v for r in read_snapshot(spark, root, schema="v int").collect()] == [2]
    assert len([p for p in os.listdir(root) if p.startswith("snapshot_version=")]) == 2


def test_archive_tail_keeps_newest_epochs(spark):
    root = scratch_path(spark, "archive")
    for feed, epochs in (("power", (100, 200, 300)), ("asks", (250,))):
        os.makedirs(os.path.join(root, feed))
        for e in epochs:
            with open(os.path.join(root, feed, f"{feed}-{e}.json"), "w") as fh:
                fh.write('{"epoch": %d}\n{"epoch": %d}\n' % (e, e))
    with open(os.path.join(root, "asks", "notes.txt"), "w") as fh:
        fh.write("no archived file")
    chosen = readers.archived_files(spark, root, ["power", "asks", "absent"], epochs=100)
    assert {feed: sorted(os.path.basename(p) for p in paths) for feed, paths in chosen.items()} == {
        "power": ["power-200.json", "power-300.json"], "asks": ["asks-250.json"], "absent": []}
    assert sum(map(len, readers.archived_files(spark, root, ["power", "asks"]).values())) == 4
    rows = readers.read_archived(spark, "power_samples", chosen["power"])
    assert sorted(r.epoch for r in rows.collect()) == [200, 200, 300, 300]
    assert all("power-100" not in path for path in rows.inputFiles())
    assert readers.read_archived(spark, "asks", []).count() == 0


def test_incremental_load_above_loaded_height(spark, tiny):
    from dealscope.plans import deals as deal_plans
    deals = read_feed(spark, tiny, "deals")
    loaded = deals.where(F.col("messageHeight") <= 3740000)
    fresh = deal_plans.after_height(deals, loaded)
    top = loaded.agg(F.max("messageHeight")).first()[0]
    assert fresh.count() == deals.where(F.col("messageHeight") > top).count()


def test_incomplete_version_is_written_again(spark):
    root = scratch_path(spark, "retry")
    # A folder without _SUCCESS stands for a run that failed before commit.
    os.makedirs(os.path.join(root, "7", "b-7.json", "_temporary"))
    path = write_version(spark.createDataFrame([("f01", "A", 1)], BRIDGE_SNAPSHOT), root, 7, "b")
    assert is_complete(spark, path)
    assert spark.read.schema(BRIDGE_SNAPSHOT).json(path).count() == 1
