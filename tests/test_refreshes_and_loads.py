"""Jobs that go on from where an earlier run stopped."""

import pytest
from pyspark.sql import functions as F
from dealscope.functions.columns import chain_time, midnight_epochs
from dealscope.plans import address_feed
from dealscope.plans.network import resolve_multiaddr_ips
from dealscope.session import scratch_path
from dealscope.sources import loads
from dealscope.sources.feeds import read_feed
from dealscope.sources.schemas import FEEDS


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_broken_load_is_repeated_and_a_finished_one_is_not(spark, odd, monkeypatch):
    root, deals = scratch_path(spark, "loads"), read_feed(spark, odd, "deals").cache()
    middle = 240 + 2880 * 1296
    assert loads.load(deals, root, middle)
    before = rows(loads.loaded(spark, root, deals.schema))

    def stop(*_, **__):
        raise OSError("stopped before the mark moved")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loads, "write_snapshot", stop)
        loads.load(deals, root, middle + 28800)
    assert rows(loads.loaded(spark, root, deals.schema)) == before
    assert loads.load(deals, root, middle + 28800)
    assert not loads.load(deals, root, middle + 28800) and not loads.load(deals, root, middle)

    once = scratch_path(spark, "one-load")
    loads.load(deals, once, middle + 28800)
    got, want = (loads.loaded(spark, r, deals.schema) for r in (root, once))
    assert rows(got.select("dealId", "messageHeight")) == rows(want.select("dealId", "messageHeight"))
    lost = deals.where("messageHeight IS NULL OR dealId IS NULL AND messageHeight <= %d" % (middle + 28800))
    assert rows(loads.loaded(spark, root, deals.schema, aside=True).select(deals.columns)) == rows(lost)


def test_loads_due_together_take_one_pass_and_equal_those_made_day_by_day(spark):
    days = midnight_epochs(3000, 20000)
    ids = [(1, 3000), (1, 3000), (2, 3120), (2, 9000), (3, 3121), (None, 3000), (None, 20000), (None, 20000), (4, None),
           (4, None), (None, None), (5, 19000), (6, 20000), (1, 20000)]
    deals = spark.createDataFrame(ids, "dealId long, messageHeight long")
    later = deals.union(spark.createDataFrame([(2, 22000), (7, 22000), (8, None), (None, 27000)], deals.schema))
    together, single = scratch_path(spark, "loads-together"), scratch_path(spark, "loads-by-day")
    for table, heights in ((deals, days), (later, midnight_epochs(3000, 27000))):
        assert loads.load(table, together, heights) and not loads.load(table, together, heights)
        for height in heights:
            loads.load(table, single, height)
        for aside in (False, True):
            got, want = (loads.loaded(spark, root, deals.schema, aside) for root in (together, single))
            assert rows(got) == rows(want)
    heights, folders = zip(*loads.finished_loads(spark, together))
    assert heights == tuple(midnight_epochs(3000, 27000)) and len(set(folders)) == 2


def test_refreshes_due_together_resolve_each_record_once(spark):
    def feed(name, addresses, records):
        table = spark.createDataFrame(
            [(m, e, ["/ip4/10.0.0.%d/tcp/1" % n for n in ips] if ips is not None else None, p) for m, e, ips, p in records],
            f"miner string, epoch long, {addresses} array<string>, peerId string")
        empty = spark.createDataFrame([], FEEDS[name][0])
        return empty.unionByName(table.withColumn("timestamp", chain_time("epoch")), allowMissingColumns=True)

    # Addresses made up for this test: repeated records, missing miners, peers and lists, a day without records.
    info = feed("provider_info", "multiaddrsDecoded", [
        ("f01", 100, [1, 2], "p"), ("f01", 100, [1, 2], "p"), ("f01", 3000, [2], "p"), ("f02", 3000, [3], None),
        (None, 3000, [4], "p"), ("f01", 12000, [1], "p"), ("f03", 12000, None, "p")])
    dht = feed("dht_addrs", "multiaddrs", [("f01", 200, [1, 5], "p"), ("f02", 9000, [3], None), ("f04", 9000, [], "p")])
    single, together = scratch_path(spark, "refreshed-by-day"), scratch_path(spark, "refreshed-together")
    epochs = midnight_epochs(100, 12000)
    for epoch in epochs:
        address_feed.refresh(info, dht, single, epoch)
    address_feed.refresh(info, dht, together, epochs)
    got, want = (address_feed.deltas(spark, root) for root in (together, single))
    assert rows(got) == rows(want) and got.select("refresh").distinct().count() == 4

    resolved = resolve_multiaddr_ips(*(f.withColumn("refresh", F.col("epoch")) for f in (info, dht)), step="refresh")
    assert resolved.where("miner = 'f01' AND refresh = 3000").select("ip").distinct().count() == 3
