"""Streams fed one file per micro-batch: late rows, append windows, latest
state, and restart from a checkpoint."""

import datetime as dt
import json
import os
import time
import uuid

import pytest

from pyspark.sql import functions as F

from dealscope.operators.metrics import stream_seven_day_metrics, window_means
from dealscope.plans import power as power_plans
from dealscope.plans.deals import seven_day_by_provider
from dealscope.session import scratch_path
from dealscope.sources import readers
from dealscope.sources.feeds import read_feed
from dealscope.streaming.jobs import ReportRunner
from dealscope.streaming.reports import start_append, start_snapshot, wait_all


def _t(day, hh, mm, ss=0):
    return dt.datetime(2024, 1, day, hh, mm, ss, tzinfo=dt.timezone.utc)


# (miner, time, power) per arrival; rows of the fourth arrive late.
BATCHES = [
    [("a", _t(1, 10, 0), 10.0), ("a", _t(1, 12, 0), 30.0)],
    [("a", _t(2, 0, 2), None)],
    [("b", _t(2, 0, 3), 1.0)],
    [("a", _t(1, 1, 0), 999.0), ("b", _t(2, 0, 0, 1), 3.0)],
    [("c", _t(3, 0, 1), 5.0)],
]


def _land(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"power-{index}.json")
    with open(path, "w") as fh:
        for miner, t, p in rows:
            fh.write(json.dumps({"epoch": index, "timestamp": t.isoformat(), "tipSet": "x",
                                 "miner": miner, "rawBytePower": p, "qualityAdjPower": p}) + "\n")
    stamp = time.time() + index
    os.utime(path, (stamp, stamp))


def test_late_rows_append_windows_and_latest_state(spark):
    root = scratch_path(spark, "stream-test")
    feeds = os.path.join(root, "feeds")
    os.makedirs(os.path.join(feeds, "power_samples"))
    power = read_feed(spark, feeds, "power_samples", streaming=True)
    daily = window_means(power, "timestamp", "1 day", ["miner"], {"mean": "rawBytePower"})
    name = f"daily_{uuid.uuid4().hex[:8]}"
    q1 = start_append(daily, name, f"{root}/daily", f"{root}/ck_daily",
                      trigger={"processingTime": "100 milliseconds"})
    latest = power_plans.latest(read_feed(spark, feeds, "power_samples", streaming=True,
                                          watermark=False))
    q2 = start_snapshot(latest, name + "_latest", f"{root}/latest", f"{root}/ck_latest",
                        fmt="parquet", trigger={"processingTime": "100 milliseconds"})
    try:
        for i, rows in enumerate(BATCHES):
            _land(os.path.join(feeds, "power_samples"), i, rows)
            q1.processAllAvailable()
            q2.processAllAvailable()
    finally:
        q1.stop()
        q2.stop()
    out = spark.read.schema(daily.schema).json(f"{root}/daily").collect()
    got = sorted((r.miner, r.date.day, r.mean) for r in out)
    assert got == [("a", 1, 20.0), ("a", 2, None), ("b", 2, 2.0)]
    from dealscope.sinks.files import read_snapshot
    versions = [p for p in os.listdir(f"{root}/latest") if p.startswith("snapshot_version=")]
    assert len(versions) == 1  # earlier versions of this run are removed
    latest_rows = read_snapshot(spark, f"{root}/latest", "parquet").collect()
    state = {r.miner: r.raw_byte_power for r in latest_rows}
    assert state == {"a": None, "b": 1.0, "c": 5.0}


def test_restart_resumes_without_repeating_windows(spark):
    root = scratch_path(spark, "restart-test")
    feeds = os.path.join(root, "feeds")
    folder = os.path.join(feeds, "power_samples")
    out, ck = f"{root}/daily", f"{root}/ck"

    def run():
        power = read_feed(spark, feeds, "power_samples", streaming=True)
        daily = window_means(power, "timestamp", "1 day", ["miner"], {"mean": "rawBytePower"})
        q = start_append(daily, f"r_{uuid.uuid4().hex[:8]}", out, ck,
                         trigger={"availableNow": True})
        q.awaitTermination()
        return daily.schema

    _land(folder, 0, [("a", _t(1, 10, 0), 10.0), ("a", _t(2, 10, 0), 20.0)])
    run()
    _land(folder, 1, [("a", _t(3, 10, 0), 30.0), ("a", _t(4, 10, 0), 40.0)])
    schema = run()
    rows = spark.read.schema(schema).json(out).collect()
    days = sorted(r.date.day for r in rows)
    assert days == [1, 2, 3]
    assert sorted(r.mean for r in rows) == [10.0, 20.0, 30.0]
    assert spark.read.schema(schema).json(out).where(F.col("date").isNull()).count() == 0


def test_restarted_snapshot_counts_every_record_once(spark):
    from dealscope.sinks.files import read_snapshot
    from dealscope.sources.schemas import FEEDS
    from dealscope.streaming import jobs
    root = scratch_path(spark, "health-restart")
    feeds = os.path.join(root, "feeds")
    for name, (_, time_column) in FEEDS.items():
        if time_column:
            os.makedirs(os.path.join(feeds, name))

    def run():
        q = start_snapshot(jobs.feed_health(spark, feeds), f"h_{uuid.uuid4().hex[:8]}",
                           f"{root}/out", f"{root}/ck", fmt="parquet",
                           trigger={"availableNow": True}, partitions=2)
        q.awaitTermination()
        rows = read_snapshot(spark, f"{root}/out", "parquet").collect()
        return {(r.feed, r.date.day): r.records for r in rows}

    folder = os.path.join(feeds, "power_samples")
    _land(folder, 0, [("a", _t(1, 10, 0), 10.0), ("a", _t(3, 10, 0), 20.0)])
    assert run() == {("power_samples", 1): 1, ("power_samples", 3): 1}
    # The second file also holds a late row.
    _land(folder, 1, [("a", _t(1, 11, 0), 30.0), ("b", _t(4, 10, 0), 40.0)])
    assert run() == {("power_samples", 1): 2, ("power_samples", 3): 1, ("power_samples", 4): 1}
def test_stream_folders_keep_any_client_name(spark):
    """Made-up names: missing, empty, longer than a folder name may be, and close to each other."""
    root = scratch_path(spark, "names-test")
    names = [None, "", "n" * 300, "n" * 301, "a/b=c", "A", "a "]
    rows = [(name, _t(1, 1, 0), 1) for name in names] + [("z", _t(9, 1, 0), 1)]
    spark.createDataFrame(rows, "client_name string, messageTime timestamp, n int").write.parquet(f"{root}/in")
    stream = (spark.readStream.schema("client_name string, messageTime timestamp, n int").parquet(f"{root}/in")
              .withWatermark("messageTime", "1 minute"))
    run = ReportRunner(f"{root}/out", f"{root}/checkpoints", {"availableNow": True}, 2)
    daily = stream.groupBy(F.window("messageTime", "1 day").alias("w"), "client_name").count()
    run.append("named", daily.select("client_name", F.to_date("w.start").alias("date"), "count"), ["client_name", "date"])
    wait_all([*run.queries.values()], drain=True)
    back = spark.read.schema("client_name string, count long").json(f"{root}/out/named").collect()
    assert sorted((r["client_name"] or "", r["client_name"] is None, r["count"]) for r in back) == sorted(
        (n or "", n is None, 1) for n in names)


def test_seven_day_windows_of_a_stream_equal_the_batch_report(spark, odd):
    root = scratch_path(spark, "seven-day-test")
    deals = readers.deals(spark, odd, streaming=True)
    rows = stream_seven_day_metrics(deals, ["provider"])
    start_append(rows, "seven_days", f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True},
                 partitions=2).awaitTermination()
    newest = readers.deals(spark, odd).agg(F.max("messageTime")).first()[0]
    want = seven_day_by_provider(readers.deals(spark, odd)).where(
        F.col("window_end") <= F.lit(newest - dt.timedelta(minutes=1)))
    key = ["window_start", "provider", "count", "sum_piece_size", "approx_labels"]
    found = spark.read.schema(rows.schema).json(f"{root}/out")
    assert sorted(map(str, found.select(key).collect())) == sorted(map(str, want.select(key).collect()))
