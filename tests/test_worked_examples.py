"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.operators.enrich import enrich_deals
from dealscope.plans import power as power_plans
from dealscope.plans import regions
from dealscope.sources.schemas import DEALS, POWER, POWER_CLAIMS, REGION_BRIDGES

DAY1 = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
GIB = 1 << 30


def _deal(provider, gib, price, deal_id, start=1000, duration=1_000_000, when=DAY1):
    return (deal_id, 1, when, "m", "p", gib * GIB, True, "c1", provider, "l",
            start, None, start + duration, None, price, "0", "0")


def _bridges(spark, rows):
    return spark.createDataFrame(rows, REGION_BRIDGES)


@pytest.fixture
def example_bridges(spark):
    # f01 sits in A and B, f02 in A, f03 has no location; an older version is ignored.
    return _bridges(spark, [
        ("region", 7, "f01", "A", 2), ("region", 7, "f01", "B", 2), ("region", 7, "f02", "A", 1),
        ("region", 3, "f03", "Z", 1),
    ])


def test_regional_deal_totals_share_amounts(spark, example_bridges):
    deals = enrich_deals(spark.createDataFrame([
        _deal("f01", 32, "1000000000", 1), _deal("f01", 32, "0", 2),
        _deal("f02", 16, "2000000000", 3), _deal("f03", 8, "1000000000", 4),
    ], DEALS))
    from dealscope.operators.allocation import latest_bridges
    totals = regions.deal_totals(regions.deal_splits(deals, latest_bridges(example_bridges)))
    rows = {r.region: r for r in totals.where("bridge = 'region'").collect()}
    assert set(rows) == {"A", "B", "none"}
    assert (rows["A"].deals, rows["A"].providers) == (3, 2)
    assert (rows["B"].deals, rows["B"].providers) == (2, 1)
    assert (rows["none"].deals, rows["none"].providers) == (1, 1)
    assert rows["A"].piece_size == 48 * GIB and rows["B"].piece_size == 32 * GIB
    assert rows["none"].piece_size == 8 * GIB
    assert rows["A"].lifetime_value == pytest.approx(0.048)
    assert rows["B"].lifetime_value == pytest.approx(0.016)
    assert rows["none"].lifetime_value == pytest.approx(0.008)
    # Other bridge kinds have no rows here, so everything lands in 'none' whole.
    other = totals.where("bridge = 'csp'").collect()
    assert [(r.region, r.deals, r.piece_size) for r in other] == [("none", 4, 88 * GIB)]


def test_regional_power_totals(spark, example_bridges):
    t = DAY1
    power = spark.createDataFrame([
        (1, t, "ts", "f01", 100.0, 100.0), (2, t, "ts", "f01", 300.0, 300.0),
        (3, t, "ts", "f01", 0.0, 0.0), (4, t, "ts", "f02", 50.0, 50.0),
        (5, t, "ts", "f03", 40.0, 40.0),
    ], POWER)
    from dealscope.operators.allocation import latest_bridges
    totals = regions.power_totals(regions.power_averages(power, latest_bridges(example_bridges)))
    rows = {r.region: r for r in totals.where("bridge = 'region'").collect()}
    assert (rows["A"].miners, rows["A"].split_count, rows["A"].raw_byte_power) == (2, 1.5, 150.0)
    assert (rows["B"].miners, rows["B"].split_count, rows["B"].raw_byte_power) == (1, 0.5, 100.0)
    assert (rows["none"].miners, rows["none"].split_count, rows["none"].raw_byte_power) == (1, 1.0, 40.0)
    daily = {r.miner: r.avg_raw_byte_power for r in power_plans.daily(power).collect()}
    assert daily["f01"] == pytest.approx(400.0 / 3)


def test_zero_or_missing_region_count_gives_null_share(spark):
    bridges = _bridges(spark, [("region", 1, "f01", "A", 0), ("region", 1, "f02", None, 3),
                               ("region", 1, "f03", "C", None)])
    deals = enrich_deals(spark.createDataFrame([
        _deal("f01", 1, "1", 1), _deal("f02", 2, "1", 2), _deal("f03", 4, "1", 3)], DEALS))
    splits = regions.deal_splits(deals, bridges).where("bridge = 'region'")
    got = {r.provider: (r.region, r.piece_size, r.sum_piece_size) for r in splits.collect()}
    assert got["f01"] == ("A", None, float(GIB))
    assert got["f02"] == ("none", 2.0 * GIB, 2.0 * GIB)
    assert got["f03"] == ("C", None, 4.0 * GIB)


def _claims(spark, rows):
    df = spark.createDataFrame([(h, m, "root", p, p) for h, m, p in rows], POWER_CLAIMS)
    return (df.withColumn("line", F.struct(F.lit("log").alias("file_name"),
                                           F.monotonically_increasing_id().alias("row_index")))
            .select("height", F.col("miner_id").alias("miner"), "raw_byte_power",
                    "quality_adj_power", "line"))


def test_daily_backfill_reports_fall_to_zero_once(spark):
    claims = _claims(spark, [(100, "f01", 10.0), (240, "f01", 20.0), (241, "f02", 0.0),
                             (3121, "f01", 0.0), (6001, "f02", 5.0), (11000, "f02", 7.0)])
    got = sorted((r.epoch, r.miner, r.raw_byte_power)
                 for r in power_plans.history_backfill(claims.coalesce(1)).collect())
    assert got == [(240, "f01", 20.0), (3120, "f01", 20.0), (6000, "f01", 0.0),
                   (8880, "f02", 5.0), (11760, "f02", 7.0)]
    snaps = power_plans.claim_snapshot_rows(claims.coalesce(1)).collect()
    assert len(snaps) == 5 + 4  # f01 from boundary 0, f02 from boundary 1, up to boundary 4
    first = [r for r in snaps if r.epoch == 240][0]
    assert first.timestamp.replace(tzinfo=None) == dt.datetime(2020, 8, 25, 0, 0)


def test_equal_heights_later_row_wins(spark):
    claims = _claims(spark, [(500, "f01", 1.0), (500, "f01", 2.0)]).coalesce(1)
    got = power_plans.claim_snapshot_rows(claims).collect()
    assert [(r.epoch, r.raw_byte_power) for r in got] == [(3120, 2.0)]


def test_height_before_genesis_fails(spark):
    claims = spark.createDataFrame([(-5, "f01", "r", 1.0, 1.0)], POWER_CLAIMS)
    with pytest.raises(Exception, match="genesis"):
        power_plans.claims_with_event_time(claims).collect()


def test_weeks_start_on_thursday(spark):
    thursday = dt.datetime(2024, 3, 7, 0, 0, tzinfo=dt.timezone.utc)
    before = thursday - dt.timedelta(microseconds=1)
    deals = enrich_deals(spark.createDataFrame(
        [_deal("f01", 1, "1", 1, when=before), _deal("f01", 1, "1", 2, when=thursday)], DEALS))
    from dealscope.plans import deals as deal_plans
    rows = sorted(deal_plans.weekly(deals).collect(), key=lambda r: r.window_start)
    assert [r["count"] for r in rows] == [1, 1]
    assert rows[1].window_start.replace(tzinfo=None) == dt.datetime(2024, 3, 7)
    assert rows[1].window_start.weekday() == 3


def test_bad_money_text_becomes_null(spark):
    deals = enrich_deals(spark.createDataFrame(
        [_deal("f01", 1, "n/a", 1), _deal("f01", 1, "", 2), _deal("f01", 1, None, 3),
         _deal("f01", 1, "99999999999999999999999", 4)], DEALS))
    prices = sorted((r.dealId, r.price, r.lifetime_value) for r in deals.collect())
    assert [p[1] for p in prices[:3]] == [None, None, None]
    assert prices[3][1] == pytest.approx(1e23)
    assert all(p[2] is None for p in prices[:3])


def test_lifetime_value_matches_published_vectors(spark):
    # Price, piece size and duration give published lifetime values exactly.
    deals = enrich_deals(spark.createDataFrame([
        _deal("f01", 0, "16000000000", 1, start=0, duration=1452979),
        _deal("f01", 0, "20000000", 2, start=0, duration=578846)], DEALS)
        .withColumn("pieceSize", F.when(F.col("dealId") == 1, F.lit(34359738368))
                    .otherwise(F.lit(131072))))
    values = dict((r.dealId, r.lifetime_value) for r in deals.collect())
    assert values[1] == pytest.approx(0.743925248, rel=1e-12)
    assert values[2] == pytest.approx(1.4131982421875e-9, rel=1e-12)


def test_providers_in_numeric_order(spark):
    ids = ["f01234", "f013456", "f0101234", "f02345", "fxyz", None]
    power = spark.createDataFrame([(1, DAY1, "t", m, 1.0, 1.0) for m in ids], POWER)
    rows = power_plans.providers_in_id_order(power).collect()
    assert [r.miner for r in rows] == ["f01234", "f02345", "f013456", "f0101234", "fxyz"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert rows[-1].n is None


def test_chain_time_round_trip(spark):
    from dealscope.functions.columns import chain_epoch_of, chain_time
    df = spark.createDataFrame([(0,), (240,), (3698160,)], "epoch long")
    back = df.select("epoch", chain_epoch_of(chain_time("epoch")).alias("again"),
                     chain_epoch_of(chain_time("epoch") + F.expr("INTERVAL 29 SECONDS"))
                     .alias("within")).collect()
    assert all(r.epoch == r.again == r.within for r in back)
    first = df.select(chain_time("epoch").alias("t")).orderBy("t").first().t
    assert first.replace(tzinfo=None) == dt.datetime(2020, 8, 24, 22, 0)
    early = spark.createDataFrame([(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
    with pytest.raises(Exception, match="genesis"):
        early.select(chain_epoch_of("t")).collect()
