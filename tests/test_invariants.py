"""Laws the reports must obey on real data."""

import pytest
from pyspark.sql import functions as F
from dealscope.plans import network
from dealscope.sources.feeds import read_feed


def test_latest_state_ignores_input_order(spark, sf001):
    asks = read_feed(spark, sf001, "asks")
    a = network.latest_asks(asks)
    b = network.latest_asks(asks.orderBy(F.rand(7)).repartition(5))
    cols = ["miner", "epoch", "timestamp"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.count() == b.count()
