"""Provider locations inferred from funding wallets, on made-up transfers."""

import pytest
from dealscope.plans import funding

TRANSFERS = "height long, fromAddress string, toAddress string, amount long"


@pytest.fixture(scope="module")
def transfers(spark):
    return spark.createDataFrame([
        (1, "bank", "east", 9), (2, "bank", "west", 9), (2, "bank", "west", 9),
        (3, "east", "o1", 5), (4, "east", "o2", 5), (5, "east", "o3", 5),
        (3, "west", "w2", 5), (6, "w2", "o4", 5), (7, "w2", "o5", 5),
        # Repayments, payments to oneself, empty and unreadable ones change nothing.
        (8, "o1", "east", 1), (9, "west", "bank", 1), (0, "o3", "o3", 1), (0, "bank", "o1", 0),
        (0, "west", "o2", None), (None, "west", "o2", 3), (None, None, None, None),
        (5, "loop1", "loop2", 1), (5, "loop2", "loop1", 1)], TRANSFERS)


def test_every_wallet_has_one_funder_without_loops(transfers):
    found = {r.wallet: r.funder for r in funding.funders(transfers).collect()}
    assert found == {"east": "bank", "west": "bank", "o1": "east", "o2": "east", "o3": "east",
                     "w2": "west", "o4": "w2", "o5": "w2"}


def test_location_of_the_nearest_funder_with_any(spark, transfers):
    owners = spark.createDataFrame(
        [("m1", "o1"), ("m2", "o2"), ("m3", "o3"), ("m4", "o4"), ("m5", "o5"), ("m6", "loop1"), ("m7", "o1"),
         ("m8", None), (None, "o1")], "miner string, owner string")
    bridges = spark.createDataFrame(
        [("region", "m1", "AS"), ("region", "m1", "AS"), ("region", "m2", "EU"), ("region", "m2", "AS"),
         ("region", "m4", None), ("csp", "m4", "FR"), ("syn_region", "m5", "XX"), ("region", "m9", "NA")],
        "bridge string, miner string, region string")
    found = {tuple(r) for r in funding.inferred_locations(owners, bridges, transfers).collect()}
    assert found == {
        ("syn_region", "m1", "AS", 1, None, None), ("syn_region", "m2", "AS", 2, None, None),
        ("syn_region", "m2", "EU", 2, None, None), ("syn_region", "m9", "NA", 1, None, None),
        ("syn_region", "m7", "AS", 1, "o1", 0), ("syn_region", "m3", "AS", 1, "east", 1),
        ("syn_region", "m4", "AS", 1, "bank", 3), ("syn_region", "m5", "AS", 1, "bank", 3),
        ("syn_csp", "m4", "FR", 1, None, None), ("syn_csp", "m5", "FR", 1, "w2", 1),
        ("syn_csp", "m1", "FR", 1, "bank", 2), ("syn_csp", "m2", "FR", 1, "bank", 2),
        ("syn_csp", "m3", "FR", 1, "bank", 2), ("syn_csp", "m7", "FR", 1, "bank", 2)}
    nothing = funding.inferred_locations(owners.limit(0), bridges.limit(0), transfers.limit(0))
    assert nothing.count() == 0


@pytest.mark.parametrize("steps", [1, 2, 7, 8, 21])
def test_long_chains_of_funders(spark, steps):
    """A provider at the end of a chain gets the region found at its start."""
    chain = [(i, f"w{i}", f"w{i + 1}", 1) for i in range(steps)]
    transfers = spark.createDataFrame([*chain, (1, "w0", "known", 1)], TRANSFERS)
    owners = spark.createDataFrame([("m1", "known"), ("m2", f"w{steps}")], "miner string, owner string")
    bridges = spark.createDataFrame([("region", "m1", "AS")], "bridge string, miner string, region string")
    found = {tuple(r) for r in funding.inferred_locations(owners, bridges, transfers).collect()}
    assert found == {("syn_region", "m1", "AS", 1, None, None), ("syn_region", "m2", "AS", 1, "w0", steps)}
