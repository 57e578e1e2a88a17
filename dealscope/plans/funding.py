"""Where providers probably are, judged by the wallets that funded them.

Operators tend to fund several providers from one wallet and to run them in one
place. Each wallet has one funder, which makes the transfers a forest; a provider
without a known location gets the most common one below its nearest funder that
has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import saved

#: Bridges of known locations and the ones inferred from them.
INFERRED = {"region": "syn_region", "csp": "syn_csp"}


def funders(transfers: DataFrame) -> DataFrame:
    """Each wallet's funder: the first sender that had money before the wallet had.

    A wallet has money once it is paid or, where that isn't recorded, sends any.
    Going up, funders are ever older, so that no chain loops, also where wallets
    pay each other back. Empty transfers and those to the sender itself don't
    count. Of senders at the same height the smallest address is taken.
    """
    sent = (transfers.where("amount > 0 AND fromAddress <> toAddress AND height IS NOT NULL")
            .groupBy("toAddress", "fromAddress").agg(F.min("height").alias("height")))
    # Within a height, a sender had money before the wallet that it pays.
    ages = (sent.select(F.explode(F.array(
        F.struct(F.col("fromAddress").alias("wallet"), (F.col("height") * 2).alias("since")),
        F.struct(F.col("toAddress").alias("wallet"), (F.col("height") * 2 + 1).alias("since")))).alias("age"))
        .groupBy("age.wallet").agg(F.min("age.since").alias("since")))
    return (sent.join(ages.withColumnsRenamed({"wallet": "toAddress", "since": "own"}), "toAddress")
            .join(ages.withColumnsRenamed({"wallet": "fromAddress", "since": "senders"}), "fromAddress")
            .where("senders < own").groupBy(F.col("toAddress").alias("wallet"))
            .agg(F.min(F.struct("height", "fromAddress"))["fromAddress"].alias("funder")))


def funders_above(parents: DataFrame) -> list[DataFrame]:
    """Each wallet's funder 1, 2, 4, ... steps above it, up to the longest chain."""
    above = [parents]
    while True:
        last = above[-1]
        further = saved(last.join(last.select(F.col("wallet").alias("funder"), F.col("funder").alias("next")), "funder")
                        .select("wallet", F.col("next").alias("funder")), "funders")
        if further.isEmpty():
            return above
        above.append(further)


def common_regions(located: DataFrame, above: list[DataFrame]) -> DataFrame:
    """Most common region per (bridge, wallet) among the providers that the wallet
    owns or funded over any number of steps; the greatest name wins a tie.

    ``located``: bridge, wallet, region of known providers. Each pass doubles the
    number of steps that counts cover, summed per wallet, so that a hot funder
    receives few rows.
    """
    counts = located.groupBy("bridge", "wallet", "region").agg(F.count("*").alias("n"))
    for up in above:
        below = counts.join(up, "wallet").select("bridge", F.col("funder").alias("wallet"), "region", "n")
        counts = saved(counts.union(below).groupBy("bridge", "wallet", "region").agg(F.sum("n").alias("n")), "funded")
    return counts.groupBy("bridge", "wallet").agg(F.max(F.struct("n", "region"))["region"].alias("region"))


def inferred_locations(owners: DataFrame, bridges: DataFrame, transfers: DataFrame) -> DataFrame:
    """Synthetic bridge rows: bridge, miner, region, num_regions, funder, steps.

    Known locations stay, with a NULL funder. Others come from ``funder``, the
    wallet ``steps`` above the provider's owner (0: the owner itself). Providers
    whose funders lead to no known location have no row.

    owners: miner, owner. bridges: one version of each bridge of known locations.
    """
    known = saved(bridges.where(F.col("bridge").isin(*INFERRED) & F.col("miner").isNotNull()
                                & F.col("region").isNotNull())
                  .select("bridge", "miner", "region").distinct(), "known-locations")
    owners = owners.where("miner IS NOT NULL AND owner IS NOT NULL").select("miner", F.col("owner").alias("wallet"))
    parents = saved(funders(transfers), "funders")
    above = funders_above(parents)
    regions = saved(common_regions(known.join(owners, "miner"), above), "funder-regions")

    kinds = F.explode(F.array(*map(F.lit, INFERRED))).alias("bridge")
    left = saved(owners.select("miner", "wallet", kinds).join(known, ["bridge", "miner"], "left_anti"), "unlocated")
    counts = known.groupBy("bridge", "miner").agg(F.count("*").cast("short").alias("num_regions"))
    found = known.join(counts, ["bridge", "miner"]).select(
        "bridge", "miner", "region", "num_regions", F.lit(None).cast("string").alias("funder"),
        F.lit(None).cast("int").alias("steps"))
    # All funders of a wallet with a region have one too. So the others go up, in ever
    # shorter jumps, to the last wallet without; its funder is the nearest that has any.
    last = left.join(regions, ["bridge", "wallet"], "left_anti").withColumn("steps", F.lit(0))
    reached = regions.select("bridge", F.col("wallet").alias("funder"), F.lit(True).alias("reached"))
    for power, up in reversed(list(enumerate(above))):
        jump = F.col("funder").isNotNull() & F.col("reached").isNull()
        last = saved(last.join(up, "wallet", "left").join(reached, ["bridge", "funder"], "left").select(
            "bridge", "miner", F.when(jump, F.col("funder")).otherwise(F.col("wallet")).alias("wallet"),
            (F.col("steps") + F.when(jump, 1 << power).otherwise(0)).alias("steps")), "unlocated")
    nearest = last.join(parents, "wallet").select("bridge", "miner", F.col("funder").alias("wallet"), F.col("steps") + 1)
    found = found.union(left.select("bridge", "miner", "wallet", F.lit(0)).toDF("bridge", "miner", "wallet", "steps")
                        .union(nearest).join(regions, ["bridge", "wallet"])
                        .select("bridge", "miner", "region", F.lit(1).cast("short"), "wallet", "steps"))
    names = F.create_map(*[F.lit(x) for pair in INFERRED.items() for x in pair])
    return found.withColumn("bridge", names[F.col("bridge")])
