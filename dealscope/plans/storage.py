"""What is stored, rather than what was dealt: data under active deals per
day, and how each client spreads its data over providers and places.

Repeated deliveries of a deal share its ID and count as one deal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.columns import EPOCH_SECONDS, GENESIS_UNIX_SECONDS, as_double

EPOCHS_A_DAY = 86400 // EPOCH_SECONDS


def first_midnight(epoch: str) -> Column:
    """Days from 1970-01-01 to the first UTC midnight at or after an epoch."""
    since_1970 = F.col(epoch) + F.lit(GENESIS_UNIX_SECONDS // EPOCH_SECONDS)
    missing = F.pmod(-since_1970, F.lit(EPOCHS_A_DAY))
    return ((since_1970 + missing) / F.lit(EPOCHS_A_DAY)).cast("int")


def active_daily(deals: DataFrame) -> DataFrame:
    """Per (UTC date, verified flag): deals active at midnight, their distinct
    providers and their piece sizes, for every date that deals reach.

    A deal adds to its first day and is taken off after its last, so it never
    becomes one row per day. These changes are summed per provider and day;
    running sums then give each day's state.
    """
    once = (deals.where("dealId IS NOT NULL AND startEpoch IS NOT NULL AND endEpoch IS NOT NULL")
            .select("dealId", "verifiedDeal", "provider", "pieceSize",
                    first_midnight("startEpoch").alias("first"),
                    first_midnight("endEpoch").alias("after"))
            .dropDuplicates(["dealId"]).where("first < after"))
    sized = F.col("pieceSize").isNotNull().cast("long")
    size = F.coalesce("pieceSize", F.lit(0))
    ends = once.select("verifiedDeal", "provider", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("deals"), sized.alias("sized"),
                 size.alias("size")),
        F.struct(F.col("after").alias("day"), F.lit(-1).alias("deals"), (-sized).alias("sized"),
                 (-size).alias("size")))).alias("end")).select("verifiedDeal", "provider", "end.*")
    changes = ends.groupBy("verifiedDeal", "provider", "day").agg(
        *[F.sum(c).alias(c) for c in ("deals", "sized", "size")])

    now = F.sum("deals").over(Window.partitionBy("verifiedDeal", "provider").orderBy("day"))
    appears = (now > 0).cast("int") - (now - F.col("deals") > 0).cast("int")
    changes = changes.withColumn("providers", F.when(F.col("provider").isNull(), 0)
                                 .otherwise(appears))
    counts = ("deals", "providers", "sized", "size")
    days = changes.groupBy("verifiedDeal", "day").agg(*[F.sum(c).alias(c) for c in counts])
    in_order = Window.partitionBy("verifiedDeal").orderBy("day")
    states = days.select("verifiedDeal", "day", F.lead("day").over(in_order).alias("next"),
                         *[F.sum(c).over(in_order).alias(c) for c in counts])
    return (states.where("deals > 0")
            .withColumn("day", F.explode(F.sequence("day", F.col("next") - 1)))
            .select(F.date_from_unix_date("day").alias("date"),
                    F.col("verifiedDeal").alias("verified_deal"), "deals", "providers",
                    F.when(F.col("sized") > 0, F.col("size")).alias("piece_size")))


def client_audit(deals: DataFrame, names: DataFrame, places: DataFrame) -> DataFrame:
    """Per client: its names, deals and size; distinct pieces, their size
    without copies and how many of them other clients also have; providers,
    the largest provider's share of the size, and the providers' locations.

    ``places`` holds (miner, region) rows. Deals shrink to one row per client,
    provider and piece first; a piece that very many clients have meets the
    join as one row.
    """
    once = (deals.where("dealId IS NOT NULL AND client IS NOT NULL")
            .select("dealId", "client", "provider", "pieceCid", "pieceSize")
            .dropDuplicates(["dealId"]))
    held = once.groupBy("client", "provider", "pieceCid").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("pieceSize").alias("size"),
        F.max("pieceSize").alias("largest"))

    regions = (places.where("miner IS NOT NULL AND region IS NOT NULL").groupBy("miner")
               .agg(F.collect_set("region").alias("regions")))
    at_provider = held.groupBy("client", "provider").agg(
        F.sum("deals").alias("deals"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    spread = (at_provider.join(regions, at_provider["provider"] == regions["miner"], "left")
              .groupBy("client").agg(
        F.sum("deals").alias("deals"), F.sum("size").alias("piece_size"),
        F.count("provider").alias("providers"),
        F.max(F.when(F.col("provider").isNotNull(), F.col("size"))).alias("top"),
        F.size(F.array_distinct(F.flatten(F.collect_list("regions")))).alias("locations")))

    pieces = (held.where("pieceCid IS NOT NULL").groupBy("client", "pieceCid")
              .agg(F.max("largest").alias("largest")))
    shared = (pieces.groupBy("pieceCid").agg(F.count(F.lit(1)).alias("holders"))
              .where("holders > 1"))
    contents = pieces.join(shared, "pieceCid", "left").groupBy("client").agg(
        F.count(F.lit(1)).alias("pieces"), F.sum("largest").alias("unique_piece_size"),
        F.count("holders").alias("shared_pieces"))

    named = (names.where("clientName IS NOT NULL").groupBy(F.col("address").alias("client"))
             .agg(F.sort_array(F.collect_set("clientName")).alias("names")))
    none = F.lit(0).cast("long")
    return spread.join(contents, "client", "left").join(named, "client", "left").select(
        "client", F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        "deals", "piece_size", F.coalesce("pieces", none).alias("pieces"),
        F.coalesce("unique_piece_size", none).alias("unique_piece_size"),
        F.coalesce("shared_pieces", none).alias("shared_pieces"), "providers",
        F.try_divide(F.col("top").cast("double"), F.col("piece_size").cast("double"))
        .alias("top_provider_share"), F.col("locations").cast("long").alias("locations"))


def piece_retention(deals: DataFrame) -> DataFrame:
    """Spans of epochs over which a piece is stored without a gap, and since when
    only one deal keeps it.

    Deals become changes in the number of copies, summed per piece and epoch, so
    even a piece of very many deals has no more rows than epochs."""
    once = (deals.where("dealId IS NOT NULL AND pieceCid IS NOT NULL AND startEpoch < endEpoch")
            .dropDuplicates(["dealId"]))
    ends = F.explode(F.array(F.struct(F.col("startEpoch").alias("epoch"), F.lit(1).alias("change")),
                             F.struct(F.col("endEpoch").alias("epoch"), F.lit(-1).alias("change")))).alias("end")
    changes = (once.select(F.col("pieceCid").alias("piece_cid"), "provider", ends).select("piece_cid", "provider", "end.*")
               .groupBy("piece_cid", "epoch").agg(
                   F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("deals"),
                   F.collect_set(F.when(F.col("change") > 0, F.col("provider"))).alias("providers")))
    piece = Window.partitionBy("piece_cid").orderBy("epoch")
    copies = changes.withColumns({"copies": F.sum("change").over(piece), "until": F.lead("epoch").over(piece)})
    before = F.col("copies") - F.col("change")
    opened = F.when((before == 0) & (F.col("copies") > 0), F.col("epoch"))
    spans = (copies.withColumn("start_epoch", F.last(opened, ignorenulls=True).over(piece)).where("copies > 0"))
    providers = (spans.select("piece_cid", "start_epoch", F.explode("providers").alias("provider"))
                 .groupBy("piece_cid", "start_epoch").agg(F.count_distinct("provider").alias("providers")))
    several = F.max(F.when(F.col("copies") > 1, F.col("until")))
    found = spans.groupBy("piece_cid", "start_epoch").agg(
        F.max("until").alias("end_epoch"), F.sum("deals").alias("deals"), F.max("copies").alias("max_copies"),
        F.coalesce(several, F.min("epoch")).alias("alone"))
    return found.join(providers, ["piece_cid", "start_epoch"], "left").select(
        "piece_cid", "start_epoch", "end_epoch", "deals", F.coalesce("providers", F.lit(0)).alias("providers"),
        "max_copies", F.when(F.col("alone") < F.col("end_epoch"), F.col("alone")).alias("last_copy_epoch"))


def against_quotes(deals: DataFrame, asks: DataFrame) -> DataFrame:
    """What each deal paid beside its provider's quote at the time.

    A quote holds until the provider's next one. It is laid out by day, so deals
    meet it on (provider, day) and a hot provider's deals are not in one task."""
    once = deals.where("dealId IS NOT NULL").dropDuplicates(["dealId"])
    last = deals.agg(F.max("messageHeight")).scalar()
    quotes = (asks.where("error IS NULL").groupBy("miner", F.col("epoch").alias("quote_epoch")).agg(
        F.min(F.struct("price", "verifiedPrice", "minPieceSize", "maxPieceSize")).alias("quote")))
    following = F.lead("quote_epoch").over(Window.partitionBy("miner").orderBy("quote_epoch"))
    quotes = quotes.withColumn("until", F.coalesce(following, last + 1)).where("quote_epoch < until")

    def day(epoch: Column) -> Column:
        return F.floor(epoch / EPOCHS_A_DAY)

    quotes = quotes.withColumn("day", F.explode(F.sequence(day(F.col("quote_epoch")), day(F.col("until") - 1))))
    height = F.col("messageHeight")
    found = once.withColumn("day", day(height)).alias("deal").join(
        quotes.alias("q"), (F.col("provider") == F.col("miner")) & (F.col("deal.day") == F.col("q.day"))
        & (height >= F.col("quote_epoch")) & (height < F.col("until")), "left")
    quoted = as_double(F.when(F.col("verifiedDeal"), F.col("quote.verifiedPrice")).otherwise(F.col("quote.price")))
    size, least, most = F.col("pieceSize"), F.col("quote.minPieceSize"), F.col("quote.maxPieceSize")
    return found.select(
        F.col("dealId").alias("deal_id"), "provider", "client", F.col("verifiedDeal").alias("verified_deal"),
        "quote_epoch", quoted.alias("quoted_price"), as_double("storagePricePerEpoch").alias("paid_price"),
        (as_double("storagePricePerEpoch") - quoted).alias("price_gap"),
        F.when(size.isNotNull() & least.isNotNull() & most.isNotNull(), (least <= size) & (size <= most))
        .alias("size_accepted"))
