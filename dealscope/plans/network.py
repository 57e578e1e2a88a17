"""Provider network reports: latest quotes, metadata and lookups, combined
addresses resolved to IPs, and IP locations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.addresses import dns_answer, dns_host, literal_ip
from dealscope.functions.columns import as_double, utc_date
from dealscope.operators.latest import latest_by_key

ADDRESS_KEY = ["miner", "maddr", "peer_id", "ip"]


def latest_asks(asks: DataFrame) -> DataFrame:
    """Each provider's newest quote, or the error from its newest attempt."""
    return latest_by_key(asks, ["miner"], {
        "epoch": "epoch", "timestamp": "timestamp", "price": "price",
        "verified_price": "verifiedPrice", "price_double": as_double("price"),
        "verified_price_double": as_double("verifiedPrice"),
        "min_piece_size": "minPieceSize", "max_piece_size": "maxPieceSize",
        "ask_timestamp": "askTimestamp", "expiry": "expiry", "seq_no": "seqNo",
        "error": "error"})


def latest_provider_info(info: DataFrame) -> DataFrame:
    return latest_by_key(info, ["miner"], {
        "epoch": "epoch", "timestamp": "timestamp", "sector_size": "sectorSize",
        "peer_id": "peerId", "multiaddrs_decoded": "multiaddrsDecoded",
        "dns_lookups": "dnsLookups"})


def latest_dht(dht: DataFrame) -> DataFrame:
    return latest_by_key(dht, ["miner"], {
        "epoch": "epoch", "timestamp": "timestamp", "collected_from": "collectedFrom",
        "peer_id": "peerId", "multiaddrs": "multiaddrs", "dns_lookups": "dnsLookups"})


def latest_multiaddr_ips(ips: DataFrame) -> DataFrame:
    """Newest sighting per (miner, maddr, peerId, ip); NULL is a key value."""
    keyed = ips.withColumnRenamed("peerId", "peer_id")
    return latest_by_key(keyed, ADDRESS_KEY, ["epoch", "timestamp", "chain", "dht"])


def latest_geolite2(geo: DataFrame) -> DataFrame:
    return latest_by_key(geo, ["ip"], ["epoch", "timestamp", "continent", "country",
                                       "subdiv1", "city", "long", "lat", "geolite2"])


def latest_baidu(geo: DataFrame) -> DataFrame:
    return latest_by_key(geo, ["ip"], ["epoch", "timestamp", "city", "long", "lat", "baidu"])


def provider_profile(power: DataFrame, asks: DataFrame, info: DataFrame) -> DataFrame:
    """Latest power, quote and metadata side by side, one row per provider
    found in any feed. The three feeds are unioned and reduced in a single
    aggregation (one shuffle), each feed's newest row picked by its own
    (timestamp, epoch)."""
    def part(df, source, cols):
        return df.where(F.col("miner").isNotNull()).select(
            "miner", F.lit(source).alias("source"), "timestamp", "epoch",
            F.struct(*cols).alias(source))

    power_part = part(power, "power", ["rawBytePower", "qualityAdjPower"])
    asks_part = part(asks, "asks", ["price", "error"])
    info_part = part(info, "info", ["sectorSize", "peerId"])
    unioned = power_part.unionByName(asks_part, allowMissingColumns=True).unionByName(
        info_part, allowMissingColumns=True)

    def newest(source):
        mine = F.col("source") == source
        return F.max_by(F.when(mine, F.col(source)),
                        F.when(mine, F.struct("timestamp", "epoch"))).alias(source)

    out = unioned.groupBy("miner").agg(newest("power"), newest("asks"), newest("info"))
    return out.select(
        "miner", F.col("power.rawBytePower").alias("raw_byte_power"),
        F.col("power.qualityAdjPower").alias("quality_adj_power"),
        F.col("asks.price").alias("price"), F.col("asks.error").alias("error"),
        F.col("info.sectorSize").alias("sector_size"), F.col("info.peerId").alias("peer_id"))


def _newest_records(info: DataFrame, dht: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per miner (and ``by``), its newest on-chain record and newest DHT lookup (each
    by its own (timestamp, epoch)), found in one aggregation over both feeds."""
    def part(df, source, addrs):
        record = F.struct(F.col("peerId").alias("peer_id"), F.col(addrs).alias("addrs"),
                          F.col("dnsLookups").alias("dns"), F.col("epoch").alias("epoch"),
                          *(["timestamp"] if by else []))
        return df.select("miner", *by, F.lit(source).alias("source"), "timestamp", "epoch",
                         record.alias("record"))

    def newest(source):
        mine = F.col("source") == source
        return F.max_by(F.when(mine, F.col("record")),
                        F.when(mine, F.struct("timestamp", "epoch"))).alias(source)

    both = part(info, "info", "multiaddrsDecoded").unionByName(part(dht, "dht", "multiaddrs"))
    return both.groupBy("miner", *by).agg(newest("info"), newest("dht"))


def _newest_until(records: DataFrame, step: str) -> DataFrame:
    """``_newest_records`` by ``step``, each record carried on until a newer one comes."""
    so_far = Window.partitionBy("miner").orderBy(step)
    return records.select("miner", step, *[
        F.max_by(source, F.when(F.col(source).isNotNull(), F.struct(f"{source}.timestamp", f"{source}.epoch")))
        .over(so_far).alias(source) for source in ("info", "dht")])


def _addresses(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (miner, peer_id, maddr) of the newest records, with where
    each address was seen and the greater epoch; the two DNS maps ride along.
    Rows stay partitioned by miner, so the grouping adds no shuffle."""
    def listed(source, chain):
        rec = F.col(source)
        addrs = F.coalesce(rec.addrs, F.array().cast("array<string>"))
        return F.transform(addrs, lambda a: F.struct(
            rec.peer_id.alias("peer_id"), a.alias("maddr"), F.lit(chain).alias("chain"),
            F.lit(not chain).alias("dht"), rec.epoch.alias("epoch")))

    exploded = records.select(
        "miner", *by, F.explode(F.concat(listed("info", True), listed("dht", False))).alias("a"),
        F.col("info.dns").alias("info_dns"), F.col("dht.dns").alias("dht_dns"))
    return exploded.groupBy("miner", *by, F.col("a.peer_id").alias("peer_id"),
                            F.col("a.maddr").alias("maddr")).agg(
        F.bool_or("a.chain").alias("chain"), F.bool_or("a.dht").alias("dht"),
        F.max("a.epoch").alias("epoch"),
        F.any_value("info_dns").alias("info_dns"), F.any_value("dht_dns").alias("dht_dns"))


def combine_addresses(info: DataFrame, dht: DataFrame) -> DataFrame:
    """Addresses of each provider's newest on-chain record and newest DHT
    lookup, one row per (miner, peer_id, maddr) with where each was seen."""
    return _addresses(_newest_records(info, dht)).select(
        "miner", "peer_id", "maddr", "chain", "dht", "epoch")


def resolve_multiaddr_ips(info: DataFrame, dht: DataFrame, step: str | None = None) -> DataFrame:
    """Each combined address with its IPs: the literal of /ip4/ and /ip6/
    addresses, or the recorded answers for the host of /dns4/ and /dns6/
    addresses in the same newest records (on-chain and DHT), deduplicated.
    Answers are looked up in the row's own maps, so no join is needed.

    With ``step``, a column of both feeds, the result holds what was known at each of
    its values, for the miners that have new records there."""
    by = [step] if step else []
    records = _newest_records(info, dht, by)
    addresses = _addresses(_newest_until(records, step) if step else records, by)
    host = dns_host("maddr")
    empty = F.array().cast("array<string>")
    recorded = F.concat(F.coalesce(F.try_element_at("info_dns", host), empty),
                        F.coalesce(F.try_element_at("dht_dns", host), empty))
    answered = F.array_distinct(F.filter(
        F.transform(recorded, lambda a: dns_answer(a).address), lambda ip: ip.isNotNull()))
    literal = literal_ip("maddr")
    ips = F.when(literal.isNotNull(), F.array(literal)).when(host.isNotNull(), answered)
    return addresses.select("miner", "maddr", "peer_id", F.explode(ips).alias("ip"),
                            "chain", "dht", "epoch", *by)


def multiaddr_ips_delta(resolved: DataFrame, published: DataFrame) -> DataFrame:
    """Resolved rows whose key (NULLs matching NULLs) is not published yet, or
    whose epoch is newer than the published one."""
    pub = published.select(*[F.col(c).alias(f"_p_{c}") for c in ADDRESS_KEY],
                           F.col("epoch").alias("_p_epoch"))
    cond = None
    for c in ADDRESS_KEY:
        term = resolved[c].eqNullSafe(pub[f"_p_{c}"])
        cond = term if cond is None else cond & term
    joined = resolved.join(pub, cond, "left")
    keep = F.col("_p_epoch").isNull() | (F.col("epoch") > F.col("_p_epoch"))
    return joined.where(keep).select(*resolved.columns)


def dns_hosts(info: DataFrame, dht: DataFrame) -> DataFrame:
    """Distinct (miner, host) over every announced /dns4/ or /dns6/ address."""
    addrs = (info.select("miner", F.explode("multiaddrsDecoded").alias("maddr"))
             .unionByName(dht.select("miner", F.explode("multiaddrs").alias("maddr"))))
    return (addrs.where(F.col("miner").isNotNull())
            .select("miner", dns_host("maddr").alias("host"))
            .where(F.col("host").isNotNull()).distinct())


def decode_dns_lookups(info: DataFrame) -> DataFrame:
    """Every recorded answer of each provider's newest metadata, parsed into
    address and family, numbered per host from 0 in stored order."""
    li = latest_provider_info(info)
    hosts = li.select("miner", F.explode("dns_lookups").alias("host", "answers"))
    answers = hosts.select("miner", "host",
                           F.posexplode("answers").alias("position", "answer"))
    parsed = answers.withColumn("a", dns_answer("answer"))
    return parsed.select("miner", "host", F.col("position").cast("int").alias("position"),
                         F.col("a.address").alias("address"),
                         F.col("a.family").alias("family"))


def decode_geo_payloads(geo: DataFrame) -> DataFrame:
    """Newest GeoLite2 answer per IP with fields read from its raw JSON."""
    newest = latest_by_key(geo, ["ip"], ["geolite2"])
    v = F.try_parse_json("geolite2")
    return newest.select(
        "ip",
        F.try_variant_get(v, "$.country.iso_code", "string").alias("iso_code"),
        F.try_variant_get(v, "$.location.accuracy_radius", "int").alias("accuracy_radius"),
        F.when(F.col("geolite2").isNotNull(), v.isNotNull()).alias("raw_valid"))


def _located_ips(ips: DataFrame, geo: DataFrame, how: str) -> DataFrame:
    # The latest sightings hold exactly the distinct (miner, ip) pairs seen,
    # so a hash distinct replaces the newest-row selection here.
    addresses = ips.select("miner", "ip").distinct()
    places = latest_by_key(geo, ["ip"], ["continent", "country", "subdiv1", "city", "long", "lat"])
    return addresses.join(places, "ip", how)


def location_bridge(ips: DataFrame, geo: DataFrame) -> DataFrame:
    """Provider-to-country bridge from providers' latest IPs and the IPs'
    latest answers; num_regions is the provider's country count."""
    pairs = (_located_ips(ips, geo, "inner").where(F.col("country").isNotNull())
             .select("miner", F.col("country").alias("region")).distinct())
    counts = pairs.groupBy("miner").agg(F.count(F.lit(1)).cast("short").alias("num_regions"))
    return pairs.join(counts, "miner").select("miner", "region", "num_regions")


def country_and_province() -> Column:
    """Region code such as 'US-CA', or 'DE' where no province is known."""
    return F.concat_ws("-", "country", "subdiv1")


def provider_locations(ips: DataFrame, geo: DataFrame, region: Column) -> DataFrame:
    """Distinct places of each provider's latest IPs, with the code that
    ``region`` makes of them and the provider's number of distinct codes."""
    places = (_located_ips(ips, geo, "inner").where(F.col("country").isNotNull())
              .select("miner", region.alias("region"), "country",
                      F.col("subdiv1").alias("state_province"), "city", "long", "lat").distinct())
    codes = F.collect_set("region").over(Window.partitionBy("miner"))
    return places.withColumn("num_regions", F.size(codes).cast("short"))


def location_hierarchy(geo: DataFrame, region: Column) -> DataFrame:
    """Codes of all located continents, countries and regions with the code
    above each. Continents are written 'continent:NA', because some share
    their two letters with a country."""
    places = geo.where(F.col("country").isNotNull())
    continent = F.concat(F.lit("continent:"), F.col("continent"))
    steps = F.array(F.struct(continent.alias("code"), F.lit(None).cast("string").alias("parent")),
                    F.struct(F.col("country").alias("code"), continent.alias("parent")),
                    F.struct(region.alias("code"), F.col("country").alias("parent")))
    return (places.select(F.explode(steps).alias("step")).select("step.*")
            .where("code IS NOT NULL AND NOT code <=> parent").distinct())


def location_profile(ips: DataFrame, geo: DataFrame) -> DataFrame:
    """Per provider: distinct IPs, how many are located, and the sorted
    distinct countries and cities where they are."""
    located = _located_ips(ips, geo, "left")
    return located.groupBy("miner").agg(
        F.count_distinct("ip").alias("ips"),
        F.count_distinct(F.when(F.col("country").isNotNull(), F.col("ip"))).alias("located"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.array_sort(F.collect_set("city")).alias("cities"))


def ip_lookup_archive_rows(geolite2: DataFrame, baidu: DataFrame) -> DataFrame:
    """Every geolocation answer of both sources in one shape, with its date."""
    def part(df, source, raw):
        return df.select(F.lit(source).alias("source"), "epoch", "timestamp", "ip", "city",
                         "long", "lat", F.col(raw).alias("raw"),
                         utc_date("timestamp").alias("date"))
    return part(geolite2, "geolite2", "geolite2").unionByName(part(baidu, "baidu", "baidu"))


def state_by_miner(power: DataFrame, asks: DataFrame, info: DataFrame, dht: DataFrame,
                   ips: DataFrame) -> DataFrame:
    """Latest state of every miner in any of the feeds, side by side."""
    tables = [
        latest_by_key(power, ["miner"], {"power_epoch": "epoch", "raw_byte_power": "rawBytePower",
                                         "quality_adj_power": "qualityAdjPower"},
                      extra={"max_quality_adj_power": F.max("qualityAdjPower")}),
        latest_by_key(asks, ["miner"], {"ask_epoch": "epoch", "price": "price"}),
        latest_by_key(info, ["miner"], {"info_epoch": "epoch", "sector_size": "sectorSize"}),
        latest_by_key(dht, ["miner"], {"dht_epoch": "epoch"}),
        latest_multiaddr_ips(ips).groupBy("miner").agg(F.count("*").alias("addresses"))]
    return reduce(lambda left, right: left.join(right, "miner", "full"), tables)


def location_history(ips: DataFrame, geo: DataFrame) -> DataFrame:
    """Spans of address scans over which a miner's IPs were in the same countries.

    An IP's country at a scan is what the newest lookup until then said, or the
    first lookup after it. Scans that give a miner no country are passed over."""
    seen = ips.select("miner", F.col("epoch").alias("scan"), "ip").distinct()
    answers = geo.where("country IS NOT NULL").select("ip", "country", "epoch", F.unix_micros("timestamp").alias("time"))
    known = F.col("epoch") <= F.col("scan")
    order = F.struct(known, *[F.when(known, F.col(c)).otherwise(-F.col(c)) for c in ("epoch", "time")], "country")
    places = (seen.select("scan", "ip").distinct().join(answers, "ip").groupBy("scan", "ip")
              .agg(F.max_by("country", order).alias("country")))
    by_scan = seen.join(places, ["scan", "ip"]).groupBy("miner", "scan").agg(
        F.array_sort(F.collect_set("country")).alias("countries"))
    scans = Window.partitionBy("miner").orderBy("scan")
    moved = (F.col("countries") != F.lag("countries").over(scans)).cast("int")
    return (by_scan.withColumn("moved", F.coalesce(moved, F.lit(0))).withColumn("span", F.sum("moved").over(scans))
            .groupBy("miner", "span", "countries").agg(F.min("scan").alias("from_epoch"), F.max("scan").alias("to_epoch"),
                                                       F.count("*").alias("scans"))
            .select("miner", "from_epoch", "to_epoch", "scans", "countries"))
