"""Declared schemas of every feed. Nothing is inferred when reading."""

from pyspark.sql import types as T

DEALS = T.StructType([
    T.StructField("dealId", T.LongType()),
    T.StructField("messageHeight", T.LongType()),
    T.StructField("messageTime", T.TimestampType()),
    T.StructField("messageCid", T.StringType()),
    T.StructField("pieceCid", T.StringType()),
    T.StructField("pieceSize", T.LongType()),
    T.StructField("verifiedDeal", T.BooleanType()),
    T.StructField("client", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("startEpoch", T.LongType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endEpoch", T.LongType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("storagePricePerEpoch", T.StringType()),
    T.StructField("providerCollateral", T.StringType()),
    T.StructField("clientCollateral", T.StringType()),
])

POWER = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("tipSet", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("rawBytePower", T.DoubleType()),
    T.StructField("qualityAdjPower", T.DoubleType()),
])

ASKS = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("miner", T.StringType()),
    T.StructField("seqNo", T.IntegerType()),
    T.StructField("askTimestamp", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("verifiedPrice", T.StringType()),
    T.StructField("minPieceSize", T.LongType()),
    T.StructField("maxPieceSize", T.LongType()),
    T.StructField("expiry", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
])

_DNS_LOOKUPS = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

PROVIDER_INFO = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("tipSet", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("worker", T.StringType()),
    T.StructField("newWorker", T.StringType()),
    T.StructField("controlAddresses", T.ArrayType(T.StringType())),
    T.StructField("peerId", T.StringType()),
    T.StructField("multiaddrs", T.ArrayType(T.StringType())),
    T.StructField("multiaddrsDecoded", T.ArrayType(T.StringType())),
    T.StructField("windowPoStProofType", T.ShortType()),
    T.StructField("sectorSize", T.LongType()),
    T.StructField("windowPoStPartitionSectors", T.LongType()),
    T.StructField("consensusFaultElapsed", T.LongType()),
    T.StructField("dnsLookups", _DNS_LOOKUPS),
])

DHT_ADDRS = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("collectedFrom", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("peerId", T.StringType()),
    T.StructField("multiaddrs", T.ArrayType(T.StringType())),
    T.StructField("dnsLookups", _DNS_LOOKUPS),
])

MULTIADDR_IPS = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("miner", T.StringType()),
    T.StructField("maddr", T.StringType()),
    T.StructField("peerId", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("chain", T.BooleanType()),
    T.StructField("dht", T.BooleanType()),
])

GEOLITE2 = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("subdiv1", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("long", T.FloatType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("geolite2", T.StringType()),
])

BAIDU = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("long", T.FloatType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("baidu", T.StringType()),
])

CLIENT_NAMES = T.StructType([
    T.StructField("clientName", T.StringType()),
    T.StructField("address", T.StringType()),
])

# Provider-to-location bridges of all kinds in one table; `version` is the
# snapshot epoch and `numRegions` the provider's location count in it.
REGION_BRIDGES = T.StructType([
    T.StructField("bridge", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("miner", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("numRegions", T.ShortType()),
])

# One bridge snapshot as written to `<root>/<epoch>/<name>-<epoch>.json`.
BRIDGE_SNAPSHOT = T.StructType([
    T.StructField("miner", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("numRegions", T.ShortType()),
])

POWER_CLAIMS = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("miner_id", T.StringType()),
    T.StructField("state_root", T.StringType()),
    T.StructField("raw_byte_power", T.DoubleType()),
    T.StructField("quality_adj_power", T.DoubleType()),
])

# Places of providers, versioned like the bridges.
PROVIDER_LOCATIONS = T.StructType([
    T.StructField("bridge", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("miner", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("stateProvince", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("long", T.FloatType()),
    T.StructField("lat", T.FloatType()),
])

# Location codes and the codes above them, versioned like the bridges.
REGION_HIERARCHY = T.StructType([
    T.StructField("bridge", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent", T.StringType()),
])

WALLET_TRANSFERS = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("fromAddress", T.StringType()),
    T.StructField("toAddress", T.StringType()),
    T.StructField("amount", T.LongType()),
])

# Feed name -> (schema, event-time column used for date stamps and watermarks).
FEEDS = {
    "deals": (DEALS, "messageTime"),
    "power_samples": (POWER, "timestamp"),
    "asks": (ASKS, "timestamp"),
    "provider_info": (PROVIDER_INFO, "timestamp"),
    "dht_addrs": (DHT_ADDRS, "timestamp"),
    "multiaddr_ips": (MULTIADDR_IPS, "timestamp"),
    "geolite2_lookups": (GEOLITE2, "timestamp"),
    "baidu_lookups": (BAIDU, "timestamp"),
    "client_names": (CLIENT_NAMES, None),
    "region_bridges": (REGION_BRIDGES, None),
    "power_claims": (POWER_CLAIMS, None),
    "provider_locations": (PROVIDER_LOCATIONS, None),
    "region_hierarchy": (REGION_HIERARCHY, None),
    "wallet_transfers": (WALLET_TRANSFERS, None),
}
