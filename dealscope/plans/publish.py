"""Published feeds: latest-state documents, newest-window documents, row
lists, CSV exports and the partition index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import utc_date
from dealscope.operators.documents import keyed_document, row_list_document


def _feed_doc(name: str, doc: DataFrame) -> DataFrame:
    return doc.select(F.lit(name).alias("feed"), "document")



def publishable_miners(df: DataFrame) -> DataFrame:
    """Rows keyed by a provider ID: NULL keys and IDs not starting 'f0' drop."""
    return df.where(F.col("miner").startswith("f0"))


def state_tables(power: DataFrame, asks: DataFrame, info: DataFrame, dht: DataFrame,
                 geolite2: DataFrame, baidu: DataFrame) -> dict[str, tuple[DataFrame, str, str]]:
    """Feed -> its publishable latest-state rows, their key and the name of
    their map. Raw geo answers are parsed JSON."""
    geo = geolite2.withColumn("geolite2", F.try_parse_json("geolite2"))
    return {**{feed: (publishable_miners(rows), "miner", "miners") for feed, rows in (
                ("power", power), ("asks", asks), ("info", info), ("dht", dht))},
            "geolite2": (geo, "ip", "ipsGeoLite2"),
            "baidu": (baidu.withColumn("baidu", F.try_parse_json("baidu")), "ip", "ipsBaidu")}


def latest_state_documents(published_at: Column, tables: dict[str, tuple[DataFrame, str, str]],
                           shards: int = 1) -> DataFrame:
    """One document per feed: {date, <name>: {key: record}}, from ``state_tables``.
    Records omit NULL fields except quotes. ``shards`` > 1 splits each feed's
    document by a hash of its key (one row per feed and shard)."""
    return reduce(DataFrame.unionByName, [
        _feed_doc(feed, keyed_document(rows, key, name, {"date": published_at}, shards=shards,
                                       keep_nulls=feed == "asks"))
        for feed, (rows, key, name) in tables.items()])


def window_document(report: str, newest: DataFrame, key: str, name: str,
                    seven_day: bool, values=None) -> DataFrame:
    """Rows of a report's newest closed window (see
    ``plans.deals.newest_closed_window``) as {date, intervalDays, <name>:
    {key: values}}; intervalDays only for 7-day reports."""
    rows = newest
    header = {"date": utc_date("window_start")}
    if seven_day:
        header["intervalDays"] = F.lit(7)
    if values is None:
        values = [c for c in rows.columns
                  if c not in (key, "window_start", "window_end", "date")]
    doc = keyed_document(newest, key, name, header, values=values,
                         group_cols=["window_start"])
    return doc.select(F.lit(report).alias("report"), "window_start", "document")


def row_list_documents(published_at: Column, power_totals: DataFrame,
                       address_ips: DataFrame, bridges: DataFrame) -> DataFrame:
    """Row-list documents: regional power totals per bridge kind, latest
    address IPs, and each bridge kind's newest snapshot with its version."""
    header = {"date": published_at}
    power = row_list_document(power_totals, ["bridge", "date", "region"], header,
                              group_cols=["bridge"])
    power = power.select(F.concat(F.lit("power_"), "bridge").alias("name"), "document")
    ips = row_list_document(address_ips, ["miner", "maddr", "peer_id", "ip"], header)
    ips = ips.select(F.lit("multiaddrs_ips").alias("name"), "document")
    bridge_header = {"date": published_at, "epoch": F.col("version")}
    snap = row_list_document(bridges, ["bridge", "version", "miner", "region", "num_regions"],
                             bridge_header, group_cols=["bridge", "version"])
    snap = snap.select(F.concat(F.lit("bridge_"), "bridge").alias("name"), "document")
    return power.unionByName(ips).unionByName(snap)


# Document names of the location tables and hierarchies, per bridge kind.
PROVIDER_PLACES = {"region": "miner-locations-latest",
                   "csp": "provider-country-state-province-locations-latest"}
SYNTHETIC_PLACES = {"syn_region": "synthetic-locations-latest",
                    "syn_csp": "synthetic-country-state-province-locations-latest"}
HIERARCHIES = {"region": "region-hierarchy-latest",
               "csp": "country-state-province-hierarchy-latest"}


def location_documents(published_at: Column, locations: DataFrame,
                       hierarchy: DataFrame) -> DataFrame:
    """Row-list documents of the provider places and the region hierarchy, one
    per bridge kind. Both inputs hold the newest version of each kind."""
    def documents(rows, names, list_name, sort_cols):
        name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("bridge")]
        named = rows.withColumn("_title", name).where("_title IS NOT NULL").drop("bridge")
        header = {"date": published_at, "epoch": F.col("version")}
        return row_list_document(named, sort_cols, header, ["_title", "version"],
                                 list_name).select(F.col("_title").alias("name"), "document")
    return (documents(locations, PROVIDER_PLACES, "minerLocations", ["miner", "region"])
            .unionByName(documents(locations, SYNTHETIC_PLACES, "providerLocations",
                                   ["miner", "region"]))
            .unionByName(documents(hierarchy, HIERARCHIES, "regionHierarchy", ["code"])))


HOURLY_KEYS = ["series", "client_name", "date"]


def hourly_rows(totals: DataFrame, by_verified: DataFrame, by_name: DataFrame) -> DataFrame:
    """Rows of the hourly reports by (series, client name, date)."""
    def part(series, rows):
        return rows.drop("hour", "window_end").withColumn("series", F.lit(series))
    return (part("hourly-totals", totals)
            .unionByName(part("hourly-totals-verified", by_verified), allowMissingColumns=True)
            .unionByName(part("named-clients", by_name), allowMissingColumns=True))


def hourly_series(rows: DataFrame) -> DataFrame:
    """One document per (series, client name, date): that date's ``hourly_rows``
    with all their metrics, in time order."""
    first = ["window_start", "verified_deal"]
    metrics = [c for c in rows.columns if c not in first + HOURLY_KEYS]
    return rows.groupBy(*HOURLY_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(*first, *metrics))).alias("hours"))


def document_records(source: str, rows: DataFrame, name: str | Column | None = None,
                     client_name: str | None = None, date: str | None = None,
                     keep_nulls: bool = False) -> DataFrame:
    """Rows as JSON records of the documents that ``sinks.documents`` publishes.
    The columns that tell documents apart stay out of the records."""
    def key(column, kind):
        return F.lit(column).cast(kind) if column is None else F.col(column) if isinstance(column, str) else column
    keys = {c for c in (name, client_name, date) if isinstance(c, str)}
    fields = [c for c in rows.columns if c not in keys]
    return rows.select(
        F.lit(source).alias("source"), key(name, "string").alias("name"),
        key(client_name, "string").alias("client_name"), key(date, "date").alias("date"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()}).alias("record"))


def daily_csv_rows(daily_by_provider_verified: DataFrame) -> DataFrame:
    """Daily provider metrics without the window, dates starting with '2'."""
    rows = daily_by_provider_verified.drop("window_start", "window_end")
    return rows.where(F.date_format("date", "yyyy-MM-dd").startswith("2"))


def series_by_key(rows: DataFrame, keys: list[str], order: str,
                  fields: list[str]) -> DataFrame:
    """One time-ordered series per value of ``keys``: the list of
    (``order``, ``fields``...) structs sorted by ``order``. A series holds one
    element per distinct ``order`` value of its key (a day or an hour of a
    report), so its size is bounded by the time span, not by fact rows."""
    point = F.struct(order, *fields)
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("series"))


def client_name_series(daily_by_client_name: DataFrame) -> DataFrame:
    """Per client name, its daily (date, count, size) series in date order."""
    return series_by_key(daily_by_client_name, ["client_name"], "date",
                         ["count", "sum_piece_size"])


def partition_index(daily_by_client_name: DataFrame) -> DataFrame:
    """Sorted distinct dates per client name, plus a NULL-named row with every
    date present for any name; names sorted by bytes."""
    pairs = daily_by_client_name.select("client_name", "date").distinct()
    per_name = pairs.where(F.col("client_name").isNotNull()).groupBy("client_name").agg(
        F.array_sort(F.collect_set("date")).alias("dates"))
    all_dates = (pairs.select("date").distinct()
                 .agg(F.array_sort(F.collect_list("date")).alias("dates"))
                 .select(F.lit(None).cast("string").alias("client_name"), "dates"))
    return per_name.unionByName(all_dates).orderBy(F.col("client_name").asc_nulls_first())


def regional_report_documents(report: DataFrame) -> DataFrame:
    """One JSON array per bridge kind of its regional report rows, sorted by
    (date, region); the rows of one kind are a dimension-sized table."""
    rows = F.array_sort(F.collect_list(F.struct(*[c for c in report.columns if c != "bridge"])))
    return (report.groupBy("bridge").agg(rows.alias("rows"))
            .select("bridge", F.to_json("rows").alias("document")))
