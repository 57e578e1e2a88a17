"""dealscope: Spark-native analytics for a decentralized storage market.

The package turns the market's observation feeds (storage deals, provider power
samples, price quotes, provider metadata, DHT lookups, resolved addresses and IP
geolocation) into windowed metrics, latest-state tables, regional reports that
share each provider's activity across its locations, daily snapshots rebuilt from
a change log, and published JSON/CSV feeds.

Layout:

- ``sources``: fixed-schema readers for every feed, batch or streaming.
- ``functions``: column expressions (money parsing, chain time, addresses).
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: the named reports, each a short composition of operators.
- ``sinks``: JSON/CSV/Parquet writers for reports, snapshots and archives.
- ``streaming``: Structured Streaming jobs that keep reports current.
- ``queries``: every report as a function of (spark, data folder).
"""

__version__ = "0.1.0"
