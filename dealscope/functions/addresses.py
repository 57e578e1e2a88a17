"""Multiaddress and DNS answer parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Recorded DNS answers are JSON objects {"address": ..., "family": 4 | 6}.
DNS_ANSWER = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("family", T.IntegerType()),
])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_ip(maddr: str | Column) -> Column:
    """IP of an '/ip4/X/...' or '/ip6/X/...' address, else NULL."""
    ip = F.regexp_extract(_col(maddr), r"^/ip[46]/([^/]+)", 1)
    return F.when(ip != "", ip)


def dns_host(maddr: str | Column) -> Column:
    """Host of a '/dns4/H/...' or '/dns6/H/...' address, else NULL.

    Plain '/dns/' and '/dnsaddr/' addresses do not count. The host is the text
    up to the next '/', kept exactly as announced.
    """
    m = _col(maddr)
    return F.when(m.startswith("/dns4/") | m.startswith("/dns6/"),
                  F.regexp_extract(m, r"^/dns[46]/([^/]*)", 1))


def dns_answer(answer: str | Column) -> Column:
    """Parse one recorded DNS answer; a struct of NULLs when it does not parse."""
    return F.from_json(_col(answer), DNS_ANSWER)
