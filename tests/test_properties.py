"""Operators against brute-force Python versions on generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealscope.operators.latest import latest_by_key
from dealscope.operators.shaping import last_n_rows, numbered

SETTINGS = settings(max_examples=12, deadline=None)

ids = st.lists(st.one_of(st.integers(min_value=0, max_value=10 ** 9).map(lambda n: f"f0{n}"),
                         st.text(alphabet="fx0123-", min_size=0, max_size=6)),
               min_size=1, max_size=40, unique=True)


@SETTINGS
@given(ids)
def test_numbered_matches_python_sort(spark, miners):
    df = spark.createDataFrame([(m,) for m in miners], "miner string")
    df = df.withColumn("n", F.substring("miner", 3, 100).try_cast("long"))
    got = [(r.position, r.miner) for r in
           numbered(df, [F.col("n").asc_nulls_last(), F.col("miner").asc()], partitions=3)
           .orderBy("position").collect()]

    def key(m):
        tail = m[2:]
        n = int(tail) if re.fullmatch(r"[+-]?[0-9]+", tail) else None
        if n is not None and not -2 ** 63 <= n < 2 ** 63:
            n = None
        return (n is None, n or 0, m.encode())
    want = list(enumerate(sorted(miners, key=key), start=1))
    assert got == want


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.integers(min_value=0, max_value=5),
                          st.one_of(st.none(), st.integers(min_value=-3, max_value=3))),
                min_size=0, max_size=30)


@SETTINGS
@given(rows)
def test_latest_by_key_matches_brute_force(spark, data):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Unique (timestamp, epoch) per key so the newest row is unambiguous.
    seen, clean = set(), []
    for k, t, v in data:
        if (k, t) not in seen:
            seen.add((k, t))
            clean.append((k, base + dt.timedelta(hours=t), t, v))
    df = spark.createDataFrame(clean, "k string, timestamp timestamp, epoch long, v int")
    got = {r.k: (r.epoch, r.v, r.top) for r in latest_by_key(
        df, ["k"], ["epoch", "v"], extra={"top": F.max("v")}).collect()}
    want = {}
    for k, _, t, v in clean:
        if k not in want or t > want[k][0]:
            want[k] = (t, v, want.get(k, (None, None, None))[2])
    for k in want:
        values = [v for kk, _, _, v in clean if kk == k and v is not None]
        want[k] = (want[k][0], want[k][1], max(values) if values else None)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.sampled_from([True, False, None])),
                min_size=0, max_size=25, unique=True), st.integers(1, 8))
def test_last_n_rows_is_the_sorted_tail(spark, data, n):
    df = spark.createDataFrame(data, "d int, v boolean")
    got = [(r.d, r.v) for r in last_n_rows(df, ["d", "v"], n).collect()]
    order = sorted(data, key=lambda r: (r[0], r[1] is not None, r[1] or False))
    assert got == order[-n:] if order else got == []
