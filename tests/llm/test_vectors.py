"""Vector codes and clusters against plain loops over all pairs; the vectors are made up."""

import hashlib
import random

import numpy as np
import pytest

from dealscope.llm import clusters, product_codes

TABLE = "vec_id long, embedding array<float>, label int, code string, cluster int"


def whole(vector):
    return [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in vector]


@pytest.fixture(scope="module")
def rows():
    """Vectors with copies, ties, odd components and null labels."""
    rng = random.Random(8)
    found = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(700)]
    found += [found[3]] * 40 + [[0.0] * 64, [round(x, 1) for x in found[5]]]
    odd = [None, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows = [(i * 7 % 1009, v, None if i % 9 == 0 else i % 4, "x", 1) for i, v in enumerate([*found, *odd])]
    return [*rows, rows[0]]


def kept(rows):
    return sorted((i, whole(v), label) for i, v, label, *_ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, TABLE).repartition(5).cache()


def near(vector, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)) for c in centres]
    return distances.index(min(distances)), min(distances)


def means(vectors, places, centres):
    groups = [[v for v, p in zip(vectors, places, strict=True) if p == i] for i in range(len(centres))]
    return [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]


def test_codes_equal_plain_assignment(table, rows):
    want, entries = kept(rows), 20
    books = [[v[p * 16:p * 16 + 16] for _, v, _ in want[:entries]] for p in range(4)]
    parts = [[v[p * 16:p * 16 + 16] for _, v, _ in want] for p in range(4)]
    for _ in range(2):
        books = [means(x, [near(v, b)[0] for v in x], b) for x, b in zip(parts, books, strict=True)]
    placed = [[near(v, b) for v in x] for x, b in zip(parts, books, strict=True)]
    codes = ["".join(f"{p[i][0]:02x}" for p in placed) for i in range(len(want))]
    errors = [sum(p[i][1] for p in placed) for i in range(len(want))]
    by_label = {label: sum(e for e, r in zip(errors, want, strict=True) if r[2] == label) for _, _, label in want}
    checksum = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = product_codes.compressed(table, entries=entries, rounds=2)
    assert sorted(map(tuple, found.collect())) == sorted(
        (r[0], c, e, by_label[r[2]], checksum) for r, c, e in zip(want, codes, errors, strict=True))


def test_nearest_entries_of_long_and_large_parts():
    rng = np.random.default_rng(5)
    for scale, width in ((3, 4), (1 << 24, 16)):
        parts = np.unique(rng.integers(-scale, scale, (900, width)), axis=0)
        entries = rng.integers(-scale, scale, (50, width))
        want = ((parts[:, None] - entries) ** 2).sum(axis=2)
        codes, distances = product_codes.nearest(parts, entries)
        assert (codes == want.argmin(axis=1)).all() and (distances == want.min(axis=1)).all()


def test_clusters_equal_plain_assignment(table, rows):
    want = kept(rows)
    mark = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centres = [v for _, v, _ in sorted(want, key=mark)[:8]]
    vectors = [v for _, v, _ in want]
    for _ in range(10):
        centres = means(vectors, [near(v, centres)[0] for v in vectors], centres)
    placed = [near(v, centres) for v in vectors]
    of = {c: sum(d for k, d in placed if k == c) for c, _ in placed}
    checksum = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(map(tuple, clusters.clustered(table).collect())) == sorted(
        (r[0], c, d, of[c], sum(of.values()), checksum[c]) for r, (c, d) in zip(want, placed, strict=True))


def test_few_huge_and_no_vectors(spark, rows):
    few = spark.createDataFrame([(None, [1e30] + [0.0] * 63, None, "", 0), (2, [-1e30] * 64, 1, "", 0)], TABLE)
    assert {r["error"] for r in product_codes.compressed(few).collect()} == {0}
    assert {r["distance"] for r in clusters.clustered(few).collect()} == {0}
    mixed = spark.createDataFrame([(1, [1.0, 2.0], 1, "", 0), (2, [], 1, "", 0), (3, [1.0] * 5, 2, "", 0)], TABLE)
    assert product_codes.compressed(mixed).count() == 3
    assert clusters.clustered(mixed).count() == 0
    none = spark.createDataFrame([], TABLE)
    assert product_codes.compressed(none).count() == clusters.clustered(none).count() == 0
