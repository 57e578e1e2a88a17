"""Published documents parse back to the rows they were built from."""

import json

import pytest
from dealscope.sources import readers


def _docs(df, key):
    return {r[key]: json.loads(r.document) for r in df.collect()}


def test_regional_report_from_separate_parts_equals_one_pass(spark, sf001):
    from dealscope.plans import regions
    deals = readers.deals(spark, sf001)
    bridges = readers.newest_bridge_rows(spark, sf001)
    joined = regions.regional_report(regions.deal_stats(deals, bridges),
                                     regions.deal_totals(regions.deal_splits(deals, bridges)))
    one_pass = regions.deal_report(deals, bridges)
    a = {(r.bridge, r.date, r.region): r for r in joined.collect()}
    b = {(r.bridge, r.date, r.region): r for r in one_pass.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in one_pass.columns[3:]:
            if isinstance(a[k][c], float):
                assert a[k][c] == pytest.approx(b[k][c], rel=1e-9)
            else:
                assert a[k][c] == b[k][c]
