"""Drift figures against a plain computation over all values."""

import os
from collections import Counter

import pytest

from tripspark.operators.drift import drift
from tripspark.plans import drift as plan


def plain(records, known, categories, numbers):
    """{(period, field): (records, drift, unseen)} from rows as dictionaries, by the definitions."""
    out = {}
    for period in {r["period"] for r in records}:
        new = [r for r in records if r["period"] == period]
        for field in (*categories, *numbers):
            a, b = Counter(r[field] for r in new), Counter(r[field] for r in known)
            size = max(len(known), 1)
            if field in categories:
                moved = sum(abs(a[v] / len(new) - b[v] / size) for v in a | b) / 2
                out[period, field] = len(new), moved, sum(n for v, n in a.items() if v not in b)
                continue
            upto_a = upto_b = moved = 0
            for v in sorted(v for v in a | b if v is not None):
                upto_a, upto_b = upto_a + a[v], upto_b + b[v]
                moved = max(moved, abs(upto_a / len(new) - upto_b / size))
            out[period, field] = len(new), moved, None
    return out


def check(got, want):
    got = {(r[0], r.field): (r.records, r.drift, r.unseen) for r in got}
    assert got.keys() == want.keys()
    for key, (n, moved, unseen) in want.items():
        assert got[key][::2] == (n, unseen) and got[key][1] == pytest.approx(moved, abs=1e-9), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_drift(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    records = [r.asDict() | {"period": r.sent_month} for r in plan.priced_records(spark, path).collect()]
    known = [r.asDict() for r in plan.training_flights(spark, path).collect()]
    got = plan.request_drift(spark, path).collect()
    assert records and known
    check(got, plain(records, known, plan.CATEGORIES, plan.NUMBERS))


@pytest.mark.parametrize("n_known", [0, 7])
def test_drift_with_nulls_and_periods_without_numbers(spark, n_known):
    schema = "period int, c string, x double"
    new = [(1, "a", 1.0), (1, None, None), (1, "b", 3.0), (2, None, None), (2, "z", None), (3, "a", 2.0), (3, "a", 2.0)]
    old = [(0, "a", 2.0), (0, "a", 2.0), (0, None, 5.0), (0, "b", None), (0, "A", 0.5), (0, "y", 1.0), (0, "y", -1.0)][:n_known]
    new, old = spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)
    want = plain([r.asDict() for r in new.collect()], [r.asDict() for r in old.collect()], ["c"], ["x"])
    check(drift(new, old, "period", ["c"], ["x"]).collect(), want)
