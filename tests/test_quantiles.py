"""Exact quantiles against NumPy, with and without narrowing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("small_group", [0, 10**9])
def test_equals_numpy(spark, small_group):
    rng = np.random.default_rng(2)
    groups = {"wide": rng.normal(size=30_001), "ties": rng.integers(0, 4, 20_000) * 1.0, "odd": rng.exponential(size=12_345).round(2)}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("wide", None)], "g string, v double")
    for r in exact_quantiles(rows, "v", SHARES, "g", small_group).collect():
        assert r["n"] == len(groups[r["g"]])
        assert r["q"] == pytest.approx(np.quantile(groups[r["g"]], SHARES).tolist(), abs=1e-12)
    whole = exact_quantiles(rows, "v", [0.5], small_group=small_group).first()
    assert whole["q"] == pytest.approx([np.median(np.concatenate(list(groups.values())))], abs=1e-12)


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "v double")
    assert tuple(exact_quantiles(rows, "v", [0.75]).first()) == (3, [6.0])
    assert tuple(exact_quantiles(rows.where("v is null"), "v", [0.5]).first()) == (0, [None])
    assert exact_quantiles(rows.withColumn("g", F.lit("a")).limit(0), "v", [0.5], "g").count() == 0
