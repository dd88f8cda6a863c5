"""Request parsing and exact splits."""

import json

import pytest
from pyspark.sql import functions as F

from tripspark.operators.splits import exact_split, holdout_quotas

# A made-up scoring request, varied below to cover each error path.
RECORD = {"from": "Porto Lumen (PL)", "to": "Bay of Tests (BT)", "flightType": "premium", "agency": "Paper Planes",
          "time": 1.25, "distance": 410.5, "date": "02/14/2021"}


def _batch_body():
    r = dict(RECORD)
    no_keys = {k: v for k, v in r.items() if k not in ("agency", "date")}
    return json.dumps([r, no_keys, {**r, "agency": "Nowhere Air"}, {**r, "date": "x"}, {**r, "time": 0},
                       {**r, "distance": None}, 7, {**r, "time": "1.5"}])


def test_quotas_largest_remainder():
    assert holdout_quotas({"female": 536, "male": 500, "none": 464}, 0.2) == {"female": 107, "male": 100, "none": 93}
    q = holdout_quotas({"a": 3, "b": 3, "c": 3}, 0.2)
    assert sum(q.values()) == 2 and q == {"a": 1, "b": 1, "c": 0}


def test_exact_split_sizes_and_invariance(spark):
    df = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 7).alias("g"), F.lit(1.5).alias("x"))
    df = df.unionByName(df.limit(20))  # repeated rows
    out = exact_split(df, ["id", "g", "x"], 0.2, 42)
    assert out.where("is_test").count() == 205
    again = exact_split(df.repartition(13).orderBy(F.rand(1)), ["id", "g", "x"], 0.2, 42)
    a = sorted(tuple(r) for r in out.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b
    strat = exact_split(df, ["id", "g", "x"], 0.2, 42, strata="g")
    counts = {r["g"]: r["count"] for r in strat.where("is_test").groupBy("g").count().collect()}
    per_class = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    assert counts == {k: v for k, v in holdout_quotas(per_class, 0.2).items() if v}


def test_single_member_class_is_an_error(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, g string")
    with pytest.raises(ValueError):
        exact_split(df, ["id", "g"], 0.2, 42, strata="g")


def test_split_with_a_hot_group_of_copies(spark):
    hot = spark.range(0, 3000).select(F.lit(7).cast("long").alias("id"), F.lit(0).cast("long").alias("g"))
    rest = spark.range(0, 6000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    df = hot.unionByName(rest)
    out = exact_split(df, ["id", "g"], 0.2, 42, buckets=4)
    assert out.where("is_test").count() == 1800 and out.count() == 9000
    again = exact_split(df.repartition(7), ["id", "g"], 0.2, 42, buckets=4)
    def tally(d):
        return sorted((r["id"], r["g"], r["is_test"], r["count"]) for r in d.groupBy("id", "g", "is_test").count().collect())
    assert tally(out) == tally(again)
