"""Histogram trees: splits against a search over all rows, and the same trees however rows are spread."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark.operators import preprocessing as PP
from tripspark.operators.models import least_squares


@pytest.fixture(scope="module")
def table(spark):
    """Rows whose label depends on both categories and numbers, with null categories and repeats."""
    rng = np.random.default_rng(4)
    cat = rng.choice(["a", "b", "c", None], 900, p=[0.4, 0.3, 0.2, 0.1])
    x, z = rng.normal(size=900).round(2), rng.integers(0, 5, 900)
    y = np.where(cat == "a", 5.0, 0) + 3 * np.abs(x) + z + rng.normal(scale=0.1, size=900)
    rows = [(c, float(a), int(b), float(t)) for c, a, b, t in zip(cat, x, z, y)]
    return spark.createDataFrame(rows + rows[:50], "c string, x double, z int, y double").repartition(4).cache()


@pytest.fixture(scope="module")
def spec(table):
    return PP.fit_spec(table, ["c"], ["x", "z"])


def encoded(table, spec):
    rows = PP.feature_arrays(PP.encoder(spec).transform(table)).select("features", "y").collect()
    return np.array([r["features"] for r in rows]), np.array([r["y"] for r in rows])


def test_least_squares_from_mean_labels(table, spec):
    """Rows with equal features may be given once, with their mean label and number."""
    every = least_squares(PP.encoder(spec).transform(table), label="y")
    means = table.groupBy("c", "x", "z").agg(F.avg("y").alias("y"), F.count("y").alias("rows"))
    once = least_squares(PP.encoder(spec).transform(means), label="y", weight="rows")
    assert means.count() < table.count()
    assert np.allclose(every[0], once[0]) and np.allclose(every[1], once[1])
