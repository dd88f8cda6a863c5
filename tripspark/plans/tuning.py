"""Choice of a price estimator by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from tripspark.operators.models import SEED
from tripspark.operators.tuning import LeastSquares, cross_validate
from tripspark.plans.price_model import kept_flights
from tripspark.sources.tables import read_table

TREE_DEPTHS = (4, 8, 14)
# Split points tried per feature; route distances and speeds have many distinct values.
TREE_BINS = 128


def default_estimators() -> list[tuple[str, Estimator]]:
    """Least squares and single regression trees of growing depth."""
    trees = [(f"tree_{depth}", DecisionTreeRegressor(maxDepth=depth, maxBins=TREE_BINS, seed=SEED)) for depth in TREE_DEPTHS]
    return [("linear", LeastSquares()), *trees]


def tune_price_estimator(
    spark: SparkSession, data_dir: str, estimators: Sequence[tuple[str, Estimator]] | None = None
) -> DataFrame:
    """Held-out quality of any named regression estimators on the price features, and which is best."""
    return cross_validate(kept_flights(read_table(spark, data_dir, "flights")), estimators or default_estimators())
