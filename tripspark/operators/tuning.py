"""Cross-validation of any regression estimators on the price features.

Flights have far fewer combinations of feature values than rows. Each combination of a
fold becomes one row with the number, mean and spread of its prices. Statistics, scores
and errors follow from these, and so does any fit on squared error. Estimators that may
need every single price are trained on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasWeightCol
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.operators import features as FE
from tripspark.operators import preprocessing as PP
from tripspark.operators.models import least_squares
from tripspark.session import ensure_checkpoint_dir


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasWeightCol):
    """Exact least squares with an intercept and no penalty, as an MLlib estimator."""

    @keyword_only
    def __init__(
        self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", weightCol: str | None = None
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        weight = self.getWeightCol() if self.isSet(self.weightCol) else None
        intercept, weights = least_squares(dataset, self.getFeaturesCol(), self.getLabelCol(), weight)
        return self._copyValues(LeastSquaresModel(float(intercept), [float(w) for w in weights]))


class LeastSquaresModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Intercept plus weighted features."""

    def __init__(self, intercept: float = 0.0, weights: Sequence[float] = ()):
        super().__init__()
        self.intercept, self.weights = intercept, list(weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(w) for w in self.weights])
        products = F.zip_with(vector_to_array(self.getFeaturesCol()), weights, lambda x, w: x * w)
        return dataset.withColumn(self.getPredictionCol(), F.aggregate(products, F.lit(self.intercept), lambda a, b: a + b))


#: Features that follow from a flight's date, as rows are grouped before the median speed is known.
CALENDAR = ["month", "day_of_week", "is_weekend", "quarter"]


def means_suffice(estimator: Estimator) -> bool:
    """Whether rows with equal features can be replaced by their mean label, weighted by their number, with the same fit.

    True for least squares, and for trees on squared error whose settings do not count rows.
    """
    if isinstance(estimator, LeastSquares):
        return not estimator.isSet(estimator.weightCol)
    return (
        type(estimator) is DecisionTreeRegressor
        and not estimator.isSet(estimator.weightCol)
        and estimator.getMinInstancesPerNode() == 1
        and estimator.getMinInfoGain() == 0
    )


def cross_validate(kept: DataFrame, estimators: Sequence[tuple[str, Estimator]], folds: int = 5) -> DataFrame:
    """(estimator, rows, RMSE, R2, best): held-out quality of each named estimator over all of ``kept``.

    ``kept`` holds flights usable for training, with ``travel_date``. An
    estimator reads ``features`` and ``label`` and its model writes
    ``prediction``, the names MLlib uses by default. A row's fold is its
    travelCode modulo ``folds`` (0 without one), so the legs of a trip are never
    on both sides. For every fold the median speed, the category values, the
    means and deviations and the models are learned from the other folds. The
    lowest RMSE is ``best``, the earlier in the list on ties.
    """
    names = [name for name, _ in estimators]
    if not names or len(set(names)) < len(names):
        raise ValueError("estimators need names, each used once")
    ensure_checkpoint_dir(kept.sparkSession)
    fold = F.coalesce(F.pmod(F.col("travelCode"), F.lit(folds)), F.lit(0)).cast("int")
    kept = FE.with_calendar(kept.withColumn("fold", fold))
    price = F.col(FE.LABEL)
    cells = kept.groupBy("fold", *FE.CATEGORICAL, "time", "distance", *CALENDAR).agg(
        F.count(price).alias("rows"),
        F.avg(price).alias("label"),
        F.var_pop(price).alias("spread"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    ).checkpoint()
    every_row = None
    if not all(means_suffice(estimator) for _, estimator in estimators):
        every_row = kept.select("fold", *FE.CATEGORICAL, "time", "distance", *CALENDAR, price.alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        held_out = reduce(DataFrame.unionByName, [_predict_fold(cells, every_row, estimators, k) for k in range(folds)])
    finally:
        if every_row is not None:
            every_row.unpersist()
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("estimator"))
    # One row per estimator, so a single window is small.
    first = F.row_number().over(Window.orderBy("RMSE", place)) == 1
    return _metrics(held_out).select("estimator", "rows", "RMSE", "R2", first.alias("best"))


def _metrics(held_out: DataFrame) -> DataFrame:
    """(estimator, rows, RMSE, R2), defined as in ``regression_metrics``, from rows that each stand for several."""
    rows = F.col("rows")
    means = held_out.groupBy("estimator").agg((F.sum(rows * F.col("label")) / F.sum(rows)).alias("mean"))
    each = held_out.join(F.broadcast(means), "estimator")
    squares = lambda centre: F.sum(rows * (F.pow(F.col("label") - F.col(centre), 2) + F.col("spread")))
    exact = F.min((F.col("low") == F.col("prediction")) & (F.col("high") == F.col("prediction")))
    found = each.groupBy("estimator").agg(
        F.sum(rows).alias("rows"), squares("prediction").alias("sse"), squares("mean").alias("sst"),
        F.min("low").alias("low"), F.max("high").alias("high"), exact.alias("exact"),
    )
    r2 = F.when(F.col("low") == F.col("high"), F.col("exact").cast("double")).otherwise(1 - F.col("sse") / F.col("sst"))
    return found.select("estimator", "rows", F.sqrt(F.col("sse") / rows).alias("RMSE"), r2.alias("R2"))


def _predict_fold(
    cells: DataFrame, every_row: DataFrame | None, estimators: Sequence[tuple[str, Estimator]], fold: int
) -> DataFrame:
    """``cells`` of one fold with each estimator's prediction, stored; its estimators are fitted at the same time."""
    others = F.col("fold") != fold
    speeds = cells.where(others).select("distance", "time", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    median = float(FE.median_speed(speeds).first()["m"] or 0.0)
    rows = FE.impute_speed(cells, median)
    spec = PP.fit_spec(rows.where(others), FE.CATEGORICAL, FE.NUMERIC, weight="rows")
    encoder = PP.encoder(spec)
    prices = ["rows", "label", "spread", "low", "high"]
    encoded = encoder.transform(rows).select("fold", "features", *prices).persist(StorageLevel.MEMORY_AND_DISK)
    whole = None
    if every_row is not None:
        whole = encoder.transform(FE.impute_speed(every_row.where(others), median)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)

    def predict(named: tuple[str, Estimator]) -> DataFrame:
        name, estimator = named
        if means_suffice(estimator):
            model = estimator.copy({estimator.weightCol: "rows"}).fit(encoded.where(others))
        else:
            model = estimator.fit(whole)
        return model.transform(encoded.where(~others)).select(F.lit(name).alias("estimator"), *prices, "prediction")

    try:
        with ThreadPoolExecutor(len(estimators)) as pool:
            return reduce(DataFrame.unionByName, pool.map(predict, estimators)).checkpoint()
    finally:
        for stored in (encoded, whole):
            if stored is not None:
                stored.unpersist()
