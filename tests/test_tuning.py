import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from tripspark.operators import features as FE
from tripspark.operators.tuning import LeastSquares, cross_validate, means_suffice
from tripspark.plans.price_model import kept_flights
from tripspark.sources.tables import read_table


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    return kept_flights(read_table(spark, small_dir, "flights"))


def test_each_fold_is_predicted_from_the_others(kept):
    """Least squares agrees with NumPy, all statistics learned anew for every fold."""
    rows = [r.asDict() for r in FE.with_calendar(FE.with_raw_speed(kept)).collect()]
    errors = []
    for fold in range(5):
        train = [r for r in rows if r["travelCode"] % 5 != fold]
        median = np.median([r["distance_per_hour"] for r in train if r["distance_per_hour"] is not None])
        values = [sorted({r[c] for r in train if r[c] is not None}) for c in FE.CATEGORICAL]

        def design(part):
            numbers = [[median if r[c] is None else float(r[c]) for c in FE.NUMERIC] for r in part]
            slots = [[float(r[c] == v) for c, vs in zip(FE.CATEGORICAL, values) for v in vs] for r in part]
            return np.column_stack([np.ones(len(part)), numbers, slots])

        test = [r for r in rows if r["travelCode"] % 5 == fold]
        weights = np.linalg.lstsq(design(train), np.array([r["price"] for r in train]), rcond=None)[0]
        errors += list(design(test) @ weights - np.array([r["price"] for r in test]))
    got = cross_validate(kept, [("exact", LeastSquares())]).first()
    assert got["rows"] == len(rows) and got["best"]
    assert got["RMSE"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-3)


def test_any_estimator_is_accepted_and_judged_alone(kept):
    tree = DecisionTreeRegressor(maxDepth=3, seed=1)
    both = {r["estimator"]: r for r in cross_validate(kept, [("ridge", LinearRegression(regParam=5.0)), ("a", tree), ("b", tree)]).collect()}
    alone = cross_validate(kept, [("b", tree)]).first()
    assert alone["RMSE"] == pytest.approx(both["b"]["RMSE"], rel=1e-9)
    lowest = min(both, key=lambda name: (both[name]["RMSE"], ["ridge", "a", "b"].index(name)))
    assert [name for name, r in both.items() if r["best"]] == [lowest] and lowest != "b"
    with pytest.raises(ValueError):
        cross_validate(kept, [("a", tree), ("a", tree)])


def test_repeated_flights_are_fitted_once_with_the_same_metrics(kept):
    """A tree that trains on every row, as its smallest node is set, agrees with one on grouped rows."""
    many = kept.unionByName(kept).unionByName(kept.where("travelCode % 2 = 0"))
    sizes, fit = [], LeastSquares._fit

    class Counted(LeastSquares):
        def _fit(self, dataset):
            sizes.append(dataset.count())
            return fit(self, dataset)

    grouped, single = DecisionTreeRegressor(maxDepth=3, seed=1), DecisionTreeRegressor(maxDepth=3, seed=1, minInfoGain=1e-12)
    assert means_suffice(grouped) and not means_suffice(single)
    found = {r["estimator"]: r for r in cross_validate(many, [("grouped", grouped), ("single", single), ("counted", Counted())]).collect()}
    assert found["grouped"]["rows"] == many.count()
    assert found["grouped"]["RMSE"] == pytest.approx(found["single"]["RMSE"], rel=1e-6)
    assert found["grouped"]["R2"] == pytest.approx(found["single"]["R2"], rel=1e-6)
    assert max(sizes) <= kept.count()
