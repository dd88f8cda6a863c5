"""Model fits against exact solutions, saved bundles, publication and the gate."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tripspark.operators import models as M
from tripspark.operators import preprocessing as PP
from tripspark.sources import store


def _design(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    cat = rng.choice(["a", "b", "c"], n)
    x = rng.normal(size=n)
    y = 10 + 3 * x + np.where(cat == "a", 5.0, np.where(cat == "b", -2.0, 0.0)) + rng.normal(scale=0.1, size=n)
    rows = [(str(c), float(v), float(t)) for c, v, t in zip(cat, x, y)]
    return spark.createDataFrame(rows, "c string, x double, label double"), cat, x, y


def test_least_squares_equals_numpy(spark):
    df, cat, x, y = _design(spark)
    spec = PP.fit_spec(df, ["c"], ["x"])
    vec = PP.encoder(spec).transform(df)
    b, w = M.least_squares(vec, "features", "label")
    model = PipelineModel(stages=[*PP.encoder(spec).stages, PP.linear_stage(spec, b, list(w))])
    ours = np.array([r["prediction"] for r in model.transform(df).collect()])
    design = np.column_stack([(cat == "a"), (cat == "b"), (cat == "c"), (x - x.mean()) / x.std(), np.ones(len(x))]).astype(float)
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.max(np.abs(ours - design @ coef)) < 1e-6 * (y.max() - y.min())


@pytest.mark.parametrize("newton", [True, False])
def test_logistic_reaches_the_penalised_optimum(spark, newton):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 2))
    label = np.where(x[:, 0] > 0.3, "p", np.where(x[:, 1] > 0, "q", "r"))
    df = spark.createDataFrame([(float(a), float(b), str(c)) for (a, b), c in zip(x, label)], "x0 double, x1 double, g string")
    spec = PP.fit_spec(df, [], ["x0", "x1"])
    from pyspark.ml.feature import StringIndexer

    idx = StringIndexer(inputCol="g", outputCol="label_index", stringOrderType="alphabetAsc").fit(df)
    data = idx.transform(PP.encoder(spec).transform(df))
    model = M.fit_logistic(data, 3, n) if newton else M.logistic_classifier(n).fit(data)
    out = model.transform(data).select(vector_to_array("probability").alias("p"), "label_index", vector_to_array("features").alias("f")).collect()
    P = np.array([r["p"] for r in out])
    Y = np.eye(3)[[int(r["label_index"]) for r in out]]
    X = np.array([r["f"] for r in out])
    W = model.coefficientMatrix.toArray()
    grad = X.T @ (P - Y) + W.T  # summed log-loss + 0.5·||W||²
    assert np.max(np.abs(grad)) < 1e-3
    assert np.max(np.abs((P - Y).sum(axis=0))) < 1e-3  # unpenalised intercepts


def test_newton_steps_settle_on_separable_and_lopsided_classes(spark, scratch):
    """Nearly constant features, far outliers and a class of one row; the model survives saving."""
    rows = [(i % 2, float(i % 2) * 50, 1e-9 * i, 1e4 if i == 7 else 0.0) for i in range(400)] + [(2, 25.0, 0.0, 0.0)]
    data = spark.createDataFrame(rows, "label_index long, a double, b double, c double").repartition(5)
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(data)
    steps = M.newton_logistic(data.select(F.array("a", "b", "c").alias("x"), F.col("label_index").alias("y")), 3, 3, len(rows))
    model = M.softmax_model(spark, steps)
    x = np.array([r[1:] + (1.0,) for r in rows])
    z = x @ steps.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    gradient = (p - np.eye(3)[[r[0] for r in rows]]).T @ x + np.column_stack([steps[:, :3], np.zeros(3)])
    assert np.abs(gradient).max() < 1e-3
    model.save(f"{scratch}/softmax")
    loaded = LogisticRegressionModel.load(f"{scratch}/softmax")
    got = [r.p for r in loaded.transform(data).orderBy("a", "b", "c").select(vector_to_array("probability").alias("p")).collect()]
    assert np.allclose(got, p[sorted(range(len(rows)), key=lambda i: rows[i][1:])], atol=1e-9)


def test_bundle_round_trip_and_publication(spark, scratch):
    df, *_ = _design(spark, 200)
    spec = PP.fit_spec(df, ["c"], ["x"])
    model = PipelineModel(stages=[*PP.encoder(spec).stages, PP.linear_stage(spec, 1.0, [0.5] * 4)])
    root = f"{scratch}/price"
    assert store.published_version(spark, root) is None
    v1 = store.new_version()
    store.save_model(spark, model, {"model_name": "LinearRegression", "median_distance_per_hour": 1.0}, f"{store.version_path(root, v1)}/model")
    store.publish_version(spark, root, v1)
    v2 = store.new_version()  # written but never published, as after a failed gate
    store.save_model(spark, model, {"model_name": "x"}, f"{store.version_path(root, v2)}/model")
    assert store.published_version(spark, root) == v1
    loaded, meta = store.load_model(spark, f"{store.version_path(root, v1)}/model")
    a = [r["prediction"] for r in model.transform(df).collect()]
    b = [r["prediction"] for r in loaded.transform(df).collect()]
    assert a == b and meta["model_name"] == "LinearRegression"
