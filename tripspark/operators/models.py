"""Candidate models for flight price and traveller gender.

The gender forest is an MLlib estimator; price trees are in ``trees``. Logistic
regression takes Newton steps from gradients and Hessians added up over the
partitions, and becomes an MLlib model. Ordinary least
squares is solved from its sufficient statistics: every partition folds its
rows into n, sums and a d x d cross-product matrix with NumPy (Arrow batches),
Spark adds the partials, and the driver solves one small d x d system. That is
exact (no iterative solver tolerance) and gives the minimum-norm coefficients
when one-hot blocks make the design collinear, the same fitted values any exact
least-squares solver gives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.session import run_folder

SEED = 42

FOREST_CLASSIFIER = {"numTrees": 300, "maxDepth": 8}
LOGISTIC_MAX_ITER = 1000


def least_squares(
    train: DataFrame, features: str = "features", label: str = "label", weight: str | None = None
) -> tuple[float, np.ndarray]:
    """(intercept, weights) minimising the squared error, with an unpenalised intercept.

    Solved on centred moments; directions with (numerically) zero variance get
    zero weight, which is the minimum-norm solution. A row with a ``weight``
    stands for so many rows with its features, and holds their mean label.
    """
    # Defined here so it ships to Python workers by value, with no package install.
    def _moment_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sx, sy, sxx, sxy = 0, None, 0.0, None, None
        for b in batches:
            if b.empty:
                continue
            x = np.stack(b["x"].to_numpy()).astype(np.float64)
            y, w = b["y"].to_numpy(dtype=np.float64), b["w"].to_numpy(dtype=np.float64)
            if sx is None:
                d = x.shape[1]
                sx, sxx, sxy = np.zeros(d), np.zeros((d, d)), np.zeros(d)
            n += w.sum()
            sx += w @ x
            sy += w @ y
            sxx += x.T @ (x * w[:, None])
            sxy += x.T @ (w * y)
        if n:
            stats = np.concatenate([[n, sy], sx, sxy, sxx.ravel()])
            yield pd.DataFrame({"pos": np.arange(len(stats)), "v": stats})

    rows = train.where(F.col(label).isNotNull()).select(
        vector_to_array(features).alias("x"),
        F.col(label).cast("double").alias("y"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("w"),
    )
    summed = rows.mapInPandas(_moment_partials, "pos long, v double").groupBy("pos").agg(F.sum("v").alias("v"))
    flat = np.array([r["v"] for r in sorted(summed.collect(), key=lambda r: r["pos"])])
    d = int((-2 + np.sqrt(4 + 4 * (len(flat) - 2))) / 2)
    n, sy = flat[:2]
    sx, sxy, sxx = flat[2 : 2 + d], flat[2 + d : 2 + 2 * d], flat[2 + 2 * d :].reshape(d, d)
    mx, my = sx / n, sy / n
    cxx = sxx / n - np.outer(mx, mx)
    cxy = sxy / n - mx * my
    vals, vecs = np.linalg.eigh((cxx + cxx.T) / 2)
    keep = vals > max(vals.max(), 0.0) * 1e-10
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    w = inv @ cxy
    return float(my - mx @ w), w


# Training rows per task for learners that make many passes: below this,
# starting a task takes longer than its share of a pass.
ROWS_PER_TASK = 50_000


def spread(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Partition a training set for learners that make many passes over it.

    One partition for every ``ROWS_PER_TASK`` rows, dealt out and sorted by
    ``keys``. Bootstrap samples depend on the partitions, so neither the
    cluster's size nor the input's layout may decide them.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys).sortWithinPartitions(*keys)


# Memory in MB that one task may hold for split statistics. It decides how many
# tree nodes are split in one pass over the rows, not which splits are chosen.
SPLIT_STATISTICS_MB = 64


def logistic_classifier(n_train: int, label: str = "label_index", max_iter: int = LOGISTIC_MAX_ITER) -> LogisticRegression:
    """Multinomial logistic regression minimising summed log-loss + 0.5·||w||² (C = 1).

    MLlib minimises mean log-loss + regParam/2·||w||², so regParam = 1/n gives
    the same optimum; the intercept is not penalised and features are already
    standardised, so MLlib's own standardisation is off.
    """
    return LogisticRegression(
        labelCol=label,
        family="multinomial",
        regParam=1.0 / n_train,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    )


# Newton steps solve a system with one unknown per class and feature; wider designs are left to L-BFGS.
NEWTON_UNKNOWNS = 1500


def log_loss_derivatives(rows: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """(summed log-loss, gradient, Hessian) of softmax regression over ``rows`` (x array, y class number).

    ``theta`` has a row per class: the weights, then the intercept.
    """
    classes, width = theta.shape

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, hessian = 0.0, np.zeros((classes, width)), np.zeros((classes, width, classes, width))
        for b in batches:
            if b.empty:
                continue
            x = np.column_stack([np.stack(b["x"].to_numpy()), np.ones(len(b))])
            at = np.arange(len(b)), b["y"].to_numpy(dtype=np.int64)
            z = x @ theta.T
            z -= z.max(axis=1, keepdims=True)
            p = np.exp(z)
            total = p.sum(axis=1)
            p /= total[:, None]
            loss += float((np.log(total) - z[at]).sum())
            for i in range(classes):
                for j in range(classes):
                    hessian[i, :, j] += (x * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x
            p[at] -= 1
            gradient += p.T @ x
        flat = np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
        yield pd.DataFrame({"pos": np.arange(len(flat)), "v": flat})

    summed = rows.mapInPandas(partials, "pos long, v double").groupBy("pos").agg(F.sum("v").alias("v")).toPandas()
    flat = summed.sort_values("pos")["v"].to_numpy()
    n = classes * width
    return float(flat[0]), flat[1 : n + 1].reshape(classes, width), flat[n + 1 :].reshape(n, n)


def newton_logistic(rows: DataFrame, classes: int, width: int, n: int, most_steps: int = 100) -> np.ndarray:
    """Weights and intercepts minimising summed log-loss + 0.5·||w||² over ``n`` rows; a step that does not help is halved."""
    theta = np.zeros((classes, width + 1))
    penalty = np.ones_like(theta)
    penalty[:, -1] = 0.0
    # Adding one number to all intercepts changes no probability: their sum is held at zero.
    level = np.kron(np.ones((classes, classes)), np.diag(1.0 - penalty[0])) + np.diag(penalty.ravel())

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = log_loss_derivatives(rows, point)
        return loss + 0.5 * float((penalty * point**2).sum()), gradient + penalty * point, hessian + level

    value, gradient, hessian = at(theta)
    for _ in range(most_steps):
        if np.abs(gradient).max() <= 1e-6 + 1e-12 * n:
            break
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(theta.shape)
        gain = float((gradient * step).sum())
        share = 1.0
        while True:
            tried = at(theta - share * step)
            if tried[0] <= value - 1e-4 * share * gain + 1e-12 * abs(value) or share < 1e-6:
                break
            share /= 2
        theta = theta - share * step
        value, gradient, hessian = tried
    return theta


def softmax_model(spark: SparkSession, theta: np.ndarray) -> LogisticRegressionModel:
    """``theta`` (a row per class: weights, then intercept) as a fitted MLlib model, stored in the work folder."""
    classes, width = theta.shape[0], theta.shape[1] - 1
    path = run_folder(spark, "logistic-models")
    schema = T.StructType(
        [
            T.StructField("numClasses", T.IntegerType(), False),
            T.StructField("numFeatures", T.IntegerType(), False),
            T.StructField("interceptVector", VectorUDT()),
            T.StructField("coefficientMatrix", MatrixUDT()),
            T.StructField("isMultinomial", T.BooleanType(), False),
        ]
    )
    weights = DenseMatrix(classes, width, theta[:, :-1].ravel(order="F").tolist())
    spark.createDataFrame([(classes, width, Vectors.dense(theta[:, -1]), weights, True)], schema).coalesce(1).write.parquet(f"{path}/data")
    header = {
        "class": "org.apache.spark.ml.classification.LogisticRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "LogisticRegression_newton",
        "paramMap": {"family": "multinomial"},
        "defaultParamMap": {},
    }
    spark.createDataFrame([(json.dumps(header),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return LogisticRegressionModel.load(path)


def fit_logistic(train: DataFrame, classes: int, n_train: int, features: str = "features", label: str = "label_index") -> LogisticRegressionModel:
    """Multinomial logistic regression at the optimum that ``logistic_classifier`` describes, in about ten passes."""
    rows = train.select(vector_to_array(features).alias("x"), F.col(label).cast("long").alias("y"))
    first = rows.select(F.size("x").alias("width")).first()
    if first is None or classes * (first["width"] + 1) > NEWTON_UNKNOWNS:
        return logistic_classifier(n_train, label).fit(train)
    return softmax_model(train.sparkSession, newton_logistic(rows, classes, first["width"], n_train))


def forest_classifier(label: str = "label_index", trees: int = 300, depth: int = 8) -> RandomForestClassifier:
    """Random forest classification: Gini impurity, square-root feature sampling."""
    return RandomForestClassifier(
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=SEED,
        maxMemoryInMB=SPLIT_STATISTICS_MB,
    )
