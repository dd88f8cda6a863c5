"""Flight-price model: split, preprocessing, candidate fits, selection, publishing.

The training rows are flights with a price, a time and a parseable date.
Speeds for zero-time flights use the exact median speed of those rows, and that
median is stored with the model so scoring never aggregates. The split is
exact and hash-based (ceil(0.2·n) test rows). Preprocessing is fitted on the
training side only and frozen into the saved pipeline.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.operators import features as FE
from tripspark.operators import models as M
from tripspark.operators import preprocessing as PP
from tripspark.operators.evaluation import passes_gate, regression_metrics
from tripspark.operators.scoring import predict_once
from tripspark.operators.splits import exact_split
from tripspark.operators.trees import Binned, StoredTrees, bin_rows, store_boosted, store_forest
from tripspark.operators.validation import FLIGHT_COLUMNS, validate_table
from tripspark.session import ensure_checkpoint_dir, workspace
from tripspark.sources import store
from tripspark.sources.fingerprint import input_fingerprint
from tripspark.sources.tables import read_stored, read_table

CANDIDATES = ["LinearRegression", "RandomForest", "GradientBoostedTrees"]
# Version of the feature and fit definitions; stored fits of other versions are not reused.
FIT_FORMAT = 4
SPLIT_COLUMNS = ["travelCode", "userCode", "origin", "destination", "flightType", "price", "time", "distance", "agency", "date"]
EXPERIMENT = "flight-price-regression"
CANDIDATE_PARAMS = {
    "LinearRegression": {"model_type": "LinearRegression", "n_estimators": None, "max_depth": None, "learning_rate": None},
    "RandomForest": {"model_type": "RandomForest", "n_estimators": 200, "max_depth": 14, "learning_rate": None},
    "GradientBoostedTrees": {"model_type": "GradientBoostedTrees", "n_estimators": 300, "max_depth": 6, "learning_rate": 0.08},
}


@dataclass
class PriceData:
    """Training and test rows, with frozen preprocessing and the stored median."""

    rows: DataFrame  # feature rows with is_test, persisted
    spec: PP.FeatureSpec
    median: float
    fits: str | None = None  # folder of fitted candidates for this exact input
    _binned: Binned | None = None
    _lock: Lock = field(default_factory=Lock)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))

    def binned(self) -> Binned:
        """The training rows in bins, made once for all candidates, which may be fitted at the same time."""
        with self._lock:
            if self._binned is None:
                self._binned = bin_rows(self.train, self.spec, FE.LABEL)
                self._binned.data.count()
            return self._binned

    def release(self) -> None:
        self.rows.unpersist()
        if self._binned is not None:
            self._binned.release()


def kept_flights(flights: DataFrame) -> DataFrame:
    """Flights usable for training, with ``travel_date``; from/to renamed."""
    return FE.kept_rows(FE.with_travel_date(flights.withColumnsRenamed({"from": "origin", "to": "destination"})))


def price_feature_rows(kept: DataFrame) -> tuple[DataFrame, float]:
    """(feature rows of the kept flights, their exact median speed)."""
    median = kept.select("distance", "time").transform(FE.median_speed).first()["m"]
    median = float(median) if median is not None else 0.0
    return FE.flight_features(kept, median, keep=FEATURE_ROW_COLUMNS), median


def split_price_rows(flights: DataFrame, test_share: float = 0.2, seed: int = 42) -> tuple[DataFrame, float]:
    """(feature rows with ``is_test``, median speed) for the kept flights."""
    rows, median = price_feature_rows(kept_flights(flights))
    return exact_split(rows, SPLIT_COLUMNS, test_share, seed), median


FEATURE_ROW_COLUMNS = ["travelCode", "userCode", "date"]


def fits_folder(flights: DataFrame, fits_root: str | None, settings: str) -> str | None:
    """Folder for the fits of exactly these flights and settings; None where they have no identity.

    Every fit is deterministic (fixed seed, sampling by row hash), so a later job
    on unchanged input reuses it.
    """
    key = input_fingerprint(flights, f"{CANDIDATE_PARAMS} {settings}") if fits_root else None
    return f"{fits_root.rstrip('/')}/v{FIT_FORMAT}-{key}" if key else None


def prepare(flights: DataFrame, fits_root: str | None = None) -> PriceData:
    """Kept flights split at random, with preprocessing fitted on the training rows."""
    # The median and the split read the flights anew: caching all their columns takes longer than
    # a few passes. What is cached leaves out the columns that only the split needs.
    features, median = price_feature_rows(kept_flights(flights))
    rows = exact_split(features, SPLIT_COLUMNS).drop("userCode", "date", "travel_date").persist(StorageLevel.MEMORY_AND_DISK)
    spec = PP.fit_spec(rows.where(~F.col("is_test")), FE.CATEGORICAL, FE.NUMERIC)
    return PriceData(rows, spec, median, fits_folder(flights, fits_root, "split"))


def prepare_past(flights: DataFrame, cut: _dt.date, fits_root: str | None = None) -> PriceData:
    """Kept flights with those before ``cut`` as training rows and all later ones as test rows.

    Everything learned, the median speed included, comes from the training rows.
    """
    kept = kept_flights(flights)
    dated = kept.withColumn("is_test", F.col("travel_date") >= F.lit(cut))
    median = FE.median_speed(dated.where(~F.col("is_test"))).first()["m"] or 0.0
    rows = FE.flight_features(dated, float(median), keep=["travelCode", "is_test"]).persist(StorageLevel.MEMORY_AND_DISK)
    spec = PP.fit_spec(rows.where(~F.col("is_test")), FE.CATEGORICAL, FE.NUMERIC)
    return PriceData(rows, spec, float(median), fits_folder(flights, fits_root, f"before {cut}"))


TREE_MODELS = {"RandomForest": RandomForestRegressionModel, "GradientBoostedTrees": GBTRegressionModel}


def fit_candidate(data: PriceData, name: str) -> PipelineModel:
    """The full scoring pipeline of one candidate, fitted on the training rows.

    Trees are kept below ``data.fits`` and reused for identical input; a fit
    counts as done only once it is fully written.
    """
    encoder = PP.encoder(data.spec)
    if name == "LinearRegression":
        # Rows with equal features add the same to the solution as their mean price, counted so many times.
        means = data.train.groupBy(*FE.CATEGORICAL, *FE.NUMERIC).agg(F.avg(FE.LABEL).alias(FE.LABEL), F.count(FE.LABEL).alias("rows"))
        intercept, weights = M.least_squares(encoder.transform(means), label=FE.LABEL, weight="rows")
        return PipelineModel(stages=[*encoder.stages, PP.linear_stage(data.spec, intercept, list(weights))])
    if name not in TREE_MODELS:
        raise ValueError(f"unknown candidate {name}")
    spark = data.rows.sparkSession
    root = f"{data.fits}/{name}"
    done = store.published_version(spark, root) if data.fits else None
    if done is not None:
        return PipelineModel(stages=[*encoder.stages, StoredTrees(TREE_MODELS[name], store.version_path(root, done))])
    version = store.new_version()
    settings = CANDIDATE_PARAMS[name]
    common = {"depth": settings["max_depth"], "seed": M.SEED, "path": store.version_path(root, version) if data.fits else None, "binned": data.binned()}
    if name == "RandomForest":
        model = store_forest(data.train, data.spec, FE.LABEL, settings["n_estimators"], **common)
    else:
        model = store_boosted(data.train, data.spec, FE.LABEL, settings["n_estimators"], rate=settings["learning_rate"], **common)
    if data.fits:
        store.publish_version(spark, root, version)
    return PipelineModel(stages=[*encoder.stages, model])


def fit_candidates(data: PriceData, candidates: list[str]) -> dict[str, PipelineModel]:
    """All ``candidates``, fitted at the same time so that none leaves cores idle."""
    with ThreadPoolExecutor(len(candidates)) as pool:
        return dict(zip(candidates, pool.map(lambda name: fit_candidate(data, name), candidates)))


def predict_test(data: PriceData, model: PipelineModel) -> DataFrame:
    """(travelCode, label, prediction) for the test rows."""
    return predict_once(model, data.test).select("travelCode", F.col("price").alias("label"), "prediction")


def _metrics_rows(predictions: dict[str, DataFrame]) -> list[dict]:
    tagged = None
    for name, p in predictions.items():
        df = p.withColumn("model", F.lit(name))
        tagged = df if tagged is None else tagged.unionByName(df)
    rows = {r["model"]: r.asDict() for r in regression_metrics(tagged, ["model"], "label", "prediction").collect()}
    return [rows[n] for n in predictions]


def _pick(rows: list[dict], key: str) -> str:
    """Lowest ``key``; the earlier candidate wins ties."""
    return min(enumerate(rows), key=lambda ir: (ir[1][key], ir[0]))[1]["model"]


def price_model_root(spark: SparkSession, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark).rstrip('/')}/models/price-{digest}"


@dataclass
class TrainingResult:
    metrics: list[dict]
    winner: str
    version: str
    models: dict[str, PipelineModel]
    median: float
    spec: PP.FeatureSpec


def train_price(spark: SparkSession, flights: DataFrame, root: str, candidates: list[str] = CANDIDATES) -> TrainingResult:
    """Fit every candidate, pick the lowest rounded test RMSE and save it as a new version.

    Writes ``<root>/versions/<v>/model`` (pipeline plus metadata: feature
    lists, model name, stored median) and ``<root>/versions/<v>/metrics``; does
    not publish.
    """
    data = prepare(flights, fits_root=f"{root.rstrip('/')}/fits")
    try:
        models = fit_candidates(data, candidates)
        metrics = _metrics_rows({n: predict_test(data, m) for n, m in models.items()})
    finally:
        data.release()
    winner = _pick(metrics, "RMSE")
    version = store.new_version()
    base = store.version_path(root, version)
    meta = {
        "model_name": winner,
        "categorical": FE.CATEGORICAL,
        "numeric": FE.NUMERIC,
        "median_distance_per_hour": data.median,
        "spec": data.spec.to_dict(),
        "version": version,
    }
    store.save_model(spark, models[winner], meta, f"{base}/model")
    report = spark.createDataFrame(
        [(m["model"], m["MAE"], m["RMSE"], m["R2"], m["model"] == winner) for m in metrics],
        "model string, MAE double, RMSE double, R2 double, best boolean",
    ).withColumn("winner", F.lit(winner))
    store.write_metrics(report, f"{base}/metrics")
    return TrainingResult(metrics, winner, version, models, data.median, data.spec)


def _metrics_frame(spark: SparkSession, result: TrainingResult) -> DataFrame:
    return spark.createDataFrame(
        [(m["model"], m["MAE"], m["RMSE"], m["R2"], m["model"] == result.winner) for m in result.metrics],
        "model string, MAE double, RMSE double, R2 double, best boolean",
    )


# ---- jobs ------------------------------------------------------------------


def train_price_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the three price candidates, save and publish the lowest-RMSE one; return the metrics."""
    root = root or price_model_root(spark, data_dir)
    result = train_price(spark, read_table(spark, data_dir, "flights"), root)
    store.publish_version(spark, root, result.version)
    return _metrics_frame(spark, result)


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("train_round", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("model_type", T.StringType()),
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("learning_rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "metrics", T.StructType([T.StructField(k, T.DoubleType()) for k in ["MAE", "RMSE", "R2"]])
        ),
        T.StructField("artifact_uri", T.StringType()),
    ]
)


def train_price_model_tracked(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    log: str | None = None,
    candidates: list[str] = CANDIDATES,
) -> DataFrame:
    """Price training that appends one run record per candidate to a run log.

    Each candidate's pipeline is stored under its ``artifact_uri``; the log is
    an append-only Parquet table partitioned by experiment, so earlier rows are
    never rewritten. Returns this invocation's runs.
    """
    root = root or price_model_root(spark, data_dir)
    log = log or f"{workspace(spark).rstrip('/')}/run_log"
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    result = train_price(spark, read_table(spark, data_dir, "flights"), root, candidates)
    train_round = int(started.timestamp() * 1000)
    records, out = [], []
    best = _pick([{"model": m["model"], "RMSE": m["RMSE_raw"]} for m in result.metrics], "RMSE")
    for m in result.metrics:
        run_id = uuid.uuid4().hex
        uri = f"{root.rstrip('/')}/runs/{run_id}/model"
        store.save_model(spark, result.models[m["model"]], {"model_name": m["model"], "run_id": run_id}, uri)
        params = CANDIDATE_PARAMS[m["model"]]
        metrics = (m["MAE_raw"], m["RMSE_raw"], m["R2_raw"])
        records.append((run_id, train_round, EXPERIMENT, m["model"], started, tuple(params.values()), metrics, uri))
        as_text = {k: (None if v is None else str(v)) for k, v in params.items()}
        out.append((run_id, EXPERIMENT, m["model"], as_text, *metrics, uri, m["model"] == best))
    spark.createDataFrame(records, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").partitionBy("experiment").parquet(log)
    return spark.createDataFrame(
        out,
        "run_id string, experiment string, run_name string, params map<string,string>, MAE double, "
        "RMSE double, R2 double, artifact_uri string, best boolean",
    )


def gated_price_retrain(
    spark: SparkSession,
    data_dir: str,
    minimum_r2: float = 0.90,
    root: str | None = None,
    min_rows: int = 1000,
    candidates: list[str] = CANDIDATES,
) -> DataFrame:
    """Validate flights, train, and publish the winner only if its rounded R2 clears the gate.

    Validation failure trains nothing. A trained version is written first and
    published (appended to the publication log) only after the gate passes, so
    a failed gate or an interrupted run leaves the published model as it was.
    """
    root = root or price_model_root(spark, data_dir)
    flights = read_table(spark, data_dir, "flights")
    checks = validate_table(read_stored(spark, data_dir, "flights"), FLIGHT_COLUMNS, min_rows).collect()
    valid = all(r["passed"] for r in checks)
    winner = r2 = None
    gate = False
    if valid:
        result = train_price(spark, flights, root, candidates)
        winner = result.winner
        r2 = next(m["R2"] for m in result.metrics if m["model"] == winner)
        gate = round(r2 * 10000) >= round(minimum_r2 * 10000)
        if gate:
            store.publish_version(spark, root, result.version)
    return spark.createDataFrame(
        [(valid, winner, r2, gate, store.published_version(spark, root))],
        "validation_passed boolean, winner string, winner_R2 double, gate_passed boolean, published_version string",
    )


def backtest_price_model(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2023-01-01",
    minimum_r2: float = 0.90,
    candidates: list[str] = CANDIDATES,
) -> DataFrame:
    """Train on flights before ``cut`` and report each later month: how long a published model stays good enough.

    ``passed`` tells whether the month's R2, rounded to 4 decimals, clears the gate for publishing.
    """
    ensure_checkpoint_dir(spark)
    fits_root = f"{price_model_root(spark, data_dir)}/fits"
    data = prepare_past(read_table(spark, data_dir, "flights"), _dt.date.fromisoformat(cut), fits_root)
    try:
        month = F.trunc("travel_date", "month").alias("month")
        tested = [
            predict_once(model, data.test).select(F.lit(name).alias("model"), month, FE.LABEL, "prediction")
            for name, model in fit_candidates(data, candidates).items()
        ]
        metrics = regression_metrics(reduce(DataFrame.unionByName, tested), ["model", "month"], FE.LABEL, "prediction").checkpoint()
    finally:
        data.release()
    return metrics.select(
        "model",
        "month",
        F.col("n").alias("flights"),
        *(F.col(f"{name}_raw").alias(name) for name in ("MAE", "RMSE", "R2")),
        passes_gate(F.col("R2_raw"), minimum_r2).alias("passed"),
    )


def price_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics report of the published price model (trained and published first if none is)."""
    published_price_version(spark, data_dir)
    info = store.model_info(spark, price_model_root(spark, data_dir))
    return info.select("version", "winner", "model", "MAE", "RMSE", "R2", "best")


def published_price_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the published price model for these tables, training and publishing one if none exists."""
    root = price_model_root(spark, data_dir)
    version = store.published_version(spark, root)
    if version is None:
        train_price_model(spark, data_dir, root)
        version = store.published_version(spark, root)
    return store.version_path(root, version)


def published_price_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    """The published price bundle for these tables, loaded; trained first if there is none."""
    return store.load_model(spark, f"{published_price_version(spark, data_dir)}/model")
