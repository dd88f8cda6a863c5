"""Scoring past evaluations and the training-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions import round_half_up
from tripspark.operators import evaluation as E
from tripspark.sources.tables import read_table

PRICE_REGRESSION_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_holdout WHERE predicted IS NOT NULL),
g AS (SELECT eval_id, model_name, COUNT(*) AS n, AVG(ABS(predicted - actual)) AS mae,
             AVG((predicted - actual) * (predicted - actual)) AS mse, VAR_POP(actual) AS v,
             MIN(actual) AS lo, MAX(actual) AS hi, MAX(ABS(predicted - actual)) AS max_err
      FROM d GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN lo = hi THEN (CASE WHEN max_err = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - mse / v END AS r2 FROM g)
SELECT eval_id, model_name, n, FLOOR(mae * 1000 + 0.5) / 1000 AS MAE, FLOOR(SQRT(mse) * 1000 + 0.5) / 1000 AS RMSE,
       FLOOR(r2 * 10000 + 0.5) / 10000 AS R2, mae AS MAE_raw, SQRT(mse) AS RMSE_raw, r2 AS R2_raw
FROM r
"""

GENDER_CLASSIFICATION_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM gender_holdout WHERE predicted IS NOT NULL),
labels AS (SELECT DISTINCT eval_id, model_name, actual AS label FROM d
           UNION SELECT DISTINCT eval_id, model_name, predicted FROM d),
per AS (SELECT l.eval_id, l.model_name, l.label,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.actual = l.label AND d.predicted = l.label) AS tp,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.predicted = l.label) AS pc,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.actual = l.label) AS ac
        FROM labels l),
s AS (SELECT *, CASE WHEN pc > 0 THEN tp / pc ELSE 0.0 END AS p, CASE WHEN ac > 0 THEN tp / ac ELSE 0.0 END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM s)
SELECT eval_id, model_name, FLOOR(SUM(tp) / SUM(ac) * 10000 + 0.5) / 10000 AS accuracy,
       FLOOR(AVG(p) * 10000 + 0.5) / 10000 AS macro_precision, FLOOR(AVG(r) * 10000 + 0.5) / 10000 AS macro_recall,
       FLOOR(AVG(f1) * 10000 + 0.5) / 10000 AS macro_f1
FROM f GROUP BY 1, 2
"""

SELECT_BEST_PRICE_MODEL_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id) * FROM tracked_runs),
c AS (SELECT train_round, COUNT(DISTINCT run_id) AS candidates FROM d GROUP BY 1),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY train_round ORDER BY metrics.RMSE,
             CASE run_name WHEN 'LinearRegression' THEN 0 WHEN 'RandomForest' THEN 1 WHEN 'XGBoost' THEN 2
                           WHEN 'GradientBoostedTrees' THEN 3 ELSE 4 END, run_id) AS k
      FROM d WHERE metrics IS NOT NULL AND metrics.RMSE IS NOT NULL AND NOT isnan(metrics.RMSE))
SELECT e.train_round, run_id, run_name, metrics.RMSE AS RMSE, metrics.R2 AS R2, c.candidates
FROM e JOIN c USING (train_round) WHERE k = 1
"""

BEST_RUN_PER_EXPERIMENT_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id) * FROM tracked_runs),
c AS (SELECT experiment, COUNT(DISTINCT run_id) AS runs FROM d GROUP BY 1),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment ORDER BY metrics.RMSE, started_at, run_id) AS k
      FROM d WHERE metrics IS NOT NULL AND metrics.RMSE IS NOT NULL AND NOT isnan(metrics.RMSE))
SELECT c.experiment, c.runs, e.run_id, e.run_name, e.started_at, e.params.n_estimators AS n_estimators,
       e.params.max_depth AS max_depth, e.params.learning_rate AS learning_rate, e.metrics.RMSE AS RMSE
FROM c LEFT JOIN e ON e.experiment = c.experiment AND e.k = 1
"""


_PRICE_METRICS_CTE = PRICE_REGRESSION_METRICS_SQL.strip()

PRICE_QUALITY_GATE_SQL = f"""
WITH m AS ({_PRICE_METRICS_CTE}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY eval_id ORDER BY RMSE,
             CASE model_name WHEN 'LinearRegression' THEN 0 WHEN 'RandomForest' THEN 1 WHEN 'XGBoost' THEN 2
                             WHEN 'GradientBoostedTrees' THEN 3 ELSE 4 END, model_name) AS k FROM m)
SELECT eval_id, model_name AS winner, RMSE, R2, ROUND(R2 * 10000) >= 9000 AS passed FROM r WHERE k = 1
"""

_GENDER_METRICS_CTE = GENDER_CLASSIFICATION_METRICS_SQL.strip()

GENDER_MAJORITY_BASELINE_SQL = f"""
WITH m AS ({_GENDER_METRICS_CTE}),
b AS (SELECT eval_id, FLOOR(MAX(c) / SUM(c) * 10000 + 0.5) / 10000 AS baseline
      FROM (SELECT eval_id, actual, COUNT(*) AS c FROM (SELECT DISTINCT eval_id, row_id, actual FROM gender_holdout)
            GROUP BY 1, 2) GROUP BY 1),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY eval_id ORDER BY macro_f1 DESC,
             CASE model_name WHEN 'LogisticRegression' THEN 0 WHEN 'RandomForest' THEN 1 ELSE 2 END, model_name) AS k
      FROM m)
SELECT b.eval_id, b.baseline, w.model_name AS best_model, w.accuracy AS best_accuracy,
       ROUND(w.accuracy * 10000) <= ROUND(b.baseline * 10000) + 300 AS near_baseline
FROM b LEFT JOIN w ON w.eval_id = b.eval_id AND w.k = 1
"""

GENDER_CLASSIFICATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM gender_holdout WHERE predicted IS NOT NULL),
labels AS (SELECT DISTINCT eval_id, model_name, actual AS label FROM d
           UNION SELECT DISTINCT eval_id, model_name, predicted FROM d),
per AS (SELECT l.eval_id, l.model_name, l.label,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.actual = l.label AND d.predicted = l.label) AS tp,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.predicted = l.label) AS pc,
               (SELECT COUNT(*) FROM d WHERE d.eval_id = l.eval_id AND d.model_name = l.model_name
                  AND d.actual = l.label) AS ac
        FROM labels l),
s AS (SELECT *, CASE WHEN pc > 0 THEN tp / pc ELSE 0.0 END AS p, CASE WHEN ac > 0 THEN tp / ac ELSE 0.0 END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM s),
t AS (SELECT eval_id, model_name, SUM(ac) AS n, SUM(tp) / SUM(ac) AS acc, AVG(p) AS mp, AVG(r) AS mr, AVG(f1) AS mf,
             SUM(p * ac) / SUM(ac) AS wp, SUM(r * ac) / SUM(ac) AS wr, SUM(f1 * ac) / SUM(ac) AS wf
      FROM f GROUP BY 1, 2)
SELECT eval_id, model_name, label AS row, p AS precision, r AS recall, f1, ac AS support FROM f
UNION ALL SELECT eval_id, model_name, 'accuracy', NULL, NULL, acc, n FROM t
UNION ALL SELECT eval_id, model_name, 'macro avg', mp, mr, mf, n FROM t
UNION ALL SELECT eval_id, model_name, 'weighted avg', wp, wr, wf, n FROM t
"""

GATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id) * FROM tracked_runs),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY train_round ORDER BY metrics.RMSE,
             CASE run_name WHEN 'LinearRegression' THEN 0 WHEN 'RandomForest' THEN 1 WHEN 'XGBoost' THEN 2
                           WHEN 'GradientBoostedTrees' THEN 3 ELSE 4 END, run_id) AS k
      FROM d WHERE metrics IS NOT NULL AND metrics.RMSE IS NOT NULL AND NOT isnan(metrics.RMSE)),
w AS (SELECT train_round, experiment, run_id, run_name, started_at, metrics.R2 AS r2,
             COALESCE(NOT isnan(metrics.R2) AND ROUND(metrics.R2 * 10000) >= 9000, false) AS passed
      FROM e WHERE k = 1)
SELECT train_round, experiment, run_id, run_name,
       CASE WHEN isnan(r2) THEN r2 ELSE FLOOR(r2 * 10000 + 0.5) / 10000 END AS R2, passed,
       LAST(CASE WHEN passed THEN run_id END IGNORE NULLS) OVER (PARTITION BY experiment ORDER BY started_at, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS promoted_run
FROM w
"""


def _price_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_holdout").dropDuplicates().where(F.col("predicted").isNotNull())


def _gender_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gender_holdout").dropDuplicates().where(F.col("predicted").isNotNull())


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows repeating a run_id are exact copies of one logged run.
    return read_table(spark, data_dir, "tracked_runs").dropDuplicates(["run_id"])


def price_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R2 of every candidate in every past price evaluation."""
    return E.regression_metrics(_price_holdout(spark, data_dir), ["eval_id", "model_name"])


def price_quality_gate(spark: SparkSession, data_dir: str, minimum: float = 0.90) -> DataFrame:
    """Per evaluation: the lowest-RMSE candidate and whether its rounded R2 clears the gate."""
    metrics = E.regression_metrics(_price_holdout(spark, data_dir), ["eval_id", "model_name"])
    best = E.select_best(
        metrics.select("eval_id", "model_name", "RMSE", "R2"),
        ["eval_id"],
        "RMSE",
        True,
        "model_name",
        E.PRICE_CANDIDATE_ORDER,
    )
    return best.select(
        "eval_id", F.col("model_name").alias("winner"), "RMSE", "R2", E.passes_gate(F.col("R2"), minimum).alias("passed")
    )


def gender_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 per past gender evaluation and candidate."""
    return E.classification_metrics(_gender_holdout(spark, data_dir), ["eval_id", "model_name"])


def gender_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary rows of precision, recall, F1 and support per evaluation and candidate."""
    return E.classification_report(_gender_holdout(spark, data_dir), ["eval_id", "model_name"])


def gender_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best candidate per gender evaluation against the majority-class accuracy."""
    holdout = _gender_holdout(spark, data_dir)
    metrics = E.classification_metrics(holdout, ["eval_id", "model_name"])
    best = E.select_best(
        metrics.select("eval_id", "model_name", "macro_f1", "accuracy"),
        ["eval_id"],
        "macro_f1",
        False,
        "model_name",
        E.GENDER_CANDIDATE_ORDER,
    )
    truth = read_table(spark, data_dir, "gender_holdout").select("eval_id", "row_id", "actual").distinct()
    baseline = E.majority_baseline(truth, ["eval_id"]).withColumn("baseline", round_half_up("baseline", 4))
    near = F.round(F.col("accuracy") * 10000) <= F.round(F.col("baseline") * 10000) + F.lit(300)
    return baseline.join(best, "eval_id", "left").select(
        "eval_id",
        "baseline",
        F.col("model_name").alias("best_model"),
        F.col("accuracy").alias("best_accuracy"),
        near.alias("near_baseline"),
    )


def _eligible(runs: DataFrame) -> DataFrame:
    rmse = F.col("metrics.RMSE")
    return runs.where(F.col("metrics").isNotNull() & rmse.isNotNull() & ~F.isnan(rmse))


def select_best_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training round, the logged candidate run with the lowest RMSE."""
    return round_winners(_runs(spark, data_dir)).drop("experiment", "started_at")


def round_winners(runs: DataFrame) -> DataFrame:
    """Per train_round: the winning run (lowest RMSE, then candidate order, then run_id)."""
    counts = runs.groupBy("train_round").agg(F.count_distinct("run_id").alias("candidates"))
    key = F.struct(
        F.col("metrics.RMSE").alias("RMSE"),
        E.candidate_rank(F.col("run_name"), E.PRICE_CANDIDATE_ORDER).alias("o"),
        F.col("run_id"),
        F.col("run_name"),
        F.col("metrics.R2").alias("R2"),
        F.col("experiment"),
        F.col("started_at"),
    )
    best = _eligible(runs).groupBy("train_round").agg(F.min(key).alias("b"))
    return best.join(counts, "train_round").select(
        "train_round",
        F.col("b.run_id").alias("run_id"),
        F.col("b.run_name").alias("run_name"),
        F.col("b.RMSE").alias("RMSE"),
        F.col("b.R2").alias("R2"),
        "candidates",
        F.col("b.experiment").alias("experiment"),
        F.col("b.started_at").alias("started_at"),
    )


def gate_history(spark: SparkSession, data_dir: str, minimum: float = 0.90) -> DataFrame:
    """Replay of the promotion gate: each round's winner, its gate result and the promoted run."""
    winners = round_winners(_runs(spark, data_dir))
    passed = E.passes_gate(F.col("R2"), minimum)
    history = Window.partitionBy("experiment").orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return winners.withColumn("passed", passed).select(
        "train_round",
        "experiment",
        "run_id",
        "run_name",
        round_half_up("R2", 4).alias("R2"),
        "passed",
        F.last(F.when(F.col("passed"), F.col("run_id")), ignorenulls=True).over(history).alias("promoted_run"),
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: run count and the lowest-RMSE run with its parameters."""
    runs = _runs(spark, data_dir)
    counts = runs.groupBy("experiment").agg(F.count_distinct("run_id").alias("runs"))
    key = F.struct(
        F.col("metrics.RMSE").alias("RMSE"),
        F.col("started_at"),
        F.col("run_id"),
        F.col("run_name"),
        F.col("params"),
    )
    best = _eligible(runs).groupBy("experiment").agg(F.min(key).alias("b"))
    return counts.join(best, "experiment", "left").select(
        "experiment",
        "runs",
        F.col("b.run_id").alias("run_id"),
        F.col("b.run_name").alias("run_name"),
        F.col("b.started_at").alias("started_at"),
        F.col("b.params.n_estimators").alias("n_estimators"),
        F.col("b.params.max_depth").alias("max_depth"),
        F.col("b.params.learning_rate").alias("learning_rate"),
        F.col("b.RMSE").alias("RMSE"),
    )
