"""Model evaluation and selection over prediction tables.

Metrics are computed from aggregates, one group per (evaluation, candidate),
so any number of evaluations is scored in one pass with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.functions import round_half_up

# Candidate order used to break metric ties: the earlier candidate wins.
PRICE_CANDIDATE_ORDER = ["LinearRegression", "RandomForest", "XGBoost", "GradientBoostedTrees"]
GENDER_CANDIDATE_ORDER = ["LogisticRegression", "RandomForest"]


def candidate_rank(name: Column, order: list[str]) -> Column:
    """Position of ``name`` in ``order``; unknown names after all known ones."""
    rank = F.lit(len(order))
    for i, n in reversed(list(enumerate(order))):
        rank = F.when(name == n, F.lit(i)).otherwise(rank)
    return rank


def regression_metrics(
    df: DataFrame, by: list[str], label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Per group: n, MAE, RMSE, R2 (rounded 3, 3, 4 decimals) and the unrounded values.

    R2 = 1 - SSE / SST. When every label in a group is equal, R2 is 1 if all
    predictions are exact and 0 otherwise.
    """
    err = F.col(prediction) - F.col(label)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("MAE_raw"),
        F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("var"),
        F.min(label).alias("lo"),
        F.max(label).alias("hi"),
        F.max(F.abs(err)).alias("max_err"),
    )
    r2 = (
        F.when(F.col("lo") == F.col("hi"), F.when(F.col("max_err") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("mse") / F.col("var"))
    )
    return agg.select(
        *by,
        "n",
        round_half_up("MAE_raw", 3).alias("MAE"),
        round_half_up(F.sqrt("mse"), 3).alias("RMSE"),
        round_half_up(r2, 4).alias("R2"),
        "MAE_raw",
        F.sqrt("mse").alias("RMSE_raw"),
        r2.alias("R2_raw"),
    )


def per_label_counts(df: DataFrame, by: list[str], label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """Per group and label: actual count, predicted count and hits, over labels in either column."""
    conf = df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("c"))
    hit = F.when(F.col(label) == F.col(prediction), F.col("c")).otherwise(F.lit(0))
    contributions = conf.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col(label).alias("label"), F.col("c").alias("act"), F.lit(0).cast("long").alias("pred"), hit.cast("long").alias("tp")),
                F.struct(F.col(prediction).alias("label"), F.lit(0).cast("long").alias("act"), F.col("c").alias("pred"), F.lit(0).cast("long").alias("tp")),
            )
        ).alias("x"),
    ).select(*by, "x.*")
    return contributions.groupBy(*by, "label").agg(
        F.sum("act").alias("support"), F.sum("pred").alias("predicted"), F.sum("tp").alias("hits")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_label_scores(counts: DataFrame) -> DataFrame:
    p = _ratio(F.col("hits"), F.col("predicted"))
    r = _ratio(F.col("hits"), F.col("support"))
    return counts.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def classification_metrics(
    df: DataFrame, by: list[str], label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Per group: accuracy and macro precision, recall, F1, rounded to 4 decimals.

    Macro means average over every label seen in the truth or the predictions;
    0/0 counts as 0.
    """
    scores = per_label_scores(per_label_counts(df, by, label, prediction))
    return scores.groupBy(*by).agg(
        round_half_up(F.sum("hits") / F.sum("support"), 4).alias("accuracy"),
        round_half_up(F.avg("precision"), 4).alias("macro_precision"),
        round_half_up(F.avg("recall"), 4).alias("macro_recall"),
        round_half_up(F.avg("f1"), 4).alias("macro_f1"),
    )


def classification_report(
    df: DataFrame, by: list[str], label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Per group: one row per label, then ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    scores = per_label_scores(per_label_counts(df, by, label, prediction))
    per_label = scores.select(*by, F.col("label").alias("row"), "precision", "recall", "f1", "support")
    totals = scores.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    null = F.lit(None).cast("double")
    summary = totals.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"), F.col("accuracy").alias("f1"), F.col("rows").alias("support")),
                F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("rows").alias("support")),
                F.struct(F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("rows").alias("support")),
            )
        ),
    )
    return per_label.unionByName(summary)


def majority_baseline(df: DataFrame, by: list[str], label: str = "actual") -> DataFrame:
    """Per group: the share of the commonest label (unrounded), over the given rows."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(*by).agg((F.max("c") / F.sum("c")).alias("baseline"))


def select_best(
    metrics: DataFrame, by: list[str], metric: str, ascending: bool, name_col: str, order: list[str]
) -> DataFrame:
    """Per group, the row with the best ``metric``; ties to the earlier candidate in ``order``.

    Implemented as an aggregate (min of a sort key) so the pick is combined
    map-side instead of sorting each group.
    """
    key_metric = F.col(metric) if ascending else -F.col(metric)
    other = [c for c in metrics.columns if c not in by]
    key = F.struct(
        key_metric.alias("_m"), candidate_rank(F.col(name_col), order).alias("_o"), F.col(name_col).alias("_n"),
        *[F.col(c).alias(c) for c in other]
    )
    return (
        metrics.where(F.col(metric).isNotNull() & ~F.isnan(metric))
        .groupBy(*by)
        .agg(F.min(key).alias("best"))
        .select(*by, *[F.col(f"best.{c}").alias(c) for c in other])
    )


def passes_gate(value: Column, minimum: float, digits: int = 4) -> Column:
    """True when ``value`` rounded half up to ``digits`` is at least ``minimum``.

    Compared in integer units of 10^-digits, so 0.9000 passes a 0.90 gate
    exactly; NaN and null fail.
    """
    scale = 10**digits
    units = F.floor(value * F.lit(float(scale)) + F.lit(0.5))
    ok = units >= F.lit(int(round(minimum * scale)))
    return F.coalesce(F.when(~F.isnan(value), ok), F.lit(False))
