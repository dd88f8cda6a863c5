"""How far the values of new records have moved from those of known rows.

Both sides are first counted per value, so all later steps depend on the number
of different values only. Running counts of numbers are taken in ranges of
about equally many values, so no task orders all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import ensure_checkpoint_dir

#: Ranges in which running counts are taken.
RANGES = 256


def value_counts(rows: DataFrame, categories: list[str], numbers: list[str], by: list[str], n: str) -> DataFrame:
    """(*by, field, text, number, ``n``): rows per value of each field; ``text`` is null for ``numbers``, and the reverse."""
    missing = F.lit(None)
    values = [F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("text"), missing.cast("double").alias("number")) for c in categories]
    values += [F.struct(F.lit(c).alias("field"), missing.cast("string").alias("text"), F.col(f"`{c}`").cast("double").alias("number")) for c in numbers]
    return rows.select(*by, F.inline(F.array(*values))).groupBy(*by, "field", "text", "number").agg(F.count(F.lit(1)).alias(n))


def with_running_count(rows: DataFrame, group: list[str], n: str, out: str) -> DataFrame:
    """``rows`` (one per group and number, with its ``range``) with the sum of ``n`` over all numbers up to each."""
    ranges = rows.groupBy(*group, "range").agg(F.sum(n).alias("_all"))
    before = F.sum("_all").over(Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum(n).over(Window.partitionBy(*group, "range").orderBy("number"))
    starts = ranges.select(*group, "range", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.withColumn("_within", within).join(starts, [*group, "range"]).withColumn(out, F.col("_before") + F.col("_within")).drop("_before", "_within")


def share(n: str | Column, total: str) -> Column:
    """``n`` of ``total``, 0 where there is none."""
    part = F.col(n) if isinstance(n, str) else n
    return F.coalesce(F.when(F.col(total) > 0, part / F.col(total)), F.lit(0.0))


def drift(records: DataFrame, known: DataFrame, period: str, categories: list[str], numbers: list[str]) -> DataFrame:
    """(period, field, records, drift, unseen) for each field and each ``period`` of ``records``.

    For ``numbers``, drift is the largest difference between the shares of values
    at or below any point; for ``categories``, half the summed differences of the
    values' shares. ``unseen`` counts records whose category no known row has.
    Null is a category like any other; a null number counts as a row, but lies
    at or below no point.
    """
    ensure_checkpoint_dir(records.sparkSession)
    new = value_counts(records, categories, numbers, [period], "n").checkpoint()
    old = value_counts(known, categories, numbers, [], "seen").checkpoint()

    valued = F.col("number").isNotNull()
    sizes = new.groupBy(period, "field").agg(F.sum("n").alias("records"), F.sum(F.when(valued, F.col("n")).otherwise(0)).alias("valued"))
    old_sizes = old.groupBy("field").agg(F.sum("seen").alias("rows"), F.sum(F.when(valued, F.col("seen")).otherwise(0)).alias("rows_valued"))
    sizes = sizes.join(F.broadcast(old_sizes), "field", "left")

    same = (F.col("a.field") == F.col("b.field")) & F.col("a.text").eqNullSafe(F.col("b.text"))
    is_category = F.col("field").isin(categories)
    matched = new.where(is_category).alias("a").join(old.where(is_category).alias("b"), same, "left").select("a.*", "b.seen")
    by_category = (
        matched.join(sizes, [period, "field"])
        .groupBy(period, "field")
        .agg(
            F.sum(F.abs(share("n", "records") - share("seen", "rows"))).alias("met"),
            F.sum(share("seen", "rows")).alias("met_known"),
            F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        )
    )

    points = (
        old.where(valued)
        .select("field", "number", "seen")
        .unionByName(new.where(valued).select("field", "number", F.lit(0).cast("long").alias("seen")))
        .groupBy("field", "number")
        .agg(F.sum("seen").alias("seen"))
    )
    cuts = points.groupBy("field").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts"))
    points = (
        points.join(F.broadcast(cuts), "field")
        .withColumn("range", F.expr("size(filter(cuts, c -> c < number))"))
        .drop("cuts")
    )
    points = with_running_count(points, ["field"], "seen", "seen_upto")
    met = with_running_count(new.where(valued).drop("text").join(points, ["field", "number"]), [period, "field"], "n", "n_upto")
    gaps = [
        F.abs(share("n_upto", "records") - share("seen_upto", "rows")),
        F.abs(share(F.col("n_upto") - F.col("n"), "records") - share(F.col("seen_upto") - F.col("seen"), "rows")),
    ]
    by_number = met.join(sizes, [period, "field"]).groupBy(period, "field").agg(F.max(F.greatest(*gaps)).alias("gap"))

    unmet = F.when(F.col("rows") > 0, 1.0 - F.col("met_known")).otherwise(0.0)
    ends = F.abs(share("valued", "records") - share("rows_valued", "rows"))
    moved = F.when(is_category, (F.col("met") + F.greatest(unmet, F.lit(0.0))) / 2).otherwise(F.greatest(F.coalesce("gap", F.lit(0.0)), ends))
    return (
        sizes.join(by_category, [period, "field"], "left")
        .join(by_number, [period, "field"], "left")
        .select(period, "field", "records", F.least(moved, F.lit(1.0)).alias("drift"), F.when(is_category, F.col("unseen")).alias("unseen"))
    )
