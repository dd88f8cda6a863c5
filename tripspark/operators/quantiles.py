"""Exact quantiles by narrowing: a sketch brackets the wanted ranks, and only values inside are sorted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.operators.sizing import broadcast_if_small
from tripspark.session import ensure_checkpoint_dir

#: The sketch's rank error is at most one row in ``ACCURACY``; brackets reach ten times as far on either side.
ACCURACY = 100_000
MARGIN = 10 / ACCURACY

#: Groups of at most so many rows are counted value by value.
SMALL_GROUP = 100_000


def exact_quantiles(
    rows: DataFrame, value: str, probabilities: list[float], by: str | None = None, small_group: int = SMALL_GROUP
) -> DataFrame:
    """(by, n, q): count and exact quantiles of the non-null values, interpolated at p * (n - 1).

    Values outside all brackets are only counted, one number per gap, so neither the
    shuffle nor any task holds more than a few in ten thousand of a large group's
    values. Without ``by`` there is one row, with null quantiles when no value exists;
    with it, rows whose ``by`` is null are left out.
    """
    keys = [by] if by else []
    known = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    shares = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-MARGIN, MARGIN)]
    sketch = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", shares, ACCURACY).alias("_cuts"))
    if by:
        ensure_checkpoint_dir(rows.sparkSession)
        placed = known.join(broadcast_if_small(sketch.checkpoint()), by)
    else:
        n, cuts = sketch.first()
        placed = known.withColumns({"_n": F.lit(n), "_cuts": F.lit(cuts or [0.0] * len(shares))})
    brackets = [(F.col("_cuts")[i], F.col("_cuts")[i + 1]) for i in range(0, len(shares), 2)]
    v = F.col("_v")
    inside = reduce(lambda a, b: a | b, [(v >= low) & (v <= high) for low, high in brackets], F.col("_n") <= small_group)
    # Each bracket end that a value has passed moves it one stretch on, so stretches are in the order of values.
    stretch = reduce(lambda a, b: a + b, [(v >= low).cast("int") + (v > high).cast("int") for low, high in brackets])
    counts = placed.groupBy(*keys, stretch.alias("_stretch"), F.when(inside, v).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, "_v", "_c", F.sum("_c").over(group).alias("total"), F.sum("_c").over(group.orderBy("_stretch", "_v")).alias("_end")
    )

    def at(rank):
        return F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_c") <= rank), F.col("_v")))

    found, quantiles = [], []
    for i, p in enumerate(probabilities):
        place = F.lit(p) * (F.col("total") - 1)
        found += [at(F.floor(place)).alias(f"low{i}"), at(F.ceil(place)).alias(f"high{i}")]
        place = F.lit(p) * (F.col("count") - 1)
        share = place - F.floor(place)
        quantiles.append(F.col(f"low{i}") * (1 - share) + F.col(f"high{i}") * share)
    return ranked.groupBy(*keys).agg(F.coalesce(F.max("total"), F.lit(0)).alias("count"), *found).select(
        *keys, F.col("count").alias("n"), F.array(*quantiles).alias("q")
    )
