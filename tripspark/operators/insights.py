"""Descriptive summaries behind the dashboard: domains, lookups, box plots,
histograms and busiest routes. These return tables, not pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions import route_label
from tripspark.operators.quantiles import exact_quantiles
from tripspark.operators.sizing import broadcast_if_small

FORM_FIELDS = ["from", "to", "flightType", "agency"]


def flight_option_domains(flights: DataFrame, fields: list[str] = FORM_FIELDS) -> DataFrame:
    """(field, value, position): each field's distinct non-null values in binary order."""
    long = flights.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").alias("value")) for f in fields])
        ).alias("kv")
    ).select("kv.field", "kv.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int")
    return distinct.withColumn("position", pos)


def destination_options(flights: DataFrame) -> DataFrame:
    """(origin, destination, position): every known destination except the origin itself."""
    origins = flights.where(F.col("from").isNotNull()).select(F.col("from").alias("origin")).distinct()
    dests = flights.where(F.col("to").isNotNull()).select(F.col("to").alias("destination")).distinct()
    pairs = origins.crossJoin(broadcast_if_small(dests)).where(F.col("origin") != F.col("destination"))
    pos = F.row_number().over(Window.partitionBy("origin").orderBy("destination")).cast("int")
    return pairs.withColumn("position", pos)


def lookup_users(users: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """(code, name, company, age) for the listed codes (all without a list) present in ``users``.

    A repeated code resolves to its first row by (name, company, age) with
    nulls last. The pick is an aggregate (min of a sort key), so a code with
    very many rows is combined map-side instead of sorted in one task.
    """
    key = F.struct(
        F.col("name").isNull().alias("n0"),
        F.col("name").alias("n1"),
        F.col("company").isNull().alias("c0"),
        F.col("company").alias("c1"),
        F.col("age").isNull().alias("a0"),
        F.col("age").alias("a1"),
    )
    if codes is not None:
        users = users.join(codes.select(F.col(codes.columns[0]).alias("code")).distinct(), "code", "left_semi")
    return (
        users.groupBy("code")
        .agg(F.min(key).alias("k"))
        .select("code", F.col("k.n1").alias("name"), F.col("k.c1").alias("company"), F.col("k.a1").alias("age"))
    )


def _whiskers(prices: DataFrame, stats: DataFrame, by: str) -> DataFrame:
    """Whisker ends and outlier counts given per-group quartiles, in one pass.

    ``lower`` is the smallest price at or above q1 - 1.5 IQR, so a price lies
    below ``lower`` exactly when it lies below that fence (and likewise above
    ``upper``): the outlier count needs no second pass. The statistics have
    one row per group; adaptive execution broadcasts them once their size is
    known, without an eager check that would compute the quartiles twice.
    """
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    ends = (
        prices.join(stats.select(by, "q1", "q3"), by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col("price") >= lo_fence, F.col("price"))).alias("lower"),
            F.max(F.when(F.col("price") <= hi_fence, F.col("price"))).alias("upper"),
            F.count_if((F.col("price") < lo_fence) | (F.col("price") > hi_fence)).alias("outliers"),
        )
    )
    return stats.join(ends, by).select(by, "n", "q1", "median", "q3", "lower", "upper", "outliers")


def price_box_stats(flights: DataFrame, by: str = "flightType") -> DataFrame:
    """(flightType, n, q1, median, q3, lower, upper, outliers) with exact quartiles.

    Quartiles interpolate at p·(n-1). Whiskers end at the most extreme prices
    within 1.5 IQR of the box; outliers lie beyond them.
    """
    prices = flights.where(F.col(by).isNotNull() & F.col("price").isNotNull()).select(by, "price")
    stats = exact_quantiles(prices, "price", [0.25, 0.5, 0.75], by).select(
        by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    return _whiskers(prices, stats, by)


def approx_price_box_stats(flights: DataFrame, by: str = "flightType", accuracy: int = 10_000) -> DataFrame:
    """``price_box_stats`` with quartiles from ``percentile_approx`` (rank error ≤ n/accuracy)."""
    prices = flights.where(F.col(by).isNotNull() & F.col("price").isNotNull()).select(by, "price")
    stats = prices.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q")
    ).select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return _whiskers(prices, stats, by)


def age_histogram(users: DataFrame, by: str = "gender", bin_width: int = 5) -> DataFrame:
    """(bin_start, gender, users): users per age bin of ``bin_width`` years and gender."""
    bin_start = (F.floor(F.col("age") / F.lit(bin_width)) * F.lit(bin_width)).cast("int")
    return (
        users.where(F.col("age").isNotNull())
        .groupBy(bin_start.alias("bin_start"), F.col(by))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """(rank, from, to, route, flights): the k busiest directed routes by row count."""
    counts = (
        flights.where(F.col("from").isNotNull() & F.col("to").isNotNull())
        .groupBy("from", "to")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.col("flights").desc(), F.col("from").asc(), F.col("to").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "from",
        "to",
        route_label(F.col("from"), F.col("to")).alias("route"),
        "flights",
    )
