"""Incremental user profiles: merge numbered batches of flights and stays.

State per user is kept as exact sufficient statistics (row counts, sums and
non-null counts for every mean, and the sets behind every distinct count), so a
profile computed batch by batch equals one computed over all rows at once.

Layout under ``root``:

* ``state/seq=<n>``: one row per user touched by the n-th merge, holding that
  user's full statistics after it. Untouched users are never rewritten.
* ``merged``: an append-only log of (batch, seq). A batch number already in
  the log is skipped, so replaying a batch after a crash changes nothing. The
  state partition is written before its log row; a merge interrupted between
  the two is redone into the same ``seq`` partition, replacing the partial one.

The current statistics of a user are those of its highest logged ``seq``. Every
``COMPACT_EVERY`` merges, all users are written to one partition, logged without
a batch number, and older partitions are no longer read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators.profiles import PROFILE_COLUMNS
from tripspark.sources.tables import read_if_written

SUM_STATS = [
    "flights", "price_sum", "price_n", "distance_sum", "distance_n", "time_sum", "time_n", "first_n", "economic_n",
    "stays", "hotel_price_sum", "hotel_price_n", "days_sum", "days_n", "total_sum", "total_n",
]
COMPACT_EVERY = 20
SET_STATS = ["origins", "agencies", "places"]


def _n(c: str) -> Column:
    return F.count(c)


def batch_statistics(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per-user statistics of one batch (users in either table)."""
    f = flights.groupBy("userCode").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("price").alias("price_sum"), _n("price").alias("price_n"),
        F.sum("distance").alias("distance_sum"), _n("distance").alias("distance_n"),
        F.sum("time").alias("time_sum"), _n("time").alias("time_n"),
        F.count_if(F.col("flightType") == "firstClass").alias("first_n"),
        F.count_if(F.col("flightType") == "economic").alias("economic_n"),
        F.collect_set("from").alias("origins"), F.collect_set("agency").alias("agencies"),
    )
    h = hotels.groupBy("userCode").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("price").alias("hotel_price_sum"), _n("price").alias("hotel_price_n"),
        F.sum("days").cast("double").alias("days_sum"), _n("days").alias("days_n"),
        F.sum("total").alias("total_sum"), _n("total").alias("total_n"),
        F.collect_set("place").alias("places"),
    )
    return f.join(h, "userCode", "full")


def _combine(a: str, b: str, name: str) -> Column:
    if name in SET_STATS:
        empty = F.array().cast("array<string>")
        return F.array_distinct(F.concat(F.coalesce(F.col(f"{a}.{name}"), empty), F.coalesce(F.col(f"{b}.{name}"), empty)))
    return F.coalesce(F.col(f"{a}.{name}"), F.lit(0)) + F.coalesce(F.col(f"{b}.{name}"), F.lit(0))


def current_state(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame | None:
    """Latest statistics per user (only of ``users`` when given), or None before the first merge.

    Only logged merges count: a partition whose log row was never written
    belongs to an interrupted merge.
    """
    log = merged_batches(spark, root)
    if log is None:
        return None
    start = log.agg(F.coalesce(F.max(F.when(F.col("batch").isNull(), F.col("seq"))), F.lit(0))).first()[0]
    state = spark.read.parquet(f"{root}/state").join(log.where(F.col("seq") >= start).select("seq"), "seq", "left_semi")
    if users is not None:
        state = state.join(users, "userCode", "left_semi")
    latest = state.groupBy("userCode").agg(F.max_by(F.struct(*SUM_STATS, *SET_STATS), "seq").alias("s"))
    return latest.select("userCode", "s.*")


def merged_batches(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_written(spark, f"{root}/merged")


def _write_state(spark: SparkSession, root: str, rows: DataFrame, batch: int | None, seq: int) -> None:
    """Write one state partition, then the log row that makes it count."""
    (
        rows.withColumn("seq", F.lit(seq))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("seq")
        .parquet(f"{root}/state")
    )
    spark.createDataFrame([(batch, seq)], "batch long, seq long").coalesce(1).write.mode("append").parquet(f"{root}/merged")


def compact(spark: SparkSession, root: str) -> None:
    """Write every user's current statistics as one partition; later reads start there."""
    last = merged_batches(spark, root).agg(F.max("seq")).first()[0]
    _write_state(spark, root, current_state(spark, root), None, last + 1)


def merge_batch(spark: SparkSession, root: str, batch: int, flights: DataFrame, hotels: DataFrame) -> bool:
    """Merge one numbered batch; returns False when that batch was merged before."""
    log = merged_batches(spark, root)
    seq = 1
    if log is not None:
        seen = log.agg(F.max("seq").alias("seq"), F.max(F.when(F.col("batch") == batch, 1)).alias("hit")).first()
        if seen["hit"]:
            return False
        seq = (seen["seq"] or 0) + 1
    delta = batch_statistics(flights, hotels)
    state = current_state(spark, root, delta.select("userCode"))
    if state is not None:
        merged = delta.alias("d").join(state.alias("s"), "userCode", "left").select(
            "userCode", *[_combine("d", "s", c).alias(c) for c in SUM_STATS + SET_STATS]
        )
    else:
        empty = F.array().cast("array<string>")
        merged = delta.select(
            "userCode",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in SUM_STATS],
            *[F.coalesce(F.col(c), empty).alias(c) for c in SET_STATS],
        )
    _write_state(spark, root, merged, batch, seq)
    if seq % COMPACT_EVERY == 0:
        compact(spark, root)
    return True


def _mean(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def profiles(spark: SparkSession, root: str, users: DataFrame) -> DataFrame:
    """The profile table: users joined to their merged statistics, gaps zero-filled."""
    state = current_state(spark, root)
    stats = state.select(
        F.col("userCode").alias("code"),
        F.col("flights").cast("long").alias("total_flights"),
        _mean("price_sum", "price_n").alias("avg_flight_price"),
        _mean("distance_sum", "distance_n").alias("avg_flight_distance"),
        _mean("time_sum", "time_n").alias("avg_flight_time"),
        F.when(F.col("flights") > 0, F.col("first_n") / F.col("flights")).alias("pct_first_class"),
        F.when(F.col("flights") > 0, F.col("economic_n") / F.col("flights")).alias("pct_economic"),
        F.size("origins").cast("long").alias("n_unique_routes"),
        F.size("agencies").cast("long").alias("n_unique_agencies"),
        F.col("stays").cast("long").alias("total_hotel_stays"),
        _mean("hotel_price_sum", "hotel_price_n").alias("avg_hotel_price"),
        _mean("days_sum", "days_n").alias("avg_stay_days"),
        _mean("total_sum", "total_n").alias("avg_total_spend"),
        F.size("places").cast("long").alias("n_unique_places"),
    )
    joined = users.select("code", "company", "gender", "age").join(stats, "code", "left")
    numeric = [c for c in PROFILE_COLUMNS if c not in ("code", "company", "gender")]
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)) for c in numeric}
    return joined.withColumns(filled).select(*PROFILE_COLUMNS)
