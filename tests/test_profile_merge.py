"""Incremental profile merge equals the all-at-once profile table."""

import math

from pyspark.sql import functions as F
from tripspark.plans import profile_merge
from tripspark.sources.tables import read_table


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_untouched_users_are_not_rewritten(spark, small_dir, scratch):
    flights = read_table(spark, small_dir, "flights")
    hotels = read_table(spark, small_dir, "hotels")
    root = f"{scratch}/profiles"
    profile_merge.merge_batch(spark, root, 1, flights, hotels)
    one_user = flights.select("userCode").first()[0]
    profile_merge.merge_batch(spark, root, 2, flights.where(F.col("userCode") == one_user), hotels.limit(0))
    second = spark.read.parquet(f"{root}/state").where(F.col("seq") == 2)
    assert [r["userCode"] for r in second.select("userCode").collect()] == [one_user]


def _profiles(spark, root, users):
    return sorted(tuple(r) for r in profile_merge.profiles(spark, root, users.where("company is not null")).select("code", "total_flights", "total_hotel_stays").collect())
