"""Consistency of the travel tables with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _broken(rows: DataFrame, rule: str, key: str) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.col(key).cast("string").alias("key"), F.col("n").alias("rows"))


def broken_links(users: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """(rule, key, rows): keys that break a link between the tables, with the rows concerned.

    * unknown_user: a user code of a flight or stay that is not in users
    * user_records_differ: a user code whose user rows are not all equal
    * trip_users_differ: a trip whose flights and stays name several users
    * stay_without_flight: a trip with a stay and no flight
    * place_hotels_differ: a place with several hotel names

    Exact copies of a row break no rule. Every rule is one aggregate per key that
    combines before its shuffle, so a key may hold any share of the rows.
    """
    trips = flights.select("travelCode", "userCode", F.lit(0).alias("stay")).unionByName(
        hotels.select("travelCode", "userCode", F.lit(1).alias("stay"))
    )
    n = F.count(F.lit(1)).alias("n")
    unknown = trips.groupBy("userCode").agg(n).join(users.select(F.col("code").alias("userCode")), "userCode", "left_anti")

    record = F.struct(*[F.col(f"`{c}`") for c in users.columns])
    differing = users.groupBy("code").agg(n, F.min(record).alias("a"), F.max(record).alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))

    by_trip = trips.groupBy("travelCode").agg(
        n, F.sum("stay").alias("stays"), F.min("userCode").alias("a"), F.max("userCode").alias("b")
    )
    mixed = by_trip.where(F.col("a") != F.col("b"))
    grounded = by_trip.where(F.col("stays") == F.col("n"))

    places = (
        hotels.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(n, F.min("name").alias("a"), F.max("name").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    return (
        _broken(unknown, "unknown_user", "userCode")
        .unionByName(_broken(differing, "user_records_differ", "code"))
        .unionByName(_broken(mixed, "trip_users_differ", "travelCode"))
        .unionByName(_broken(grounded, "stay_without_flight", "travelCode"))
        .unionByName(_broken(places, "place_hotels_differ", "place"))
    )
