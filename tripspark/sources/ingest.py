"""Typed clean tables plus a quarantine of unusable rows, in one pass.

Each raw row gets a ``reason``: the first failing check in column order
(``null <column>``), or ``bad date`` when the date text does not parse, or null
when the row is clean. ``write_ingested`` writes both outcomes in a single scan,
partitioned by ``status``, so clean and quarantined rows always add up to the
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions import parse_travel_date
from tripspark.session import UNSORTED_WRITE, settings


def _first_null_reason(columns: list[str]) -> Column:
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(f"`{c}`").isNull(), F.lit(f"null {c}")).otherwise(reason)
    return reason


def tag_flights(flights: DataFrame) -> DataFrame:
    cols = ["travelCode", "userCode", "from", "to", "flightType", "price", "time", "distance", "agency", "date"]
    tagged = flights.withColumn("travel_date", parse_travel_date("date"))
    reason = F.coalesce(_first_null_reason(cols), F.when(F.col("travel_date").isNull(), F.lit("bad date")))
    return tagged.withColumn("reason", reason)


def tag_hotels(hotels: DataFrame) -> DataFrame:
    cols = ["travelCode", "userCode", "name", "place", "days", "price", "total", "date"]
    tagged = hotels.withColumn("checkin_date", parse_travel_date("date"))
    reason = F.coalesce(_first_null_reason(cols), F.when(F.col("checkin_date").isNull(), F.lit("bad date")))
    return tagged.withColumn("reason", reason)


def tag_users(users: DataFrame) -> DataFrame:
    return users.withColumn("reason", _first_null_reason(["gender", "age"]))


CLEAN_COLUMNS = {
    "flights": [
        "travelCode",
        "userCode",
        "from AS origin",
        "to AS destination",
        "flightType",
        "price",
        "time",
        "distance",
        "agency",
        "travel_date",
    ],
    "hotels": ["travelCode", "userCode", "name", "place", "days", "price", "total", "checkin_date"],
    "users": ["code", "company", "name", "gender", "age"],
}
TAGGERS = {"flights": tag_flights, "hotels": tag_hotels, "users": tag_users}


def clean_rows(tagged: DataFrame, table: str) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).selectExpr(*CLEAN_COLUMNS[table])


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull())


def with_status(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))


def write_ingested(raw: DataFrame, table: str, out: str, mode: str = "overwrite") -> None:
    """Tag ``raw`` and write clean and quarantined rows under ``out`` in one scan."""
    with settings(raw.sparkSession, UNSORTED_WRITE):
        with_status(TAGGERS[table](raw)).write.mode(mode).partitionBy("status").parquet(out)


def read_clean(spark: SparkSession, out: str, table: str) -> DataFrame:
    stored = spark.read.parquet(out)
    return clean_rows(stored.where(F.col("status") == "clean"), table)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == "quarantine").drop("status")
