"""Drift of price requests from the flights that the price model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions import parse_travel_date
from tripspark.operators.drift import drift
from tripspark.operators.scoring import record_error
from tripspark.plans.price_model import kept_flights
from tripspark.sources.requests import parse_requests
from tripspark.sources.tables import read_table

CATEGORIES = ["from", "to", "flightType", "agency", "month"]
NUMBERS = ["time", "distance"]


def priced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request records that can be priced, each request once, with the UTC month they were sent in."""
    requests = read_table(spark, data_dir, "flight_requests").dropDuplicates(["request_id"])
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_timestamp("sent_at") / 86400).cast("int"))
    parsed = parse_requests(requests.select(F.trunc(day, "month").alias("sent_month"), "endpoint", "body"))
    date = parse_travel_date("date")
    return parsed.where(record_error(date).isNull()).select("sent_month", *CATEGORIES[:4], F.month(date).alias("month"), *NUMBERS)


def training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that price training keeps, with the columns of ``priced_records`` but the sending month."""
    kept = kept_flights(read_table(spark, data_dir, "flights")).withColumnsRenamed({"origin": "from", "destination": "to"})
    return kept.select(*CATEGORIES[:4], F.month("travel_date").alias("month"), *NUMBERS)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far each field of the priced requests has drifted from the training flights."""
    return drift(priced_records(spark, data_dir), training_flights(spark, data_dir), "sent_month", CATEGORIES, NUMBERS)
