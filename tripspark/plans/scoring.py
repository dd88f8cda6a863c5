"""Batch scoring jobs with the published price model, and request parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators.features import with_travel_date
from tripspark.operators.scoring import field_importance, score_flights, score_requests
from tripspark.plans.price_model import published_price_model
from tripspark.session import run_folder
from tripspark.sources.requests import parse_requests, request_missing_fields as missing
from tripspark.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    # A retried delivery repeats the whole row: keep one per request_id.
    return read_table(spark, data_dir, "flight_requests").dropDuplicates(["request_id"])


def parse_flight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per flight record of each distinct request."""
    return parse_requests(_requests(spark, data_dir).select("request_id", "endpoint", "body"))


def request_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent required keys of every parsed request record."""
    return missing(parse_flight_requests(spark, data_dir))


def score_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of every stored flight with the published model."""
    model, meta = published_price_model(spark, data_dir)
    return score_flights(model, meta, read_table(spark, data_dir, "flights"))


def score_flight_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every distinct raw request; results (prices and errors) are written to a table."""
    model, meta = published_price_model(spark, data_dir)
    parsed = parse_requests(_requests(spark, data_dir).select("request_id", "endpoint", "body"))
    scored = score_requests(model, meta, parsed)
    out = out or run_folder(spark, "scores/requests")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def explain_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which request fields the published price model relies on, most important first."""
    model, meta = published_price_model(spark, data_dir)
    return field_importance(model, meta, with_travel_date(read_table(spark, data_dir, "flights")))
