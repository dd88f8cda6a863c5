"""The price jobs on a validated table: gate, publication, run log, scoring."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tripspark.functions import parse_travel_date
from tripspark.plans import price_model as PM
from tripspark.sources import store
from tripspark.sources.ingest import clean_rows, tag_flights
from tripspark.sources.tables import read_table

FAST = ["LinearRegression"]


@pytest.fixture(scope="module")
def clean_dir(spark, small_dir, tmp_path_factory):
    """Flights with unusable rows removed, stored under the raw column names."""
    folder = str(tmp_path_factory.mktemp("clean"))
    clean = clean_rows(tag_flights(read_table(spark, small_dir, "flights")), "flights")
    raw = clean.withColumnsRenamed({"origin": "from", "destination": "to"}).withColumn(
        "date", F.date_format("travel_date", "MM/dd/yyyy")
    ).drop("travel_date")
    raw.write.parquet(f"{folder}/flights.parquet")
    return folder


def test_gate_publishes_only_passing_versions(spark, small_dir, clean_dir, scratch):
    root = f"{scratch}/price"
    raw = PM.gated_price_retrain(spark, small_dir, root=root, candidates=FAST).first()
    assert raw["validation_passed"] is False and raw["winner"] is None and raw["published_version"] is None

    passed = PM.gated_price_retrain(spark, clean_dir, root=root, candidates=FAST).first()
    assert passed["validation_passed"] and passed["gate_passed"] and passed["winner_R2"] >= 0.90
    assert passed["published_version"] == store.published_version(spark, root)

    failed = PM.gated_price_retrain(spark, clean_dir, minimum_r2=0.9999, root=root, candidates=FAST).first()
    assert failed["validation_passed"] and failed["gate_passed"] is False
    assert failed["published_version"] == passed["published_version"]
    info = store.model_info(spark, root).collect()
    assert [(r["model"], r["best"], r["winner"]) for r in info] == [("LinearRegression", True, "LinearRegression")]
    assert info[0]["version"] == passed["published_version"]


def test_backtest_learns_from_the_past_only(spark, clean_dir, tmp_path_factory):
    """Other fares, cities and speeds after the cut change the later months' errors, but not the models."""
    cut = date(2023, 1, 1)
    flights = read_table(spark, clean_dir, "flights")
    future = F.year(parse_travel_date("date")) >= 2023
    later = flights.withColumns(
        {
            "price": F.when(future, F.col("price") * 9).otherwise(F.col("price")),
            "to": F.when(future, F.lit("Elsewhere")).otherwise(F.col("to")),
            "distance": F.when(future, F.lit(1.0)).otherwise(F.col("distance")),
        }
    )
    first, second = PM.prepare_past(flights, cut), PM.prepare_past(later, cut)
    assert first.median == second.median and first.spec == second.spec
    sample = first.test.limit(50).persist()
    one, other = (
        [r["prediction"] for r in PM.fit_candidate(data, "LinearRegression").transform(sample).collect()] for data in (first, second)
    )
    assert one == pytest.approx(other)
    report = PM.backtest_price_model(spark, clean_dir, candidates=FAST).collect()
    months = [r["month"] for r in report]
    assert len(months) == len(set(months)) and min(months) >= cut and all(m.day == 1 for m in months)
    assert sum(r["flights"] for r in report) == first.test.count()
    assert all(r["passed"] == (round(r["R2"], 4) >= 0.9) for r in report)
