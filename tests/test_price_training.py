"""Price training does each shared step once, and the report of a published model does not need the model."""

import datetime

from pyspark.sql import functions as F
from tripspark.plans import price_model as PM
from tripspark.sources import store


def made_up_flights(spark):
    return spark.range(400).select(
        F.col("id").alias("travelCode"),
        (F.col("id") % 9).alias("userCode"),
        *(F.concat(F.lit(name), (F.col("id") % n).cast("string")).alias(name) for name, n in [("from", 3), ("to", 4), ("flightType", 2), ("agency", 3)]),
        (F.col("id") % 7 * 50.0 + 100).alias("price"),
        (F.col("id") % 5 + 1.0).alias("time"),
        (F.col("id") % 6 * 100.0 + 50).alias("distance"),
        F.date_format(F.date_add(F.lit(datetime.date(2022, 1, 1)), (F.col("id") % 300).cast("int")), "MM/dd/yyyy").alias("date"),
    )


def test_report_is_read_without_loading_the_model(spark, scratch, monkeypatch):
    monkeypatch.setattr(PM, "price_model_root", lambda *_: scratch)
    version = store.new_version()
    report = spark.createDataFrame([("A", 1.0, 2.0, 0.9, True, "A")], "model string, MAE double, RMSE double, R2 double, best boolean, winner string")
    store.write_metrics(report, f"{store.version_path(scratch, version)}/metrics")
    store.publish_version(spark, scratch, version)
    assert [tuple(r) for r in PM.price_model_info(spark, "unused").collect()] == [(version, "A", "A", 1.0, 2.0, 0.9, True)]
