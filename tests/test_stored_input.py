"""Jobs on stored tables: their real columns, their layout, and reuse of fits."""

import pytest
from pyspark.sql import functions as F

from tripspark.plans import ingest
from tripspark.plans.price_model import gated_price_retrain
from tripspark.sources.tables import read_if_written, read_table


def _passed(rows):
    return {r["check"]: (r["passed"], r["observed"]) for r in rows.collect()}


def test_missing_and_extra_columns_are_seen(spark, small_dir, scratch):
    whole = read_table(spark, small_dir, "flights").na.drop()
    whole.drop("agency").write.parquet(f"{scratch}/missing/flights.parquet")
    whole.withColumn("note", F.lit(None).cast("string")).write.parquet(f"{scratch}/extra/flights.parquet")
    assert _passed(ingest.validate_flights(spark, f"{scratch}/missing"))["columns"] == (False, "agency")
    assert _passed(ingest.validate_flights(spark, f"{scratch}/extra"))["nulls"] == (False, str(whole.count()))
    for case in ("missing", "extra"):
        result = gated_price_retrain(spark, f"{scratch}/{case}", root=f"{scratch}/{case}/model").first()
        assert not result["validation_passed"] and result["published_version"] is None


def test_only_a_missing_path_reads_as_unwritten(spark, scratch):
    assert read_if_written(spark, f"{scratch}/nothing") is None
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch}/broken.parquet").count()
