"""Tasks write clean and quarantined rows side by side, without sorting all their rows first."""

from pyspark.sql import DataFrameWriter

from tripspark.sources import ingest as G

KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_ingest_keeps_a_file_open_per_status(spark, scratch, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (seen.append(spark.conf.get(KEY)), write(self, *a, **b)))
    before = spark.conf.get(KEY)
    users = spark.createDataFrame([(i, "c", "n", None if i % 3 else "male", 30) for i in range(30)], "code long, company string, name string, gender string, age int")
    G.write_ingested(users, "users", f"{scratch}/users")
    assert int(seen[0]) >= 2 and spark.conf.get(KEY) == before
    assert G.read_clean(spark, f"{scratch}/users", "users").count() == 10
    assert G.read_quarantine(spark, f"{scratch}/users").count() == 20
