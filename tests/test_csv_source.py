"""CSV exports bind by header name, whatever the column order."""

from pyspark.sql import functions as F

from tripspark.operators.validation import validate_table
from tripspark.plans.ingest import load_travel_csv
from tripspark.sources.tables import read_table, read_travel_csv


def test_csv_in_any_column_order_reads_like_parquet(spark, small_dir, scratch):
    flights = read_table(spark, small_dir, "flights")
    shuffled = list(reversed(flights.columns))
    flights.select(*[F.col(f"`{c}`") for c in shuffled]).coalesce(1).write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/f")
    back = read_travel_csv(spark, f"{scratch}/f", "flights")
    assert back.columns == flights.columns
    a = sorted(map(tuple, back.collect()), key=repr)
    b = sorted(map(tuple, flights.withColumn("date", F.when(F.col("date") != "", F.col("date"))).collect()), key=repr)
    assert a == b


def test_csv_missing_tokens_and_extra_columns(spark, scratch):
    path = f"{scratch}/u.csv"
    with open(path, "w") as fh:
        # Made-up customer rows for the test.
        fh.write("age,gender,name,code,company,nickname\n")
        fh.write("30,none,Ana,1,Acme,x\n")
        fh.write("NA,female,Bia,2,Acme,\n")
        fh.write("41,NaN,Caio,3,Beta,y\n")
    users = read_travel_csv(spark, path, "users")
    rows = {r["code"]: r for r in users.collect()}
    assert rows[1]["gender"] == "none" and rows[1]["age"] == 30
    assert rows[2]["age"] is None and rows[3]["gender"] is None
    assert "nickname" in users.columns
    checks = {r["check"]: r for r in validate_table(users, ["code", "company", "name", "gender", "age"], 1).collect()}
    assert checks["columns"]["passed"] and not checks["nulls"]["passed"]


def test_loaded_tables_feed_other_jobs(spark, scratch):
    with open(f"{scratch}/u.csv", "w", newline="") as fh:
        # Made-up customer rows for the test, with quotes, a line break and spaces in the text.
        fh.write('code,company,name,gender,age\n1,"Ac, ""me""\\ x"," Ana\nB ",none,30\n2,"",None,NA,\n')
    profile = load_travel_csv(spark, {"users": f"{scratch}/u.csv"}, f"{scratch}/tables")
    assert {r["column"]: tuple(r)[2:] for r in profile.collect()} == {
        "code": (2, 0, 2), "company": (2, 1, 1), "name": (2, 1, 1), "gender": (2, 1, 1), "age": (2, 1, 1)}
    rows = sorted(map(tuple, read_table(spark, f"{scratch}/tables", "users").collect()))
    assert rows == [(1, 'Ac, "me"\\ x', " Ana\nB ", "none", 30), (2, None, None, None, None)]
