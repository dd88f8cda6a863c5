from tripspark.operators import sizing
from tripspark.operators.spend import company_spend

PARTITIONS = "spark.sql.shuffle.partitions"


def test_partitions_grow_with_the_rows(spark):
    before = int(spark.conf.get(PARTITIONS))
    with sizing.sized_shuffles(spark, (before + 5) * sizing.SHUFFLED_ROWS):
        assert int(spark.conf.get(PARTITIONS)) == before + 5
    with sizing.sized_shuffles(spark, 10):
        assert int(spark.conf.get(PARTITIONS)) == before
    assert int(spark.conf.get(PARTITIONS)) == before


def test_company_spend_sizes_its_shuffles(spark, monkeypatch):
    users = spark.createDataFrame([(1, "A", "x", "male", 30)], "code long, company string, name string, gender string, age int")
    flights = spark.createDataFrame([(7, 1, 10.0, "01/02/2020"), (8, 1, 5.0, "01/02/2020")], "travelCode long, userCode long, price double, date string")
    hotels = spark.createDataFrame([(7, 1, 20.0, "01/02/2020")], "travelCode long, userCode long, total double, date string")
    asked, sized = [], sizing.sized_shuffles
    monkeypatch.setattr("tripspark.operators.spend.sized_shuffles", lambda spark, rows: asked.append(rows) or sized(spark, rows))
    total = company_spend(users, flights, hotels).where("level = 'total'").first()
    assert asked == [3]
    assert (total["travellers"], total["trips"], total["flight_spend"], total["hotel_spend"]) == (1, 2, 15.0, 20.0)
