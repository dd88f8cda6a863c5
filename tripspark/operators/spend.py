"""Travel spend of client companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions import parse_travel_date
from tripspark.operators.insights import lookup_users
from tripspark.operators.sizing import sized_shuffles
from tripspark.session import ensure_checkpoint_dir


def company_spend(users: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """(level, company, quarter, travellers, trips, flight_spend, hotel_spend) per quarter, company and in total.

    ``level`` is ``quarter``, ``company`` (all quarters) or ``total``. A row
    belongs to its traveller's company and to the quarter of its date; an
    unknown traveller or an unreadable date makes a group of its own with a null.
    Repeated rows count each time; missing prices add nothing.

    Rows are first added up per traveller, trip and quarter, so an account with
    very many rows is combined before it is moved, and only trips are counted
    at the three levels. The small result is stored, as it takes more shuffle
    partitions the more trips there are.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    quarter = F.trunc(parse_travel_date("date"), "quarter").alias("quarter")
    none = F.lit(None).cast("double")
    rows = flights.select("userCode", "travelCode", quarter, F.col("price").alias("flight"), none.alias("hotel")).unionByName(
        hotels.select("userCode", "travelCode", quarter, none.alias("flight"), F.col("total").alias("hotel"))
    )
    trips = rows.groupBy("userCode", "travelCode", "quarter").agg(F.sum("flight").alias("flight"), F.sum("hotel").alias("hotel"))
    companies = lookup_users(users).select(F.col("code").alias("userCode"), "company")
    level = F.when(F.grouping_id() == 0, "quarter").when(F.grouping_id() == 1, "company").otherwise("total")
    spend = (
        trips.join(companies, "userCode", "left")
        .rollup("company", "quarter")
        .agg(
            level.alias("level"),
            F.count_distinct("userCode").alias("travellers"),
            F.count_distinct("travelCode").alias("trips"),
            F.coalesce(F.sum("flight"), F.lit(0.0)).alias("flight_spend"),
            F.coalesce(F.sum("hotel"), F.lit(0.0)).alias("hotel_spend"),
        )
        .select("level", "company", "quarter", "travellers", "trips", "flight_spend", "hotel_spend")
    )
    with sized_shuffles(flights.sparkSession, flights.count() + hotels.count()):
        return spend.checkpoint()
