"""Per-user profiles and per-trip summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators import profiles as P
from tripspark.sources.tables import read_table

USER_FLIGHT_PROFILE_SQL = """
SELECT userCode, COUNT(*) AS total_flights, AVG(price) AS avg_flight_price,
       AVG(distance) AS avg_flight_distance, AVG(time) AS avg_flight_time,
       AVG(CASE WHEN flightType = 'firstClass' THEN 1.0 ELSE 0.0 END) AS pct_first_class,
       AVG(CASE WHEN flightType = 'economic' THEN 1.0 ELSE 0.0 END) AS pct_economic,
       COUNT(DISTINCT "from") AS n_unique_routes, COUNT(DISTINCT agency) AS n_unique_agencies
FROM flights GROUP BY userCode
"""

USER_HOTEL_PROFILE_SQL = """
SELECT userCode, COUNT(*) AS total_hotel_stays, AVG(price) AS avg_hotel_price,
       AVG(days) AS avg_stay_days, AVG(total) AS avg_total_spend, COUNT(DISTINCT place) AS n_unique_places
FROM hotels GROUP BY userCode
"""

USER_FEATURES_SQL = f"""
WITH fp AS ({USER_FLIGHT_PROFILE_SQL}), hp AS ({USER_HOTEL_PROFILE_SQL})
SELECT u.code, u.company, u.gender, COALESCE(u.age, 0) AS age,
       COALESCE(fp.total_flights, 0) AS total_flights, COALESCE(fp.avg_flight_price, 0) AS avg_flight_price,
       COALESCE(fp.avg_flight_distance, 0) AS avg_flight_distance, COALESCE(fp.avg_flight_time, 0) AS avg_flight_time,
       COALESCE(fp.pct_first_class, 0) AS pct_first_class, COALESCE(fp.pct_economic, 0) AS pct_economic,
       COALESCE(fp.n_unique_routes, 0) AS n_unique_routes, COALESCE(fp.n_unique_agencies, 0) AS n_unique_agencies,
       COALESCE(hp.total_hotel_stays, 0) AS total_hotel_stays, COALESCE(hp.avg_hotel_price, 0) AS avg_hotel_price,
       COALESCE(hp.avg_stay_days, 0) AS avg_stay_days, COALESCE(hp.avg_total_spend, 0) AS avg_total_spend,
       COALESCE(hp.n_unique_places, 0) AS n_unique_places
FROM users u LEFT JOIN fp ON fp.userCode = u.code LEFT JOIN hp ON hp.userCode = u.code
"""

TRIP_SUMMARIES_SQL = """
WITH l AS (SELECT travelCode, userCode, COUNT(*) AS legs, COALESCE(SUM(price), 0.0) AS flight_spend
           FROM flights GROUP BY 1, 2),
s AS (SELECT travelCode, userCode, COUNT(*) AS stays, MIN(place) AS stay_place,
             COALESCE(SUM(total), 0.0) AS stay_spend FROM hotels GROUP BY 1, 2)
SELECT COALESCE(l.travelCode, s.travelCode) AS travelCode, COALESCE(l.userCode, s.userCode) AS userCode,
       COALESCE(l.legs, 0) AS legs, COALESCE(l.flight_spend, 0.0) AS flight_spend,
       COALESCE(s.stays, 0) AS stays, s.stay_place, COALESCE(s.stay_spend, 0.0) AS stay_spend,
       COALESCE(l.flight_spend, 0.0) + COALESCE(s.stay_spend, 0.0) AS trip_total
FROM l FULL OUTER JOIN s ON l.travelCode = s.travelCode AND l.userCode = s.userCode
"""


def user_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-traveller flight counts, means, class shares and distinct origins/agencies."""
    return P.user_flight_profile(read_table(spark, data_dir, "flights"))


def user_hotel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-traveller stays, mean prices, nights, spend and distinct places."""
    return P.user_hotel_profile(read_table(spark, data_dir, "hotels"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users joined to both profiles with gaps zero-filled: the gender model's input."""
    return P.user_features(
        read_table(spark, data_dir, "users"), read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "hotels")
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, flight spend, stay and total per (trip, user)."""
    return P.trip_summaries(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "hotels"))
