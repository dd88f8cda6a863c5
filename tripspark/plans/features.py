"""Row-level flight features: dates, calendar parts, routes, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions import calendar_columns, distance_per_hour as speed, parse_travel_date, route_label
from tripspark.operators import features as FE
from tripspark.sources.tables import read_table

# DuckDB expression equal to ``parse_travel_date`` (trim, month-first with one
# separator, or ISO; impossible dates null).
DUCKDB_TRAVEL_DATE = """CASE
  WHEN regexp_full_match(trim(date), '(\\d{1,2})/(\\d{1,2})/(\\d{4})')
    THEN TRY_CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(trim(date), '(\\d{1,2})-(\\d{1,2})-(\\d{4})')
    THEN TRY_CAST(try_strptime(trim(date), '%m-%d-%Y') AS DATE)
  WHEN regexp_full_match(trim(date), '(\\d{4})-(\\d{1,2})-(\\d{1,2})')
    THEN TRY_CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
END"""

NORMALIZE_FLIGHT_DATES_SQL = f"SELECT travelCode, date, {DUCKDB_TRAVEL_DATE} AS travel_date FROM flights"

FLIGHT_CALENDAR_FEATURES_SQL = f"""
WITH d AS (SELECT travelCode, date, {DUCKDB_TRAVEL_DATE} AS travel_date FROM flights)
SELECT travelCode, date, travel_date, CAST(month(travel_date) AS INTEGER) AS month,
       CAST(isodow(travel_date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(travel_date) >= 6 THEN 1 WHEN travel_date IS NOT NULL THEN 0 END AS INTEGER) AS is_weekend,
       CAST(quarter(travel_date) AS INTEGER) AS quarter
FROM d
"""

ROUTE_LABELS_SQL = """SELECT travelCode, "from", "to", "from" || ' -> ' || "to" AS route FROM flights"""

DISTANCE_PER_HOUR_SQL = """
SELECT travelCode, distance, time, CASE WHEN time <> 0 THEN distance / time END AS distance_per_hour FROM flights
"""

IMPUTE_DISTANCE_PER_HOUR_SQL = """
WITH r AS (SELECT travelCode, CASE WHEN time <> 0 THEN distance / time END AS raw FROM flights),
m AS (SELECT MEDIAN(raw) AS m FROM r)
SELECT travelCode, COALESCE(raw, m) AS distance_per_hour, raw IS NULL AS imputed FROM r, m
"""


_FEATURE_ROWS = f"""
d AS (SELECT *, {DUCKDB_TRAVEL_DATE} AS travel_date FROM flights),
r AS (SELECT *, CASE WHEN time <> 0 THEN distance / time END AS raw FROM d),
m AS (SELECT MEDIAN(raw) AS m FROM r),
f AS (SELECT travelCode, "from" AS origin, "to" AS destination, flightType, agency, time, distance,
             CAST(month(travel_date) AS INTEGER) AS month, CAST(isodow(travel_date) - 1 AS INTEGER) AS day_of_week,
             CAST(CASE WHEN isodow(travel_date) >= 6 THEN 1 WHEN travel_date IS NOT NULL THEN 0 END AS INTEGER)
               AS is_weekend,
             CAST(quarter(travel_date) AS INTEGER) AS quarter, COALESCE(raw, m) AS distance_per_hour, price,
             travel_date
      FROM r, m)
"""

FLIGHT_FEATURES_SQL = (
    "WITH "
    + _FEATURE_ROWS
    + """SELECT travelCode, origin, destination, flightType, agency, time, distance, month, day_of_week,
       is_weekend, quarter, distance_per_hour, price FROM f"""
)

STANDARDIZE_FLIGHT_NUMERICS_SQL = (
    "WITH "
    + _FEATURE_ROWS
    + """, k AS (SELECT * FROM f WHERE price IS NOT NULL AND time IS NOT NULL AND travel_date IS NOT NULL),
s AS (SELECT 'time' AS "column", 0 AS position, AVG(time) AS mean, STDDEV_POP(time) AS std FROM k
      UNION ALL SELECT 'distance', 1, AVG(distance), STDDEV_POP(distance) FROM k
      UNION ALL SELECT 'month', 2, AVG(month), STDDEV_POP(month) FROM k
      UNION ALL SELECT 'day_of_week', 3, AVG(day_of_week), STDDEV_POP(day_of_week) FROM k
      UNION ALL SELECT 'is_weekend', 4, AVG(is_weekend), STDDEV_POP(is_weekend) FROM k
      UNION ALL SELECT 'quarter', 5, AVG(quarter), STDDEV_POP(quarter) FROM k
      UNION ALL SELECT 'distance_per_hour', 6, AVG(distance_per_hour), STDDEV_POP(distance_per_hour) FROM k)
SELECT "column", position, mean, std, CASE WHEN std > 0 THEN std ELSE 1.0 END AS scale FROM s"""
)

ONE_HOT_FLIGHT_CATEGORIES_SQL = f"""
WITH k AS (SELECT * FROM flights WHERE price IS NOT NULL AND time IS NOT NULL AND ({DUCKDB_TRAVEL_DATE}) IS NOT NULL),
v AS (SELECT 'from' AS "column", 0 AS o, "from" AS value FROM k UNION SELECT 'to', 1, "to" FROM k
      UNION SELECT 'flightType', 2, flightType FROM k UNION SELECT 'agency', 3, agency FROM k),
s AS (SELECT "column", o, value,
             CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER) AS slot
      FROM v WHERE value IS NOT NULL),
c AS (SELECT "column", o, COUNT(*) AS n FROM s GROUP BY 1, 2),
off AS (SELECT "column", CAST(COALESCE(SUM(n) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                          AS INTEGER) AS "offset" FROM c)
SELECT s."column", s.value, s.slot, off."offset" FROM s JOIN off ON off."column" = s."column"
"""


def normalize_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's date text as a calendar date, month first."""
    flights = read_table(spark, data_dir, "flights")
    return flights.select("travelCode", "date", parse_travel_date("date").alias("travel_date"))


def flight_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, weekday (Monday 0), weekend flag and quarter of each flight."""
    flights = read_table(spark, data_dir, "flights")
    dated = flights.select("travelCode", "date", parse_travel_date("date").alias("travel_date"))
    return dated.withColumns(calendar_columns("travel_date"))


def route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed route text of each flight."""
    flights = read_table(spark, data_dir, "flights")
    return flights.select("travelCode", "from", "to", route_label(F.col("from"), F.col("to")).alias("route"))


def distance_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of each flight; null for zero or missing time."""
    flights = read_table(spark, data_dir, "flights")
    return flights.select("travelCode", "distance", "time", speed("distance", "time").alias("distance_per_hour"))


def impute_distance_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed with missing values filled by the exact median speed."""
    flights = read_table(spark, data_dir, "flights").select("travelCode", "distance", "time")
    return FE.impute_speed(flights).select("travelCode", "distance_per_hour", "imputed")


def approx_distance_per_hour_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median speed (rank error ≤ n/100000) for very large tables."""
    flights = read_table(spark, data_dir, "flights").select("distance", "time")
    return FE.median_speed_approx(flights)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model's input columns for every flight row."""
    flights = read_table(spark, data_dir, "flights")
    return FE.flight_features(flights, keep=["travelCode"]).drop("travel_date")
