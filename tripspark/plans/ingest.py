"""Batch ingestion into typed clean tables with a quarantine, and table validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators.links import broken_links
from tripspark.operators.validation import FLIGHT_COLUMNS, column_profile, validate_table
from tripspark.plans.features import DUCKDB_TRAVEL_DATE
from tripspark.session import run_folder
from tripspark.sources import ingest as G
from tripspark.sources.tables import read_stored, read_table, read_travel_csv, table_path

INGEST_FLIGHTS_SQL = f"""
WITH t AS (SELECT *, {DUCKDB_TRAVEL_DATE} AS travel_date FROM flights)
SELECT travelCode, userCode, "from" AS origin, "to" AS destination, flightType, price, time, distance,
       agency, travel_date
FROM t WHERE travelCode IS NOT NULL AND userCode IS NOT NULL AND "from" IS NOT NULL AND "to" IS NOT NULL
  AND flightType IS NOT NULL AND price IS NOT NULL AND time IS NOT NULL AND distance IS NOT NULL
  AND agency IS NOT NULL AND date IS NOT NULL AND travel_date IS NOT NULL
"""

INGEST_HOTELS_SQL = f"""
WITH t AS (SELECT *, {DUCKDB_TRAVEL_DATE} AS checkin_date FROM hotels)
SELECT travelCode, userCode, name, place, days, price, total, checkin_date
FROM t WHERE travelCode IS NOT NULL AND userCode IS NOT NULL AND name IS NOT NULL AND place IS NOT NULL
  AND days IS NOT NULL AND price IS NOT NULL AND total IS NOT NULL AND date IS NOT NULL
  AND checkin_date IS NOT NULL
"""

INGEST_USERS_SQL = "SELECT code, company, name, gender, age FROM users WHERE gender IS NOT NULL AND age IS NOT NULL"


VALIDATE_FLIGHTS_SQL = """
WITH n AS (SELECT COUNT(*) AS rows,
                  COUNT(*) FILTER (travelCode IS NULL) + COUNT(*) FILTER (userCode IS NULL)
                  + COUNT(*) FILTER ("from" IS NULL) + COUNT(*) FILTER ("to" IS NULL)
                  + COUNT(*) FILTER (flightType IS NULL) + COUNT(*) FILTER (price IS NULL)
                  + COUNT(*) FILTER (time IS NULL) + COUNT(*) FILTER (distance IS NULL)
                  + COUNT(*) FILTER (agency IS NULL) + COUNT(*) FILTER (date IS NULL) AS nulls
           FROM flights)
SELECT 'columns' AS "check", true AS passed, '' AS observed FROM n
UNION ALL SELECT 'nulls', nulls = 0, CAST(nulls AS VARCHAR) FROM n
UNION ALL SELECT 'rows', rows >= 1000, CAST(rows AS VARCHAR) FROM n
"""


def ingest_table(spark: SparkSession, raw: DataFrame, table: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``raw`` as clean rows plus quarantine under ``out``; return (clean, quarantine)."""
    out = out or run_folder(spark, f"ingest/{table}")
    G.write_ingested(raw, table, out)
    return G.read_clean(spark, out, table), G.read_quarantine(spark, out)


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean flights with parsed travel dates; unusable rows are quarantined with a reason."""
    clean, _ = ingest_table(spark, read_table(spark, data_dir, "flights"), "flights")
    return clean


def ingest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean hotel stays with parsed check-in dates; unusable rows are quarantined."""
    clean, _ = ingest_table(spark, read_table(spark, data_dir, "hotels"), "hotels")
    return clean


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users; records missing gender or age are quarantined."""
    clean, _ = ingest_table(spark, read_table(spark, data_dir, "users"), "users")
    return clean


def validate_flights(spark: SparkSession, data_dir: str, min_rows: int = 1000) -> DataFrame:
    """Columns, nulls and row-count checks on the flights table before training."""
    return validate_table(read_stored(spark, data_dir, "flights"), FLIGHT_COLUMNS, min_rows)


CHECK_TRAVEL_LINKS_SQL = """
WITH trips AS (SELECT travelCode, userCode, 0 AS stay FROM flights
               UNION ALL SELECT travelCode, userCode, 1 FROM hotels)
SELECT 'unknown_user' AS rule, CAST(userCode AS VARCHAR) AS key, COUNT(*) AS rows
FROM trips WHERE userCode NOT IN (SELECT code FROM users) GROUP BY userCode
UNION ALL
SELECT 'user_records_differ', CAST(code AS VARCHAR), SUM(n)
FROM (SELECT code, COUNT(*) AS n FROM users GROUP BY code, company, name, gender, age) GROUP BY code HAVING COUNT(*) > 1
UNION ALL
SELECT 'trip_users_differ', CAST(travelCode AS VARCHAR), COUNT(*)
FROM trips GROUP BY travelCode HAVING COUNT(DISTINCT userCode) > 1
UNION ALL
SELECT 'stay_without_flight', CAST(travelCode AS VARCHAR), COUNT(*)
FROM trips GROUP BY travelCode HAVING MIN(stay) = 1
UNION ALL
SELECT 'place_hotels_differ', place, COUNT(*)
FROM hotels WHERE place IS NOT NULL GROUP BY place HAVING COUNT(DISTINCT name) > 1
"""


def check_travel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that break a link between users, flights and hotels, one row per rule and key."""
    return broken_links(*(read_table(spark, data_dir, t) for t in ("users", "flights", "hotels")))


def load_travel_csv(spark: SparkSession, files: dict[str, str], out: str) -> DataFrame:
    """Load headed CSV exports into the typed tables that all other jobs read.

    ``files`` maps a table (users, flights, hotels) to its CSV file or folder. The
    tables are written below the new folder ``out``, which can then be passed to
    any job. Returns (table, column, rows, missing, distinct_values) of what was loaded.
    """
    profiles = []
    for table, path in files.items():
        read_travel_csv(spark, path, table).write.parquet(table_path(out, table))
        profiles.append(column_profile(read_table(spark, out, table), table))
    return reduce(DataFrame.unionByName, profiles)
