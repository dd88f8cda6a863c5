"""Dashboard summaries: form choices, user lookup, box plots, histograms, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import insights as I
from tripspark.sources.tables import read_table

# Reference SQL (DuckDB dialect) over the raw tables.
TOP_ROUTES_SQL = """
WITH c AS (SELECT "from", "to", COUNT(*) AS flights FROM flights
           WHERE "from" IS NOT NULL AND "to" IS NOT NULL GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY flights DESC, "from", "to") AS INTEGER) AS rank,
       "from", "to", "from" || ' -> ' || "to" AS route, flights
FROM c ORDER BY flights DESC, "from", "to" LIMIT 10
"""

AGE_HISTOGRAM_SQL = """
SELECT CAST(FLOOR(age / 5) * 5 AS INTEGER) AS bin_start, gender, COUNT(*) AS users
FROM users WHERE age IS NOT NULL GROUP BY 1, 2
"""

PRICE_BOX_STATS_SQL = """
WITH p AS (SELECT flightType, price FROM flights WHERE flightType IS NOT NULL AND price IS NOT NULL),
s AS (SELECT flightType, COUNT(*) AS n,
             QUANTILE_CONT(price, 0.25) AS q1, QUANTILE_CONT(price, 0.5) AS median,
             QUANTILE_CONT(price, 0.75) AS q3 FROM p GROUP BY flightType),
w AS (SELECT s.flightType,
             MIN(CASE WHEN p.price >= s.q1 - 1.5 * (s.q3 - s.q1) THEN p.price END) AS lower,
             MAX(CASE WHEN p.price <= s.q3 + 1.5 * (s.q3 - s.q1) THEN p.price END) AS upper
      FROM p JOIN s USING (flightType) GROUP BY s.flightType)
SELECT s.flightType, s.n, s.q1, s.median, s.q3, w.lower, w.upper,
       (SELECT COUNT(*) FROM p WHERE p.flightType = s.flightType
          AND (p.price < w.lower OR p.price > w.upper)) AS outliers
FROM s JOIN w USING (flightType)
"""

FLIGHT_OPTION_DOMAINS_SQL = """
WITH v AS (SELECT 'from' AS field, "from" AS value FROM flights
           UNION SELECT 'to', "to" FROM flights
           UNION SELECT 'flightType', flightType FROM flights
           UNION SELECT 'agency', agency FROM flights)
SELECT field, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY field ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
"""

DESTINATION_OPTIONS_SQL = """
WITH o AS (SELECT DISTINCT "from" AS origin FROM flights WHERE "from" IS NOT NULL),
d AS (SELECT DISTINCT "to" AS destination FROM flights WHERE "to" IS NOT NULL)
SELECT origin, destination,
       CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY destination COLLATE "C") AS INTEGER) AS position
FROM o, d WHERE origin <> destination
"""

LOOKUP_USERS_SQL = """
WITH r AS (SELECT code, name, company, age,
                  ROW_NUMBER() OVER (PARTITION BY code ORDER BY name NULLS LAST, company NULLS LAST,
                                     age NULLS LAST) AS k
           FROM users WHERE code IS NOT NULL)
SELECT code, name, company, age FROM r WHERE k = 1
"""


def flight_option_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct origins, destinations, classes and agencies for the price form."""
    return I.flight_option_domains(read_table(spark, data_dir, "flights"))


def destination_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations offered for each origin: all known destinations but the origin."""
    return I.destination_options(read_table(spark, data_dir, "flights"))


def lookup_users(spark: SparkSession, data_dir: str, codes: DataFrame | None = None) -> DataFrame:
    """Name, company and age for a list of user codes (default: every code in users)."""
    users = read_table(spark, data_dir, "users")
    if codes is None:
        codes = users.select("code").where(F.col("code").isNotNull())
    return I.lookup_users(users, codes)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price box-plot figures per flight class."""
    return I.price_box_stats(read_table(spark, data_dir, "flights"))


def approx_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price box-plot figures per class from approximate quartiles."""
    return I.approx_price_box_stats(read_table(spark, data_dir, "flights"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per five-year age bin and gender."""
    return I.age_histogram(read_table(spark, data_dir, "users"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest directed routes."""
    return I.top_routes(read_table(spark, data_dir, "flights"))
