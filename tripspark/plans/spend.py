"""Spend reports over the travel tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators.spend import company_spend
from tripspark.plans.features import DUCKDB_TRAVEL_DATE
from tripspark.plans.insights import LOOKUP_USERS_SQL
from tripspark.sources.tables import read_table

# Reference SQL (DuckDB dialect) over the raw `users`, `flights` and `hotels` tables.
COMPANY_TRAVEL_SPEND_SQL = f"""
WITH people AS ({LOOKUP_USERS_SQL}),
facts AS (SELECT userCode, travelCode, {DUCKDB_TRAVEL_DATE} AS day, price AS flight, NULL AS hotel FROM flights
          UNION ALL
          SELECT userCode, travelCode, {DUCKDB_TRAVEL_DATE}, NULL, total FROM hotels),
placed AS (SELECT company, CAST(date_trunc('quarter', day) AS DATE) AS quarter, userCode, travelCode, flight, hotel
           FROM facts LEFT JOIN people ON code = userCode)
SELECT CASE GROUPING(company, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'company' ELSE 'total' END AS level,
       company, quarter, COUNT(DISTINCT userCode) AS travellers, COUNT(DISTINCT travelCode) AS trips,
       COALESCE(SUM(flight), 0.0) AS flight_spend, COALESCE(SUM(hotel), 0.0) AS hotel_spend
FROM placed GROUP BY ROLLUP (company, quarter)
"""


def company_travel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each company's travellers spend on flights and hotels per quarter, with totals."""
    return company_spend(*(read_table(spark, data_dir, name) for name in ("users", "flights", "hotels")))
