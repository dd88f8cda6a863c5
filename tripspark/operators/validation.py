"""Pre-training checks on a table: required columns, nulls, row count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLIGHT_COLUMNS = ["travelCode", "userCode", "from", "to", "flightType", "price", "time", "distance", "agency", "date"]


def validate_table(df: DataFrame, required: list[str] = FLIGHT_COLUMNS, min_rows: int = 1000) -> DataFrame:
    """Three rows (check, passed, observed), in order: columns, nulls, rows.

    ``columns`` compares the header with ``required`` (observed: sorted missing
    names). ``nulls`` counts null cells over every column, extras included.
    ``rows`` compares the row count with ``min_rows``. The data checks run as a
    single aggregate; an empty string is not a null.
    """
    missing = sorted(set(required) - set(df.columns))
    null_cells = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    total_nulls = reduce(lambda a, b: a + b, null_cells) if null_cells else F.lit(0)
    stats = df.agg(F.count(F.lit(1)).alias("n"), total_nulls.cast("long").alias("nulls"))
    checks = F.array(
        F.struct(F.lit("columns").alias("check"), F.lit(not missing).alias("passed"), F.lit(", ".join(missing)).alias("observed")),
        F.struct(F.lit("nulls").alias("check"), (F.col("nulls") == 0).alias("passed"), F.col("nulls").cast("string").alias("observed")),
        F.struct(F.lit("rows").alias("check"), (F.col("n") >= min_rows).alias("passed"), F.col("n").cast("string").alias("observed")),
    )
    return stats.select(F.inline(checks))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """(table, column, rows, missing, distinct_values) per column, in one pass over the rows."""
    names = df.columns
    figures = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        figures += [F.count(F.col(f"`{name}`")).alias(f"n{i}"), F.count_distinct(F.col(f"`{name}`")).alias(f"d{i}")]
    columns = [
        F.struct(
            F.lit(table).alias("table"),
            F.lit(name).alias("column"),
            F.col("rows"),
            (F.col("rows") - F.col(f"n{i}")).alias("missing"),
            F.col(f"d{i}").alias("distinct_values"),
        )
        for i, name in enumerate(names)
    ]
    return df.agg(*figures).select(F.inline(F.array(*columns)))
