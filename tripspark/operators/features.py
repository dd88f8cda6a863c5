"""Flight feature engineering: one definition for training, batch and stream scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions import calendar_columns, distance_per_hour, parse_travel_date, route_label
from tripspark.operators.quantiles import exact_quantiles

CATEGORICAL = ["origin", "destination", "flightType", "agency"]
NUMERIC = ["time", "distance", "month", "day_of_week", "is_weekend", "quarter", "distance_per_hour"]
LABEL = "price"


def with_travel_date(flights: DataFrame, date_col: str = "date", out: str = "travel_date") -> DataFrame:
    return flights.withColumn(out, parse_travel_date(date_col))


def with_calendar(df: DataFrame, date_col: str = "travel_date") -> DataFrame:
    return df.withColumns(calendar_columns(date_col))


def with_route(flights: DataFrame, origin: str = "from", destination: str = "to") -> DataFrame:
    return flights.withColumn("route", route_label(F.col(f"`{origin}`"), F.col(f"`{destination}`")))


def with_raw_speed(flights: DataFrame) -> DataFrame:
    return flights.withColumn("distance_per_hour", distance_per_hour("distance", "time"))


def median_speed(flights: DataFrame) -> DataFrame:
    """One row, column ``m``: the exact median of the non-null speeds (mean of the middle two)."""
    return exact_quantiles(with_raw_speed(flights), "distance_per_hour", [0.5]).select(F.col("q")[0].alias("m"))


def median_speed_approx(flights: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """One row (n, median_estimate): count of speeds and an actual speed near the middle rank.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so it
    does not hold every distinct speed in one task; the rank error is at most
    n / accuracy.
    """
    speeds = with_raw_speed(flights)
    return speeds.agg(
        F.count("distance_per_hour").alias("n"),
        F.percentile_approx("distance_per_hour", 0.5, accuracy).alias("median_estimate"),
    )


def impute_speed(flights: DataFrame, median: float | None = None) -> DataFrame:
    """Adds ``distance_per_hour`` (speed, or the median where missing) and ``imputed``.

    With ``median`` given (a stored number, as when scoring) nothing is
    aggregated; otherwise the exact median of ``flights`` is computed in one
    aggregate and joined as a one-row broadcast.
    """
    speeds = with_raw_speed(flights)
    if median is not None:
        m = F.lit(float(median))
        joined = speeds
    else:
        joined = speeds.crossJoin(F.broadcast(median_speed(flights)))
        m = F.col("m")
    out = joined.withColumns(
        {
            "imputed": F.col("distance_per_hour").isNull(),
            "distance_per_hour": F.coalesce(F.col("distance_per_hour"), m),
        }
    )
    return out.drop("m") if median is None else out


def flight_features(flights: DataFrame, median: float | None = None, keep: list[str] | None = None) -> DataFrame:
    """The price model's input columns for every flight row.

    Categorical: origin, destination, flightType, agency (as stored). Numeric:
    time, distance, month, day_of_week, is_weekend, quarter, distance_per_hour.
    Label: price. ``median`` is the stored speed for time 0; when None it is
    the exact median over ``flights``. ``keep`` names extra columns to carry.
    Dates that are parsed already, as ``travel_date``, are not parsed again.
    """
    df = flights
    if "from" in df.columns:
        df = df.withColumnsRenamed({"from": "origin", "to": "destination"})
    df = with_calendar(df if "travel_date" in df.columns else with_travel_date(df))
    df = impute_speed(df, median)
    extra = keep or []
    label = [F.col(LABEL)] if LABEL in df.columns else []
    return df.select(*extra, *CATEGORICAL, *NUMERIC, "travel_date", *label)


def kept_rows(df: DataFrame) -> DataFrame:
    """Rows usable for training: price, time and a parseable date present."""
    return df.where(F.col("price").isNotNull() & F.col("time").isNotNull() & F.col("travel_date").isNotNull())
