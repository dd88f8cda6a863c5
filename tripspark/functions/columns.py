"""Column expressions for travel features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted travel-date texts, after trimming: month/day/year with one separator
# ('/' or '-'), one or two digit month and day, four digit year; or ISO
# year-month-day with '-'.
TRAVEL_DATE_PATTERN = r"^(\d{1,2}([/-])\d{1,2}\2\d{4}|\d{4}-\d{1,2}-\d{1,2})$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_travel_date(text: str | Column) -> Column:
    """Mixed-format date text to ``DateType``, month first.

    ``09/26/2019``, ``09-26-2019``, ``9/26/2019`` and ``2019-09-26`` give the
    same date. Day-first text that is not a valid month-first date
    (``13/01/2019``), two-digit years, impossible dates and anything else give
    null instead of a guess or an error. One pattern check fixes the accepted
    shapes, the separator picks the single format to try, and the strict
    built-in parser rejects impossible dates.
    """
    t = F.trim(_as_col(text))
    parsed = (
        F.when(t.contains("/"), F.try_to_date(t, "M/d/yyyy"))
        .when(F.instr(t, "-") == 5, F.try_to_date(t, "yyyy-M-d"))
        .otherwise(F.try_to_date(t, "M-d-yyyy"))
    )
    return F.when(t.rlike(TRAVEL_DATE_PATTERN), parsed)


def calendar_columns(date: str | Column) -> dict[str, Column]:
    """Month, weekday (Monday 0), weekend flag (Saturday, Sunday) and quarter."""
    d = _as_col(date)
    dow = F.weekday(d)
    return {
        "month": F.month(d),
        "day_of_week": dow,
        "is_weekend": F.when(d.isNotNull(), dow.isin(5, 6).cast("int")),
        "quarter": F.quarter(d),
    }


def route_label(origin: str | Column, destination: str | Column) -> Column:
    """``origin -> destination``; null when either end is null."""
    return F.concat(_as_col(origin), F.lit(" -> "), _as_col(destination))


def distance_per_hour(distance: str | Column, time: str | Column) -> Column:
    """Speed in km per hour; null when time is 0 or either input is null."""
    t = _as_col(time)
    return F.when(t != 0, _as_col(distance) / t)


def round_half_up(value: str | Column, digits: int) -> Column:
    """Round half away from zero for non-negative values: floor(x·10^k + 0.5)/10^k.

    Spark's ``round`` works on the decimal text and so disagrees with other
    engines on values such as 2.675; this formula gives the same answer in
    Spark and in plain SQL engines. NaN and infinities pass through.
    """
    scale = float(10**digits)
    v = _as_col(value)
    rounded = F.floor(v * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), v).otherwise(rounded)
