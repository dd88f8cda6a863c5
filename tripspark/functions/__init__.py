"""Column expressions shared by batch, scoring and streaming plans.

Every function returns a ``Column`` built from built-in Spark SQL functions, so
it stays inside whole-stage code generation and behaves the same in every plan
that uses it.
"""

from tripspark.functions.columns import (
    calendar_columns,
    distance_per_hour,
    parse_travel_date,
    round_half_up,
    route_label,
)

__all__ = [
    "calendar_columns",
    "distance_per_hour",
    "parse_travel_date",
    "round_half_up",
    "route_label",
]
