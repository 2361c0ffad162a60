"""Column expressions shared by the jobs; all are built-in Spark functions."""

from gridcast.functions.columns import (
    clip,
    date_value,
    duration_seconds,
    int_text,
    is_sprint_name,
    json_value,
    null_if_not_finite,
    points_for_place,
    position_number,
    season_weight,
    sprint_format,
    utc_midnight,
)

__all__ = [
    "clip",
    "date_value",
    "duration_seconds",
    "int_text",
    "is_sprint_name",
    "json_value",
    "null_if_not_finite",
    "points_for_place",
    "position_number",
    "season_weight",
    "sprint_format",
    "utc_midnight",
]
