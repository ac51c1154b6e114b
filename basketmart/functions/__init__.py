"""Column expressions shared by the operators (all Spark built-ins)."""

from basketmart.functions.columns import (
    CALENDAR_START,
    attach_one_row,
    dow_sunday_zero,
    half_up_2dp,
    iso_year_week,
    month_start,
    ntz_micros,
    ratio,
    simulated_unit_price,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "CALENDAR_START",
    "attach_one_row",
    "dow_sunday_zero",
    "half_up_2dp",
    "iso_year_week",
    "month_start",
    "ntz_micros",
    "ratio",
    "simulated_unit_price",
    "utc_date",
    "utc_hour",
    "week_start",
]
