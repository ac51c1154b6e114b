"""Column expressions: ratios, exact rounding, calendar buckets, prices.

Everything here returns a ``Column`` made of Spark built-ins, so it stays
inside whole-stage code generation and never depends on the session time
zone or ANSI mode.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First day of the calendar: date_id 1.
CALENDAR_START = dt.date(2015, 1, 1)

# Last day that a date can hold wherever results are read.
LAST_DATE = dt.date(9999, 12, 31)

# Price uplift per step of (product_id mod 5): 1.00, 1.05, 1.10, 1.15, 1.20.
PRICE_STEP = Decimal("0.05")
PRICE_STEPS = 5

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL side."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def half_up_2dp(numerator: Column | str, denominator: Column | str, precision: int = 10) -> Column:
    """``round(n / d, 2)`` rounding half away from zero, computed exactly.

    For non-negative integers n and d the hundredths are
    ``(200 n + d) div (2 d)``, an integer division with no floating point, so
    1.005 rounds to 1.01 exactly as decimal arithmetic does.  NULL when d is 0.
    """
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    x = n * F.lit(200) + d
    y = d * F.lit(2)
    # x - (x mod y) is a multiple of y, so this decimal division is exact.
    hundredths = ((x - F.pmod(x, y)) / y).cast("decimal(30,0)")
    value = hundredths.cast("decimal(32,2)") / F.lit(100)
    return F.when(d > 0, value).cast(f"decimal({precision},2)")


def synthetic_date(order_number: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """Day ``order_number`` of the calendar; NULL for a number that no date can stand for."""
    number = _col(order_number)
    return F.when(number <= (LAST_DATE - start).days + 1, F.date_add(F.lit(start), (number - F.lit(1)).cast("int")))


def week_start(date_col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(date_col), "week")


def month_start(date_col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date_col), "month")


def iso_year_week(date_col: Column | str) -> Column:
    """ISO-8601 week label ``IYYY-IW``: 2016-01-01 gives ``2015-53``."""
    d = _col(date_col)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def dow_sunday_zero(date_or_ntz: Column | str) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_col(date_or_ntz)) - F.lit(1)


def simulated_unit_price(base_price: Column | str, product_id: Column | str) -> Column:
    """Department base price x (1 + (product_id mod 5) x 0.05), exact to 4 places.

    A 2-place price times a 2-place factor has at most 4 places, so the cast
    to DECIMAL(18,4) never rounds.
    """
    step = (_col(product_id) % F.lit(PRICE_STEPS)).cast("decimal(2,0)")
    factor = F.lit(Decimal("1.00")) + step * F.lit(PRICE_STEP)
    return (_col(base_price) * factor).cast("decimal(18,4)")


def ntz_micros(ntz_col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (TIMESTAMP_NTZ) value, read as UTC."""
    # A text literal cast to TIMESTAMP_NTZ is wall-clock time in every session
    # time zone (a Python datetime literal would pass through the zone).
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ntz_col).cast("timestamp_ntz"))


def utc_date(instant_col: Column | str) -> Column:
    """UTC calendar date of an instant (TIMESTAMP), independent of the session zone."""
    micros = F.unix_micros(_col(instant_col))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(instant_col: Column | str) -> Column:
    """An instant truncated to its UTC hour, still a TIMESTAMP."""
    micros = F.unix_micros(_col(instant_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global ``agg``) to every row of ``df``.

    The one-row side is a global aggregate, which always has exactly one
    row, so it is broadcast, and ``df`` keeps its number of rows.
    """
    key = "_one_row"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
        .drop(key)
    )
