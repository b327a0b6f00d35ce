"""Exact arithmetic for reported numbers.

Rounded means and shares feed later comparisons, so a last-digit error changes which rows
a report keeps. Means and ratios are therefore computed from exact sums and counts with
integer division, never through a floating-point or pre-rounded intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (``a div b``)."""
    return F.call_function("div", a, b)


def half_up_mean(total: Column, n: Column, scale: int = 2) -> Column:
    """``total / n`` rounded half up (away from zero) to ``scale`` places, as a decimal.

    ``total`` is an exact decimal sum with ``scale`` places and ``n`` a count; the quotient is
    formed in units of ``10**-scale`` with ``(2|t| + n) div 2n``, so no intermediate rounding
    can shift the last digit. NULL when ``n`` is 0 or ``total`` is NULL.
    """
    units = (total * F.lit(10**scale)).cast(DecimalType(38, 0))
    n_dec = n.cast(DecimalType(38, 0))
    magnitude = int_div(F.abs(units) * 2 + n_dec, n_dec * 2)
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    exact = signed.cast(DecimalType(38, 0)) / F.lit(10**scale).cast(DecimalType(38, 0))
    return F.when(n > 0, exact.cast(DecimalType(18, scale)))


def half_up_ratio(part: Column, whole: Column, scale: int = 2) -> Column:
    """Ratio of two non-negative counts rounded half up to ``scale`` places, as a double.

    NULL when ``whole`` is 0 or NULL; the ratio may exceed 1.
    """
    factor = 10**scale
    units = int_div(part.cast("long") * (2 * factor) + whole, whole * 2)
    return F.when(whole > 0, units.cast("double") / F.lit(float(factor)))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds for timestamps without time zone.

    Subtracting two such timestamps gives a day-to-second interval with no zone involved;
    its fields are summed exactly (seconds carry the fraction), so the result is the same
    whatever the session time zone and across daylight-saving changes.
    """
    diff = end - start
    days = F.extract(F.lit("DAY"), diff).cast("long")
    hours = F.extract(F.lit("HOUR"), diff).cast("long")
    minutes = F.extract(F.lit("MINUTE"), diff).cast("long")
    seconds = F.extract(F.lit("SECOND"), diff)
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double, negative when end precedes start; no time zone."""
    return micros_between(start, end).cast("double") / F.lit(3.6e9)
