"""Day numbers and ages.

Birth dates arrive as signed days since 1970-01-01. They are turned into dates without any
time zone (``date_from_unix_date``), so a birthday never moves with the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numeric import int_div

EPOCH = dt.date(1970, 1, 1)
DEFAULT_AS_OF = dt.date(2023, 3, 1)


def ntz_literal(moment: dt.datetime | str):
    """A timestamp-without-time-zone literal, built from text so no zone is applied."""
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else moment
    return F.lit(text).cast("timestamp_ntz")


def ntz_midnight(ts: Column) -> Column:
    """Start of the calendar day of a timestamp without time zone."""
    return ts.cast("date").cast("timestamp_ntz")


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone, zone-free."""
    from ledgerline.functions.numeric import micros_between

    return micros_between(ntz_literal("1970-01-01 00:00:00"), ts)


def ntz_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp without time zone, the same in every session zone."""
    from ledgerline.functions.numeric import int_div, micros_between

    return int_div(micros_between(ntz_midnight(ts), ts), F.lit(3_600_000_000)).cast("int")


def ntz_hour_start(ts: Column) -> Column:
    """Start of the hour of a timestamp without time zone."""
    return ntz_midnight(ts) + F.make_dt_interval(F.lit(0), ntz_hour(ts))


def month_label(ts: Column | str) -> Column:
    """Text of a timestamp's month, by which tables are partitioned; rows without a time have a label of their own."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("undated"))


def day_number(day: dt.date | str) -> int:
    """Days since 1970-01-01 of a date or ISO date string."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - EPOCH).days


def epoch_days_to_date(days: Column) -> Column:
    """Signed day number to a proleptic Gregorian date; NULL stays NULL."""
    return F.date_from_unix_date(days.try_cast("int"))


def days_lived(days: Column, as_of: dt.date | str = DEFAULT_AS_OF) -> Column:
    """Days from a birth day number to ``as_of``."""
    return F.lit(day_number(as_of)).cast("long") - days


def age_years(days: Column, as_of: dt.date | str = DEFAULT_AS_OF) -> Column:
    """Days from birth to ``as_of`` divided by 365.25, as a double (not calendar age)."""
    return days_lived(days, as_of).cast("double") / F.lit(365.25)


def truncated_age(days: Column, as_of: dt.date | str = DEFAULT_AS_OF) -> Column:
    """Whole years at 365.25 days a year, truncated toward zero, computed in integers."""
    return int_div(days_lived(days, as_of) * 4, F.lit(1461)).cast("int")


def truncated_mean_age(total_days: Column, n: Column) -> Column:
    """Mean of ``days/365.25`` over ``n`` rows from the exact day total, truncated toward zero."""
    return F.when(n > 0, int_div(total_days.cast("decimal(38,0)") * 4, n.cast("decimal(38,0)") * 1461).cast("int"))
