"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Unicode aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold_name(c: Column) -> Column:
    """Case- and blank-insensitive form of a name: stripped and lower-cased by Unicode rules."""
    return F.lower(strip_ws(c))
