"""Parsing of raw price text delivered with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# A plain decimal after trimming and reading commas as points: digits, then at most one
# point followed by one or two digits.
UNSIGNED_PRICE = r"^[0-9]+(\.[0-9]{1,2})?\z"
SIGNED_PRICE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


# White space removed around a price: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_white_space(raw: Column) -> Column:
    return F.trim(raw, F.lit(WHITE_SPACE))


def _normalised(raw: Column) -> Column:
    return F.translate(trim_white_space(raw), ",", ".")


def parse_price(raw: Column | str, signed: bool = False) -> Column:
    """Raw price text to ``decimal(18,2)``; anything that is not a plain decimal is NULL.

    Surrounding white space is removed and every comma is read as a decimal point, so
    ``' 123,45 '`` is 123.45 while ``'n/a'``, ``'-'``, ``''``, ``'1 234,50'`` and ``'12,50,0'``
    are NULL. Parsing is by text alone and does not depend on locale or session settings.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = _normalised(raw)
    pattern = SIGNED_PRICE if signed else UNSIGNED_PRICE
    return F.when(text.rlike(pattern), text.try_cast(MONEY))


def price_format(raw: Column | str) -> Column:
    """Classify raw price text; the first matching class wins."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = trim_white_space(raw)

    def shape(c: Column) -> Column:
        return (
            F.when(c.rlike(r"^[0-9]+,[0-9]{1,2}\z"), F.lit("comma"))
            .when(c.rlike(r"^[0-9]+\.[0-9]{1,2}\z"), F.lit("point"))
            .when(c.rlike(r"^[0-9]+\z"), F.lit("integer"))
        )

    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(shape(raw).isNotNull(), shape(raw))
        .when(shape(trimmed).isNotNull(), F.lit("padded"))
        .otherwise(F.lit("unparseable"))
    )
