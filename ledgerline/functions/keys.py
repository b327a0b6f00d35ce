"""Stable hash keys for hubs, links and dimension surrogates.

A key is SHA-256 over its parts; each part is prefixed with its length and NULL has its own
marker, so ``('a', NULL, 'b')`` and ``('a', 'b', NULL)`` cannot collide. The value depends on
the business key alone and is equal across loads and engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def hash_key(*cols: Column | str) -> Column:
    parts = [_part(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def ts_text(c: Column | str) -> Column:
    """Canonical text of a timestamp without time zone for use in a key.

    The exact microseconds since 1970-01-01 as decimal digits: no session zone or format
    pattern can change it.
    """
    from ledgerline.functions.dates import ntz_epoch_micros

    c = F.col(c) if isinstance(c, str) else c
    return ntz_epoch_micros(c).cast("string")
