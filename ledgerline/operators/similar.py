"""Similar texts: all pairs within a few edits, found by the fragments that they must share.

Cut a text into one piece more than edits are allowed: at least one piece then stands unchanged in the other
text, moved by no more places than there are edits. Texts meet only over such a piece, so pairs without a common
fragment are never formed, and the edit distance of those that meet decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import int_div


def _key(size: Column, piece: Column, text: Column) -> Column:
    return F.struct(size.cast("int").alias("size"), piece.cast("int").alias("piece"), text.alias("text"))


def _bounds(size: Column, piece: Column, pieces: int) -> tuple[Column, Column]:
    """First character, counted from 0, and length of one of the near-equal pieces of a text."""
    begin = int_div(piece * size, F.lit(pieces))
    return begin, int_div((piece + 1) * size, F.lit(pieces)) - begin


def pairs_within_edits(texts: DataFrame, column: str, edits: int = 2) -> DataFrame:
    """``(text_a, text_b, edits)``: each pair of different texts at most ``edits`` edits apart, ``text_a`` first by code point.

    An edit inserts, deletes or replaces one character. NULL texts are left out and repeated ones count once. Short
    texts follow the same rule: their pieces may be empty and then meet all texts of about their length.
    """
    distinct = texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text")).distinct().withColumn("size", F.length("text"))
    pieces = F.sequence(F.lit(0), F.lit(edits))

    def cut(piece: Column) -> Column:
        begin, length = _bounds(F.col("size"), piece, edits + 1)
        return _key(F.col("size"), piece, F.substring(F.col("text"), begin.cast("int") + 1, length.cast("int")))

    def looked_up(size: Column, piece: Column) -> Column:
        """Where a piece of a text of ``size`` characters, no longer than this one, may stand in this one."""
        begin, length = _bounds(size, piece, edits + 1)
        first, last = F.greatest(begin - edits, F.lit(0)), F.least(begin + edits, F.col("size") - length)
        places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(places, lambda at: _key(size, piece, F.substring(F.col("text"), at.cast("int") + 1, length.cast("int"))))

    sizes = F.sequence(F.greatest(F.col("size") - edits, F.lit(0)), F.col("size"))
    probes = F.flatten(F.transform(sizes, lambda size: F.flatten(F.transform(pieces, lambda piece: looked_up(size, piece)))))
    shorter = distinct.select(F.col("text").alias("short"), F.explode(F.transform(pieces, cut)).alias("fragment"))
    longer = distinct.select(F.col("text").alias("long"), F.explode(F.array_distinct(probes)).alias("fragment"))
    met = shorter.join(longer, "fragment").where("short <> long").select(F.least("short", "long").alias("text_a"), F.greatest("short", "long").alias("text_b")).distinct()
    return met.withColumn("edits", F.levenshtein("text_a", "text_b", edits)).where("edits between 1 and " + str(edits))
