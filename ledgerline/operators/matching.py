"""One-to-one matching by rank: the pairs that a pass from the best pair to the worst would choose.

A pair that is the best of both its ends is chosen whatever the others do. Each round takes all such pairs at
once and drops the pairs that share an end with them, so the table shrinks quickly and no single pass over all
pairs in order is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import save_table


def match_one_to_one(pairs: DataFrame, left: str, right: str, rank: list) -> DataFrame:
    """The rows of ``pairs`` that no better row in the result shares ``left`` or ``right`` with.

    ``rank`` orders the rows, least first; together with the two ends it must tell any two rows apart. Every
    row left out shares an end with a chosen one, so none could be added.
    """
    remaining = save_table(pairs.withColumn("_rank", F.struct(*rank, F.col(left), F.col(right))), "pairs-to-match")
    chosen = [remaining.limit(0)]
    while not remaining.isEmpty():
        best = [F.min("_rank").over(Window.partitionBy(end)) == F.col("_rank") for end in (left, right)]
        marked = save_table(remaining.withColumn("_best", best[0] & best[1]), "ranked-pairs")
        taken = marked.where("_best").drop("_best")
        chosen.append(taken)
        others = marked.where("not _best").drop("_best")
        remaining = save_table(others.join(taken.select(left), left, "left_anti").join(taken.select(right), right, "left_anti").select(*taken.columns), "pairs-to-match")
    return reduce(DataFrame.unionByName, chosen).drop("_rank")
