"""Mixing documents to target weights over a tree of kinds, languages and sources.

The token budget runs down the tree. At each node it is divided among the children by weight, and
no child gets more than the tokens below it can supply in the allowed number of epochs. What one
child can't supply goes to its siblings first; only what all of them together can't use is missing
at the node above, where the same rule has already passed it on to that node's own siblings.

Each leaf then reads its documents in seeded epochs, every epoch in an order of its own, and takes
the prefix of that sequence that fits its tokens: some whole epochs, then the first documents of one
more. The place where the last epoch stops is found from token sums per slice of the order, so no
leaf is sorted as a whole, however many of the rows it holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import WORD, read_table

#: Slices of an epoch's order, and the bits of a place below the slice.
SLICE_BITS, PLACE_BITS = 14, 62
LEVELS = ("kind", "language", "origin")
#: Shares of kinds and languages; a value that isn't listed has the weight 1, as every source has.
TARGET = {"kind": {"long": 1.0, "short": 1.0}, "language": {"en": 3.0}}


def place_in_epoch(seed: int, epoch: Column) -> Column:
    """Where a document stands in the order of an epoch: 0 up to 2 to the power PLACE_BITS."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id"), 64 - PLACE_BITS)


def _weight(level: str, target: Mapping[str, Mapping[str, float]]) -> Column:
    weight = F.lit(1.0)
    for value, w in target.get(level, {}).items():
        weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
    return weight


def divide(children: DataFrame, parents: list[str], order: str) -> DataFrame:
    """Add ``tokens``: the parent's ``budget`` divided by ``weight``, each child within its ``supply``.

    With the children in order of supply per weight, those that can't fill their share come first.
    The level of a row is what a unit of weight gets if exactly the children before it are exhausted;
    it rises while that holds and falls afterwards, so its greatest value is the right one.
    """
    group = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    before = group.orderBy(F.col("supply") / F.col("weight"), order).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    rest = F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        children.withColumn("unit", (F.col("budget") - used) / rest)
        .withColumn("tokens", F.least("supply", F.col("weight") * F.max("unit").over(group)))
        .drop("unit", "budget")
    )


def leaf_budgets(supply: DataFrame, target: Mapping[str, Mapping[str, float]], total: float | None, max_epochs: int) -> DataFrame:
    """Tokens for each leaf of the tree. ``supply`` has the levels and the leaf's ``tokens`` in one epoch."""
    leaves = supply.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs))).drop("tokens")
    for level in LEVELS:  # a value with the weight 0 isn't in the mix, and its tokens supply no one
        leaves = leaves.where(_weight(level, target) > 0)
    if total is None:
        total = (leaves.agg(F.sum("supply")).first()[0] or 0.0) / max_epochs
    given = None
    for depth in range(1, len(LEVELS) + 1):
        path, parents = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply")).withColumn("weight", _weight(path[-1], target))
        nodes = nodes.join(given, parents) if parents else nodes.withColumn("budget", F.lit(float(total)))
        given = divide(nodes, parents, path[-1]).select(*path, F.col("tokens").alias("budget"))
    return given.withColumnRenamed("budget", "given")


def plan_leaves(docs: DataFrame, target, total: float | None, max_epochs: int, seed: int) -> DataFrame:
    """For each leaf: its whole epochs, and the last place that it takes of the epoch after them."""
    counted = save_table(docs.select("doc_id", *LEVELS, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")), "token-counts")
    supply = counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    given = leaf_budgets(supply, target, total, max_epochs)
    leaves = save_table(
        supply.join(given, list(LEVELS))
        .withColumn("given", F.round("given").cast("long"))
        .select(*LEVELS, F.floor(F.col("given") / F.col("tokens")).alias("epochs"), (F.col("given") % F.col("tokens")).alias("rest")),
        "leaf-budgets",
    )
    piece = F.shiftright("place", PLACE_BITS - SLICE_BITS)
    placed = counted.join(leaves, list(LEVELS)).withColumn("place", place_in_epoch(seed, F.col("epochs"))).withColumn("piece", piece)
    running = Window.partitionBy(*LEVELS).orderBy("piece")
    # The slice in which the leaf's tokens run out; slices before it are taken whole.
    last = (
        placed.groupBy(*LEVELS, "rest", "piece").agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.sum("tokens").over(running)).where("upto > rest")
        .groupBy(*LEVELS).agg(F.min(F.struct("piece", F.expr("rest - upto + tokens").alias("left"))).alias("last"))
        .select(*LEVELS, "last.piece", "last.left")
    )
    within = Window.partitionBy(*LEVELS, "piece").orderBy("place")  # of one slice, and equal places count together
    cut = (
        placed.join(last, [*LEVELS, "piece"])
        .withColumn("upto", F.sum("tokens").over(within)).where("upto <= left")
        .groupBy(*LEVELS).agg(F.max("place").alias("cut"))
    )
    start = F.shiftleft(F.col("piece").cast("long"), PLACE_BITS - SLICE_BITS) - 1
    return leaves.join(last.join(cut, list(LEVELS), "left").select(*LEVELS, F.coalesce("cut", start).alias("cut")), list(LEVELS)).select(*LEVELS, "epochs", "cut")


def mix(
    docs: DataFrame, target: Mapping[str, Mapping[str, float]] = TARGET, total: float | None = None, max_epochs: int = 4, seed: int = 11
) -> DataFrame:
    """The mixed documents: one row for each time that a document is taken.

    Returns ``(row, kind, language, origin, epoch)``: ``row`` has the document's columns as they are,
    whatever their names, and ``epoch`` counts from 0. ``total`` is the number of tokens to take, by
    default as many as the documents have. Tokens are words. Texts of 4,000 characters or more are of the kind
    ``long``. A null language or source is a value of its own, ``(none)``. Documents without a word
    come with whatever epoch reaches their place, and leaves without any word are left out. Rows that
    repeat a doc_id stand at one place and are taken together.
    """
    level = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("(none)"))
    kind = F.when(F.length("text") >= 4000, "long").otherwise("short")
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "text", kind.alias("kind"), level("lang").alias("language"), level("source").alias("origin"))
    leaves = save_table(plan_leaves(named, target, total, max_epochs, seed), "leaf-plan")
    taken = F.col("epochs") + (place_in_epoch(seed, F.col("epochs")) <= F.col("cut")).cast("long")
    return (
        named.join(leaves, list(LEVELS)).withColumn("taken", taken).where("taken > 0")
        .select("row", *LEVELS, F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("epoch"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed to the default weights, in as many tokens as it has."""
    words = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long")
    return mix(read_table(spark, folder, "documents")).select("row.doc_id", *LEVELS, "epoch", words.alias("n_tokens"))
