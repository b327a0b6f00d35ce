"""Connected components of an undirected graph given as an edge DataFrame.

Randomised contraction: in every round each node moves to the node of its closed
neighbourhood that comes first in a seeded hash order, and the edges are rewritten between
the nodes moved to. A constant fraction of the nodes disappears in each round whatever the
shape of the graph, so a chain of a million nodes takes some twenty rounds, and the work of
all rounds together is a small multiple of the first. The moves are then composed from the
last round back.

Every round is an aggregation (combined before its shuffle, so a hub is not gathered in one
task) and two joins. Its two tables are written to the session's shared folder, which keeps
lineage short and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import save_table


def _ranked(node: str, round_no: int) -> Column:
    """A node with its place in the hash order of one round."""
    return F.struct(F.xxhash64(F.lit(round_no), node).alias("place"), F.col(node).alias("node"))


def contract(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Moves ``(node, moved)`` of each round until no edge is left, and the nodes of self-edges."""
    found = save_table(edges.distinct(), "edges")
    alone = found.where("a = b").select(F.col("a").alias("node"))
    found = found.where("a <> b")
    moves: list[DataFrame] = []
    while not found.isEmpty():
        n = len(moves)
        ends = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        first = found.select(ends.alias("e")).select("e.a", "e.b").groupBy("a").agg(F.min(_ranked("b", n)).alias("other"))
        moved = save_table(
            first.select(F.col("a").alias("node"), F.least("other", _ranked("a", n))["node"].alias("moved")), "moves"
        )
        moves.append(moved)
        left = moved.select(F.col("node").alias("a"), F.col("moved").alias("to_a"))
        right = moved.select(F.col("node").alias("b"), F.col("moved").alias("to_b"))
        found = save_table(
            found.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "edges",
        )
    return moves, alone


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the least node id.

    Node ids may be of any type that orders and hashes (numbers, strings, structs); both columns
    must share it. Edges with a NULL end are ignored; a self-edge makes a one-node component.
    """
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    moves, alone = contract(known)
    if not moves:
        return alone.select("node", F.col("node").alias("component"))
    final = moves[-1]
    for moved in reversed(moves[:-1]):
        later = final.select(F.col("node").alias("moved"), F.col("moved").alias("end"))
        final = moved.join(later, "moved", "left").select("node", F.coalesce("end", "moved").alias("moved"))
    final = save_table(
        final.unionByName(alone.join(final.select("node"), "node", "left_anti").select("node", F.col("node").alias("moved"))),
        "components",
    )
    least = final.groupBy("moved").agg(F.min("node").alias("component"))
    return final.join(least, "moved").select("node", "component")
