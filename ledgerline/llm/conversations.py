"""A prefix trie over conversations: what they share from their first turn on, and what sharing saves.

Conversations with the same turns are one sequence, with a weight and the list of conversations that end
there. A sequence that others go on from is no leaf. The nodes of the trie are the prefixes of all
sequences, each counted with the weights of the sequences that begin with it. A turn is represented by a
checksum and its size from the start, so texts move only once, when turns are put in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import save_table

ROOT = hashlib.sha256(b"").digest()
#: Conversation ids that share all but this many lower bits are joined to one text before they are hashed.
LIST_BITS = 10


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, mark, size)``: each conversation's start at place 0, then its turns from place 1.

    Turns are ordered by ``turn``, null first; turns of equal number by role and text. A null role or text
    counts as empty, and repeated rows are turns of their own. ``mark`` stands for role and text, ``size`` is
    the text's length in UTF-8 bytes. Rows without a conv_id belong to no conversation and are left out.
    """
    known = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    mark = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(" "), "role", "text"), 256))
    turn = F.struct(F.row_number().over(order).alias("place"), mark.alias("mark"), F.octet_length("text").cast("long").alias("size"))
    start = F.struct(F.lit(0).alias("place"), F.lit(None).cast("binary").alias("mark"), F.lit(0).cast("long").alias("size"))
    both = F.when(F.col("turn.place") == 1, F.array(start, F.col("turn"))).otherwise(F.array("turn"))
    return known.select("conv_id", turn.alias("turn")).select("conv_id", F.explode(both).alias("t")).select("conv_id", "t.*")


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, size, last)``: each conversation's prefixes, named by a running checksum."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, node, depth = None, ROOT, 0
        for batch in batches:  # sorted by conversation and place; a conversation may go on in the next batch
            depths, nodes, parents = [], [], []
            for conv_id, mark in zip(batch["conv_id"].to_pylist(), batch["mark"].to_pylist(), strict=True):
                if conv_id != conv:
                    conv, parent, node, depth = conv_id, None, ROOT, 0
                else:
                    parent, node, depth = node, hashlib.sha256(node + mark).digest(), depth + 1
                depths.append(depth)
                nodes.append(node)
                parents.append(parent)
            yield pa.record_batch(
                [batch["conv_id"], pa.array(depths, pa.int32()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch["size"], batch["last"]],
                ["conv_id", "depth", "node", "parent", "size", "last"],
            )

    place = Window.partitionBy("conv_id").orderBy("place")
    dealt = turns.withColumn("last", F.lead("place").over(place).isNull())
    return dealt.select("conv_id", "mark", "size", "last").mapInArrow(
        of_batches, "conv_id long, depth int, node binary, parent binary, size long, last boolean"
    )


def end_lists(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: checksum of the ascending, comma-joined ids of the conversations that end at a node.

    Ids are joined in pieces of bounded length, and one task reads the pieces of a node one after the other.
    """
    piece = F.shiftright("conv_id", LIST_BITS)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", piece.alias("piece")).agg(joined.alias("ids"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if name == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield as_rows(done)
        yield as_rows([(node, digest.hexdigest())] if digest else [])

    def as_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(of_batches, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over conversations whose turns come as from ``numbered_turns``.

    A node is named by ``conv_id``, the smallest of the conversations that begin with it, and its ``depth``.
    ``n_convs`` counts these conversations, ``n_children`` the nodes one turn further, ``n_leaves`` the
    nodes without children below it (itself included). ``saved_tokens`` is what its subtree saves when every
    turn is kept once: the size of a node's last text for each conversation beyond the first. ``ends_sha256``
    lists the conversations that end at the node. A conversation without turns ends at the root. Turns are
    taken by place, which need not be gapless. Without any conversation there is no row.
    """
    paths = save_table(prefixes(turns), "conversation-prefixes")
    whole = paths.where("last")
    ends = end_lists(whole.select("conv_id", "node"))
    sequences = whole.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    inner = paths.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    weights = save_table(sequences.select("conv_id", "weight").join(leaves, "conv_id", "left"), "conversation-sequences")
    weighted = paths.join(weights, "conv_id")
    nodes = save_table(
        weighted.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("size").alias("size"),
            F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("leaf_id"),
        ),
        "conversation-nodes",
    )
    # Each node's saving is entered once, on the way to its first leaf, and added up from the leaves to the root.
    own = nodes.select(F.col("leaf_id").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = (
        weighted.where("leaf").select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
        .withColumn("below", F.sum(F.coalesce("saved", F.lit(0))).over(upwards)).groupBy("node").agg(F.sum("below").alias("saved_tokens"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(saved, "node").join(children, "node", "left").join(ends, "node", "left").join(above, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(ROOT.hex())).alias("ends_sha256"),
        )
    )
