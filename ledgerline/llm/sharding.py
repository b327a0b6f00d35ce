"""A uniform shuffle into shards whose sizes are exact.

The files that hold the rows are the blocks. A communication matrix says how many rows of each block go to
each shard. Its rows add up to the blocks' sizes and its columns to the shards' sizes, and it is drawn with
the probabilities that a uniform shuffle would give it, which are hypergeometric. Each block is permuted
and dealt out by its row of the matrix; each shard is permuted again. Both permutations are functions of a
row's number, so a row knows its shard and slot where it is read, and moves only once.

The matrix is drawn from the top down: a set of blocks with its counts for all shards is halved, and
the counts of the first half are drawn given its size. Every draw depends on the seed and on its place in
the tree alone, so a task that runs again draws the same counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.functions.numeric import int_div
from ledgerline.llm.common import read_table

SHARDS = 24


def uniform(*parts) -> Column:
    """A number from 0 up to 1 that depends on its arguments alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked``: the quantile ``u``.

    The weight of each count follows from that of the count before. Counts over twelve standard deviations
    from the mean have a chance below the precision of a double and are left out.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1))) * (total - drawn) / F.greatest(total - 1, F.lit(1)))
    least = F.greatest(F.lit(0).cast("long"), drawn + marked - total, F.floor(mean - 12 * spread - 12))
    most = F.least(drawn, marked, F.ceil(mean + 12 * spread + 12))
    state = lambda weight, upto, count: F.struct(weight.alias("weight"), upto.alias("upto"), count.alias("count"))
    grown = lambda s, k: s["weight"] * ((marked - k + 1) * (drawn - k + 1)).cast("double") / (k * (total - marked - drawn + k)).cast("double")
    after = F.when(least < most, F.sequence(least + 1, most)).otherwise(F.array().cast("array<bigint>"))
    first = state(F.lit(1.0), F.lit(1.0), least)
    whole = F.aggregate(after, first, lambda s, k: state(grown(s, k), s["upto"] + grown(s, k), k), lambda s: s["upto"])

    def step(s: Column, k: Column) -> Column:
        return F.when(s["upto"] >= u * s["goal"], s).otherwise(F.struct(grown(s, k).alias("weight"), (s["upto"] + grown(s, k)).alias("upto"), k.alias("count"), s["goal"].alias("goal")))

    begin = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("upto"), least.alias("count"), whole.alias("goal"))
    return F.aggregate(after, begin, step, lambda s: s["count"])


def split_counts(counts: Column, drawn: Column, seed: Column) -> Column:
    """``counts`` of rows for each shard; those of ``drawn`` rows taken from them at random."""
    add = lambda a, b: a + b
    begin = F.struct(
        F.aggregate(counts, F.lit(0).cast("long"), add).alias("total"), drawn.alias("drawn"), F.array().cast("array<bigint>").alias("got")
    )

    def step(s: Column, marked: Column) -> Column:
        count = hypergeometric(s["total"], marked, s["drawn"], uniform(seed, F.size(s["got"])))
        bound = F.transform(F.array(count), lambda n: F.struct((s["total"] - marked).alias("total"), (s["drawn"] - n).alias("drawn"), F.concat(s["got"], F.array(n)).alias("got")))
        return bound[0]  # the count is drawn once and used twice

    return F.aggregate(counts, begin, step, lambda s: s["got"])


def communication_matrix(blocks: DataFrame, sizes: list[int], levels: int, seed: int) -> DataFrame:
    """``(block, counts)`` for ``blocks`` of ``(block, size)``; blocks are numbered below 2 to the power ``levels``."""
    spark = blocks.sparkSession
    nodes = spark.range(1).select(F.col("id").alias("node"), F.array(*[F.lit(n).cast("long") for n in sizes]).alias("counts"))
    for level in reversed(range(levels)):
        first = (
            blocks.groupBy(F.shiftright("block", level).alias("half")).agg(F.sum("size").alias("drawn"))
            .where("half % 2 = 0").select(F.shiftright("half", 1).alias("node"), "drawn")
        )
        got = split_counts(F.col("counts"), F.col("drawn"), F.xxhash64(F.lit(seed), F.lit(level), "node"))
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("got").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("counts", "got", lambda a, b: a - b).alias("counts")),
        )
        nodes = save_table(nodes.join(first, "node", "left").fillna(0, ["drawn"]).withColumn("got", got), "matrix").select(F.explode(halves).alias("n")).select("n.*")
    return nodes.select(F.col("node").alias("block"), "counts")


def permuted(number: Column, size: Column, *seed: Column) -> Column:
    """Place of each number below ``size`` in a random order of them that depends on the seeds alone.

    Numbers are laid out in a rectangle of at least ``size`` fields. Its rows and columns are shifted in turn by
    hashes of each other, which moves every number to a field of its own; those that leave the range move on.
    """
    rows = F.ceil(F.sqrt(size.cast("double")))
    cols = F.ceil(size / rows)

    def moved(place: Column) -> Column:
        def shifted(s: Column, turn: Column) -> Column:
            row = F.when(turn % 2 == 0, F.pmod(s["row"] + F.pmod(F.xxhash64(*seed, turn, s["col"]), rows), rows)).otherwise(s["row"])
            col = F.when(turn % 2 == 1, F.pmod(s["col"] + F.pmod(F.xxhash64(*seed, turn, s["row"]), cols), cols)).otherwise(s["col"])
            return F.struct(row.alias("row"), col.alias("col"))

        begin = F.struct(int_div(place, cols).alias("row"), (place % cols).alias("col"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(7)), begin, shifted, lambda s: s["row"] * cols + s["col"])

    # Fewer than ``rows`` fields lie beyond the range, so no number meets 40 of them one after the other.
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), moved(number), lambda place, _: F.when(place >= size, moved(place)).otherwise(place))


def located(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(row, file, number)``, every row with its file and its number there, and ``(block, file, size)``.

    Files that hold just these rows are used as they are; any other table is written to files first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")]
    by_name = F.row_number().over(Window.orderBy("file")).cast("long") - 1  # one row per file
    try:
        placed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), *place)
    except AnalysisException:  # computed rows
        return located(save_table(rows, "rows-to-shuffle"))
    size, n = F.count("*"), F.col("number").cast("decimal(38,0)")
    gapless = (F.max("number") + 1 == size) & (2 * F.sum(n) == size * (size - 1))
    files = save_table(placed.groupBy("file").agg(size.alias("size"), gapless.alias("gapless")).withColumn("block", by_name), "shuffled-files")
    if files.where("not gapless").isEmpty():
        return placed, files.drop("gapless")
    return located(save_table(rows, "rows-to-shuffle"))


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 5, piece_rows: int = 2048) -> DataFrame:
    """``(row, shard, slot)``: every row, in a random shard and at a random place of it.

    ``row`` has the columns of ``rows`` as they are, whatever their names or values. Shard sizes differ by one row
    at most, and the slots of a shard run from 0 without a gap. Repeated rows are shuffled like others. An empty
    table gives no rows. The same files give the same shards. A task gets pieces of ``piece_rows`` slots, in order.
    """
    placed, files = located(rows)
    found = files.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    levels, total = (max(found[0], 1) - 1).bit_length(), found[1]
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = save_table(communication_matrix(files.select("block", "size"), sizes, levels, seed), "matrix")

    earlier = lambda part, order: F.coalesce(F.sum("count").over(Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = matrix.select("block", F.posexplode("counts").alias("shard", "count"))
    cell = F.struct("shard", earlier("block", "shard").alias("begin"), F.col("count"), earlier("shard", "block").alias("before"))
    dealt = cells.select("block", cell.alias("cell")).groupBy("block").agg(F.collect_list("cell").alias("cells")).join(files, "block")

    number = permuted(F.col("number"), F.col("size"), F.lit(seed), F.col("block"))
    own = F.filter("cells", lambda c: (c["begin"] <= F.col("number")) & (F.col("number") < c["begin"] + c["count"]))[0]
    size = F.element_at(F.array(*[F.lit(n).cast("long") for n in sizes]), F.col("shard") + 1)
    slot = permuted(F.col("cell.before") + F.col("number") - F.col("cell.begin"), size, F.lit(seed + 1), F.col("shard"))
    moved = (
        placed.join(dealt, "file").withColumn("number", number)
        .withColumn("cell", own).withColumn("shard", F.col("cell.shard")).select("row", "shard", slot.alias("slot"))
    )
    return moved.repartition("shard", int_div(F.col("slot"), F.lit(piece_rows))).sortWithinPartitions("shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; shards have equally many rows.

    Whole documents are shuffled and written; size and checksum are those of the rows in the shards.
    """
    shards = save_table(shuffle_into_shards(read_table(spark, folder, "documents")), "document-shards")
    text = F.coalesce("row.text", F.lit(""))
    return shards.select(
        "row.doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
