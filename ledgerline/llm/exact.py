"""Exact duplicates through an extendible-hash index, in Spark's own functions.

A text's hash leads to a slot of the directory, and the slot to a bucket: all hashes that begin with the same
bits. The directory starts with one bucket and doubles, a bit more at a time, until no bucket holds more rows
than it may. Copies of one text share a hash, so more bits can't part them; a bucket that stays overfull gets
overflow pages, and its rows are dealt over them. A page is what one task owns: it receives the texts of its
range of hashes, groups those of equal hash by their bytes, and passes on a short entry for each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import read_table

#: Rows of a bucket; more if the table is so large that the directory would outgrow ``SLOT_BITS``.
BUCKET_ROWS = 1024
#: The directory has at most two to this power slots of some 20 bytes each, so it is sent to every task.
SLOT_BITS = 20

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def directory(slots: DataFrame, bits: int, bucket_rows: int) -> DataFrame:
    """``(slot, bucket, pages)`` for every slot of ``(slot, size)``; slots are numbers of ``bits`` bits.

    A bucket is named by its depth and the bits that its hashes begin with. It has the least depth at which it
    isn't overfull, or else the full depth and as many pages as its rows need.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    begin = F.call_function("shiftright", F.col("slot"), F.lit(bits) - F.col("depth"))
    nested = slots.select("slot", "size", depths).withColumn("begin", begin)
    sizes = nested.groupBy("depth", "begin").agg(F.sum("size").alias("rows"))
    fitting = sizes.where((F.col("rows") <= bucket_rows) | (F.col("depth") == bits))
    least = F.min(F.struct("depth", "begin", "rows")).alias("bucket")
    return nested.drop("size").join(fitting, ["depth", "begin"]).groupBy("slot").agg(least).select(
        "slot", F.struct("bucket.depth", "bucket.begin").alias("bucket"), F.ceil(F.col("bucket.rows") / bucket_rows).cast("int").alias("pages")
    )


def text_entries(keyed: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(key, text_sha256, keep_id, group_size)`` of each different text of ``(doc_id, key, text)``.

    Texts are equal if their bytes are. The checksum only names the entry, so that the text itself need not go on.
    """
    rows = keyed.count()
    bits = min(SLOT_BITS, max(1, (2 * rows // bucket_rows).bit_length()))
    placed = keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - bits))
    slots = save_table(placed.groupBy("slot").agg(F.count("*").alias("size")), "slots")
    pages = save_table(directory(slots, bits, max(bucket_rows, rows >> (SLOT_BITS - 2))), "directory")
    owned = placed.join(F.broadcast(pages), "slot").withColumn("page", F.monotonically_increasing_id() % F.col("pages"))
    chains = (
        owned.repartition("bucket", "page").groupBy("bucket", "page", "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    )
    return chains.groupBy("key", F.sha2("text", 256).alias("text_sha256")).agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))


def exact_duplicates(docs: DataFrame, key_bits: int = 64, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` of every row of ``docs``.

    Of equal texts the row with the largest doc_id stays. A null text equals an empty one. Rows without a
    doc_id come last; a group of only such rows keeps one of them and has no keep_id. Rows repeated with
    their doc_id each give a row, and one of them is kept. An empty table gives no rows. Other columns aren't
    read. ``key_bits`` shortens the hash, which makes more texts share one but doesn't change the result.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = slim.select("doc_id", F.xxhash64("text").bitwiseAND(F.lit(-1 << (64 - key_bits))).alias("key"), "text")
    index = save_table(text_entries(keyed, bucket_rows), "text-index")
    rows = keyed.groupBy("doc_id", "key", F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("times"))
    return (
        rows.join(index, ["key", "text_sha256"]).withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"), "text_sha256")
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the documents table, and the document of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
