"""Near-duplicate documents by 64-bit fingerprints, found through a covering code.

Two fingerprints that differ in at most three bits differ in at most one bit of their lower
or of their upper half. On each half of 32 bits the anchors are the words of a code with
covering radius one: a perfect Hamming code on 31 bits, with the last bit free. A half lies
within one bit of some anchor, so a half at most one bit away lies within two bits of the same
anchor. Every distinct fingerprint is copied to all anchors within two bits of either half (17
at most), and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import read_table
from ledgerline.operators.graph import connected_components

#: Seed of the shingle hash.
SEED = 42
#: Members of one anchor that a task compares at a time; larger groups are dealt out in blocks.
BLOCK = 2048


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set when it is set in over half the hashes of the shingles; no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(of_batches, "doc_id long, fingerprint long")


def _anchors(half: Column) -> Column:
    """All anchors within two bits of a 32-bit half.

    The 31 lower bits are numbered from 1; the exclusive or of the numbers of the set bits is 0
    for a code word, and flipping the bit with that number leads to the nearest code word.
    """
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        syndrome = syndrome + F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))) % 2, k)
    bit = lambda number: F.when(number > 0, F.call_function("shiftleft", F.lit(1).cast("long"), number - 1)).otherwise(F.lit(0).cast("long"))
    nearest = half.bitwiseXOR(bit(syndrome))
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: (syndrome > 0) & (i < i.bitwiseXOR(syndrome)))
    return F.concat(
        F.array(nearest, nearest.bitwiseXOR(F.lit(1 << 31))),
        F.transform(pairs, lambda i: half.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(syndrome)))),
    )


def spanning_links(marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close fingerprints connect, one per fingerprint at most."""
    links, left = [], marks
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            mark = front.pop()
            close = np.bitwise_count((left ^ mark).view(np.uint64)) <= max_bits  # of signed numbers it counts absolute values
            if close.any():
                near = left[close]
                links += [(int(mark), int(x)) for x in near]
                front += list(near)
                left = left[~close]
    return links


def close_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(src, dst)`` between distinct fingerprints, enough to connect all that are at most ``max_bits`` apart.

    The fingerprints at one anchor are dealt out in blocks, and each pair of blocks is one unit of
    work, so no task holds more than two blocks however many fingerprints crowd around an anchor.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    upper = F.transform(_anchors(F.col("high")), lambda a: a + F.lit(1 << 32))
    copies = (
        marks.select("fingerprint", low.alias("low"), high.alias("high"))
        .select("fingerprint", F.explode(F.concat(_anchors(F.col("low")), upper)).alias("anchor"))
    )
    # Members are counted before anything is shuffled by anchor. Few anchors have more than one block.
    crowded = save_table(copies.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "crowded-anchors")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    units = (
        copies.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = [x for part in np.split(marks, cuts) for x in spanning_links(part, max_bits)]
            src, dst = zip(*found, strict=True) if found else ((), ())
            return pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        keys, marks = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        for batch in batches:  # sorted by unit; the last unit of a batch may go on in the next
            more = np.column_stack([batch[c].to_numpy().astype(np.int64) for c in ("anchor", "first", "second")])
            keys, marks = np.concatenate([keys, more]), np.concatenate([marks, batch["fingerprint"].to_numpy()])
            whole = (keys != keys[-1]).any(axis=1) if len(keys) else np.empty(0, bool)
            if whole.any():
                yield linked(keys[whole], marks[whole])
                keys, marks = keys[~whole], marks[~whole]
        if len(keys):
            yield linked(keys, marks)

    dealt = units.repartition("anchor", "first", "second").sortWithinPartitions("anchor", "first", "second")
    return dealt.mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. A null or empty text has the
    fingerprint zero and is linked like any other. Repeated rows each give a row. Columns other
    than doc_id and text are not read. Copies share a fingerprint and are compared once.
    """
    marked = save_table(fingerprints(docs, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = save_table(close_links(first.select("fingerprint"), max_bits), "fingerprint-links")
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    linked = save_table(first.join(groups, "fingerprint"), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    others = first.join(linked.select("fingerprint"), "fingerprint", "left_anti")
    named = others.select("fingerprint", F.col("first_id").alias("component_id")).unionByName(
        linked.join(least, "component").select("fingerprint", "component_id")
    )
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
