"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary text.

Both models predict a character from the start of its word, or from the six characters before it in a long
word. What word came before says nothing and would only spread the counts. The models share their backoff: how much a context leaves
to it comes from the counts of both classes together, and so does the distribution it leads to, by how many
contexts a continuation completes. An expression too rare to be counted in a class is thus judged alike by
both and says little, and a rare spelling of a known expression is judged by the parts it shares.

Each word gets the difference of its two log-likelihoods. A logistic function of the most toxic words, of how
densely such words stand, and of the difference per character of the whole text turns them into a score.

Counts are gathered from every labelled text by Spark. What a task needs for scoring is one number per
character sequence, folded into a table of fixed size, so scoring is one pass over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import held_out, read_table

ORDER = 7
#: What each count of a class gives up to the backoff; sequences seen no more often say nothing.
DISCOUNT = 4.0
TABLE_BITS = 22
#: Bits of the map that tells most documents without a label, two to this power: 16 MB at any number of labels.
MAP_BITS = 27
#: Bytes of text turned into sequences at a time.
CHUNK = 4 << 20
#: Names of a text's measures; the last is constant.
MEASURES = ("most_toxic_share", "most_toxic_three", "most_toxic", "density", "per_character", "constant")
#: Log-likelihood ratio from which a word adds to the density.
TELLING = 2.0
_LAST = np.array([(1 << 8 * n) - 1 for n in range(ORDER + 1)], np.uint64)
_TO_BLANK = bytes.maketrans(bytes(i for i in range(128) if not chr(i).isalpha()), b" " * sum(not chr(i).isalpha() for i in range(128)))


def letters(text: str | None) -> bytes:
    """Lower-case words of a text, with one blank before, between and after them."""
    return b" " + b" ".join((text or "").lower().encode("utf-8", "replace").translate(_TO_BLANK).split()) + b" "


def sequences(data: bytes) -> np.ndarray:
    """For each place the part of its word up to there, the blank before the word included, as one number.

    It has the last ORDER bytes at most, and the last byte is the lowest.
    """
    codes = np.ndarray(len(data), ">u8", b" " * 7 + data, 0, (1,)).astype(np.uint64)
    places = np.arange(len(data))
    blanks = np.maximum.accumulate(np.where(np.frombuffer(data, np.uint8) == 32, places, -1))
    before = np.r_[-1, blanks][: len(data)]
    return codes & _LAST[np.minimum(places + 1 - before, ORDER)]


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class ToxicityModel:
    """What a sequence adds to the log-likelihood ratio, and the weights of a text's measures."""

    ratios: np.ndarray
    weights: np.ndarray

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """One row of MEASURES for each text; a text without words has only the constant."""
        data = b"".join(texts)
        each = np.empty(len(data), np.float32)
        for at in range(0, len(data), CHUNK):
            each[at : at + CHUNK] = self.ratios[slots(sequences(data[max(0, at - 7) : at + CHUNK]))[min(at, 7) :]]
        blank = np.frombuffer(data, np.uint8) == 32
        found, at = np.zeros((len(texts), len(MEASURES))), 0
        found[:, -1] = 1
        for row, text in enumerate(texts):
            part, ends = each[at : at + len(text)], np.flatnonzero(blank[at : at + len(text)])
            at += len(text)
            if len(text) > 2:
                # A word's ratio covers its letters and the blank that ends it.
                words = np.sort(np.add.reduceat(part, ends[:-1] + 1, dtype=np.float64))
                density = np.maximum(words - TELLING, 0).sum() / (len(words) + 20) ** 0.5
                found[row, :-1] = words[-max(1, len(words) // 40) :].mean(), words[-3:].sum() / 3, words[-1], density, words.sum() / len(text)
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.weights, -30, 30)))


def batches_of_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Position and normalised texts of runs of rows that hold about CHUNK bytes together."""
    start, texts, size = 0, [], 0
    for row, text in enumerate(batch["text"]):
        texts.append(letters(text.as_py()))
        size += len(texts[-1])
        if size >= CHUNK:
            yield start, texts
            start, texts, size = row + 1, [], 0
    if texts:
        yield start, texts


def sequence_counts(labelled: DataFrame) -> DataFrame:
    """``(code, slot, toxic, ordinary)``: how often each sequence occurs in the texts of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for start, texts in batches_of_texts(batch):
                for label in (0, 1):
                    data = b"".join(t for t, x in zip(texts, toxic[start : start + len(texts)], strict=True) if x == label)
                    codes, n = np.unique(sequences(data), return_counts=True)
                    none = np.zeros(len(n), np.int64)
                    columns = [codes.astype(np.int64), slots(codes).astype(np.int64), n if label else none, none if label else n]
                    yield pa.record_batch([pa.array(c) for c in columns], ["code", "slot", "toxic", "ordinary"])

    found = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "code long, slot long, toxic long, ordinary long")
    return found.groupBy("code", "slot").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def likelihood_ratios(counts: DataFrame) -> np.ndarray:
    """The table of log-likelihood ratios, one number per slot.

    Sequences that share a slot are averaged by how often they occur. Those that say nothing are left out, so
    the many rare ones of a large corpus don't dilute the others.
    """
    context, ending = F.shiftrightunsigned("code", 8), F.col("code").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    both = counts.withColumn("context", context).withColumn("ending", ending)
    over = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    pooled = F.col("toxic") + F.col("ordinary")
    # Characters that a context leaves to the backoff: the discounts of its pooled counts.
    of_context = both.groupBy("context").agg(
        F.sum(over("toxic")).alias("all_toxic"), F.sum(over("ordinary")).alias("all_ordinary"),
        (F.sum(F.least(pooled, F.lit(DISCOUNT))) / F.sum(pooled)).alias("left"),
    )
    of_ending = both.groupBy("ending").agg(F.count("*").alias("begun"))
    of_stem = of_ending.groupBy(F.shiftrightunsigned("ending", 8).alias("stem")).agg(F.sum("begun").alias("all_begun"))
    shared = of_ending.withColumn("stem", F.shiftrightunsigned("ending", 8)).join(of_stem, "stem").select("ending", (F.col("begun") / F.col("all_begun")).alias("shared"))

    def chance(c: str):
        # A context that a class has no counts for is left to the backoff whole, so its chances add up to one as well.
        own = F.when(F.col(f"all_{c}") > 0, over(c) / F.col(f"all_{c}")).otherwise(F.col("shared"))
        return (1 - F.col("left")) * own + F.col("left") * F.col("shared")

    ratio = F.log(chance("toxic") / chance("ordinary"))
    telling = both.join(of_context, "context").join(shared, "ending").select("slot", pooled.alias("n"), ratio.alias("ratio")).where("ratio <> 0")
    table = telling.groupBy("slot").agg((F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).cast("float").alias("ratio"))
    rows = table.toArrow()  # at most one row per slot
    ratios = np.zeros(1 << TABLE_BITS, np.float32)
    ratios[rows["slot"].to_numpy()] = rows["ratio"].to_numpy()
    return ratios


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 2e-5, steps: int = 30) -> np.ndarray:
    """Newton's method for a logistic regression whose last column is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * len(y) * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * len(y) * np.eye(len(w)), slope)
    return w


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, text, toxic)`` of the documents in ``known``, which has doc_id and toxic.

    A bit for each labelled id, at the place its hash gives, is sent to every task. Documents without a bit stay
    where they are, and only the others move to their labels.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MAP_BITS)
    bits = known.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits"))
    words, rows = np.zeros(1 << MAP_BITS - 5, np.uint32), bits.toArrow()  # four million words at most
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1)

    return docs.select("doc_id", "text").where("doc_id is not null").where(marked(place)).join(known, "doc_id")


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold.

    Three folds of the other four give the counts, all their texts included. The weights of the measures
    are fitted on the fourth, on a sample of about ``most_rows`` of its rows chosen by a hash of doc_id.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out()).select("doc_id", "toxic")
    known = save_table(known.dropDuplicates(["doc_id"]), "labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    counts = save_table(sequence_counts(labelled_texts(docs.where(~held_out() & (fold < 4)), known.where(fold < 4))), "sequence-counts")
    model = ToxicityModel(likelihood_ratios(counts), np.array([0.0] * (len(MEASURES) - 1) + [-1.0]))
    rest = known.where(fold == 4)
    share = min(1.0, most_rows / max(1, rest.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in batches_of_texts(batch):
                x = shared.value.measures(texts)
                yield pa.record_batch([*(pa.array(c) for c in x.T), batch["toxic"].slice(start, len(texts))], [*MEASURES, "toxic"])

    sample = labelled_texts(docs.where((fold == 4) & chosen), rest.where(chosen))
    found = sample.select("text", F.col("toxic").cast("double")).mapInArrow(measure, ", ".join(f"{c} double" for c in (*MEASURES, "toxic")))
    rows = found.toArrow()
    if rows.num_rows:
        model.weights = logistic_weights(np.column_stack([rows[c].to_numpy() for c in MEASURES]), rows["toxic"].to_numpy())
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row, from its whole text alone; null and empty texts get the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in batches_of_texts(batch):
                ids = batch["doc_id"].slice(start, len(texts))
                yield pa.record_batch([ids, pa.array(shared.value.scores(texts))], ["doc_id", "score"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(of_batches, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    found = score(docs, train(docs, read_table(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
