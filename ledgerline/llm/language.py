"""Language identification by averaged hashed subword embeddings with a linear softmax.

A text is the bag of its lower-cased byte 3-grams and 4-grams, hashed into a fixed number of
buckets. Each bucket has an embedding; a text's average embedding goes through a linear layer
and a softmax. Embeddings and layer are fitted together by stochastic gradient descent in numpy
on a bounded sample. A temperature fitted on texts left out of the descent makes the winning
probability an honest estimate of accuracy, and texts below an accuracy that is asked for are
rejected.

Scoring only needs the product of the embedding table and the layer, one number per bucket and
language, so whole texts of any length are scored in one pass with bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import held_out, read_table, without

UNKNOWN = "und"
#: Letters, and numerals such as ½ that aren't digits.
MAYBE_LETTER = re.compile(r"[^\W\d_]")
BUCKET_BITS = 16
#: Bytes of a text hashed at a time.
SLICE = 1 << 20


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the byte 3-grams and 4-grams of a text, slice by slice."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), SLICE):
        part = data[at : at + SLICE + 3].astype(np.uint32)
        if len(part) < 3:
            return
        three = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        four = three[:-1] | part[3:] << 24
        for grams in (three[:SLICE] * np.uint32(2654435761), four[:SLICE] * np.uint32(2246822519) + np.uint32(97)):
            yield grams >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Languages, and for each bucket and language what a subword adds to the language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; without a letter, unknown and 0."""
        if not text or not self.languages or not any(m[0].isalpha() for m in MAYBE_LETTER.finditer(text)):
            return UNKNOWN, 0.0
        p = softmax(self.sharpness * self.logits(text))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, str]], dimensions: int = 16, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on ``(text, language)`` rows; every fifth row is kept back to fit the temperature."""
    languages = sorted({lang for _, lang in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions))
    layer, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    bags = []
    for text, lang in rows:
        found = [b for b in subwords(text)]
        if found:
            buckets, counts = np.unique(np.concatenate(found), return_counts=True)
            bags.append((buckets, counts / counts.sum(), languages.index(lang)))
    kept, learned = bags[::5], [b for k, b in enumerate(bags) if k % 5] or bags
    steps, step = epochs * len(learned), 0
    for _ in range(epochs):
        for k in rng.permutation(len(learned)):
            buckets, share, lang = learned[k]
            mean = share @ embedding[buckets]
            wrong = softmax(mean @ layer + bias)
            wrong[lang] -= 1
            now = rate * (1 - step / steps)
            embedding[buckets] -= now * len(buckets) ** 0.5 * np.outer(share, layer @ wrong)
            layer -= now * np.outer(mean, wrong)
            bias -= 0.1 * now * wrong
            step += 1
    model = LanguageModel(languages, (embedding @ layer).astype(np.float32), bias)
    if kept:
        scores = np.array([share @ model.table[buckets] + bias for buckets, share, _ in kept])
        truth = np.array([lang for *_, lang in kept])
        loss = lambda s: -np.log(softmax(s * scores)[np.arange(len(truth)), truth] + 1e-9).mean()
        model.sharpness = float(min(np.geomspace(0.25, 32, 29), key=loss))
    return model


def train(docs: DataFrame, rows_per_language: int = 1000, most_chars: int = 4000) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a text, a language and no place in the held-out fold.

    The fit sees at most about ``rows_per_language`` rows of each language, chosen by a hash of
    doc_id, and of each a stretch of ``most_chars`` characters from a seeded place. Both bounds keep
    the sample small enough for one machine at any input size.
    """
    labelled = docs.where("text is not null and lang is not null").where(~held_out())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return fit([])
    place = lambda salt: F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(rows_per_language / n)).otherwise(share)
    start = F.floor(place("start") * F.greatest(F.length("text") - most_chars + 1, F.lit(1))).cast("int") + 1
    sample = labelled.where(place("row") < share).select("doc_id", F.substring("text", start, F.lit(most_chars)).alias("text"), "lang")
    rows = sorted(map(tuple, sample.collect()))
    return fit([(text, lang) for _, text, lang in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text alone.

    A text that is null or has no letter gives ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(of_batches, "doc_id long, lang_pred string, score double")


def known_languages(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language the model accepts; their columns stay as they are.

    Rejected are texts that are null or have no letter, and texts whose predicted language would be
    right less often than ``least_score``. A text written half in one language and half in another
    scores near a half and stays. Rows that repeat a doc_id stay or go together.
    """
    found = identify(docs, train(docs))
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select("doc_id").distinct())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
