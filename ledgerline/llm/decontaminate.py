"""Benchmark passages in documents, found by the q-gram lemma and verified by alignment.

A passage of m characters that was changed by at most k edits still shares at least
m + 1 - q (k + 1) of its q-grams with the original, all on diagonals at most k apart, where a
diagonal is the place in the document less the place in the passage. Shared q-grams are therefore
counted in diagonal bands, each overlapping the next by half. Regions that reach the bound are
aligned with the passage inside their band, and those within the edit budget are reported.

Documents are the large side and are only scanned. The passages are indexed in blocks of bounded
size, one scan for each block, so a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, without

#: Characters that count as a blank: ASCII white space, controls and punctuation.
BLANKS = bytes(i for i in range(128) if not chr(i).isalnum())
_TO_BLANK = bytes.maketrans(BLANKS, b" " * len(BLANKS))
#: Length of a q-gram in bytes.
Q = 10
_FILTER_BITS = 21
#: Document bytes searched at a time.
CHUNK = 4 << 20
#: Matches between a text's q-grams and the passages' that are counted at a time.
PORTION = 4_000_000


def normalised(text: str | None) -> bytes:
    """Lower-case letters and digits, with one blank for whatever stands between them."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_TO_BLANK).split())


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at each place."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    first = np.ndarray(n, "<u8", data, 0, (1,))
    last = np.ndarray(n, "<u8", data, Q - 8, (1,))
    return first * np.uint64(0x9E3779B97F4A7C15) ^ last * np.uint64(0xC2B2AE3D27D4EB4F)


def edit_budget(length: int, share: float) -> int:
    """Edits allowed for a passage: the share of its length, as far as the q-gram bound stays positive."""
    return max(0, min(int(share * length), (length - Q) // Q))


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, sorted, with the passage and place of each."""

    ids: list[int]
    texts: list[bytes]
    budgets: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], edit_share: float) -> PassageIndex:
        known = [(i, t) for i, t in ((i, normalised(t)) for i, t in items) if len(t) >= Q]
        texts = [t for _, t in known]
        grams = [_grams(t) for t in texts] or [np.empty(0, np.uint64)]
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams[: len(texts)]])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[every >> np.uint64(64 - _FILTER_BITS)] = True
        budgets = np.array([edit_budget(len(t), edit_share) for t in texts], np.int64)
        return cls([i for i, _ in known], texts, budgets, every[order], owner[order], place[order], seen)

    def search(self, docs: list[bytes]) -> list[tuple[int, int, int]]:
        """``(document, passage id, edits)`` for each passage found in each of some normalised texts."""
        gap = b"\x00" * Q  # no q-gram of a passage has this byte
        data = gap.join(docs) + gap
        starts = np.cumsum([0] + [len(d) + Q for d in docs])
        if not self.ids:
            return []
        grams = _grams(data)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        best: dict[tuple[int, int], int] = {}
        for i, b in self._regions(grams, hits, self.grams, self.owner, self.place, len(data)):
            budget, passage = int(self.budgets[i]), self.texts[i]
            step = max(budget, 1)
            low = b * step - len(data)
            doc = int(np.searchsorted(starts, max(0, low + len(passage) // 2), "right")) - 1
            for d in {max(doc - 1, 0), doc, min(doc + 1, len(docs) - 1)}:
                begin, end = int(starts[d]), int(starts[d]) + len(docs[d])
                if begin < low + 2 * step + len(passage) and end > low and best.get((d, i), budget + 1) > 0:
                    edits = banded_edits(passage, data, low, 2 * step, begin, end)
                    if edits <= budget:
                        best[d, i] = min(edits, best.get((d, i), edits))
        return [(d, self.ids[i], edits) for (d, i), edits in best.items()]

    def _regions(self, grams: np.ndarray, hits: np.ndarray, known: np.ndarray, owner: np.ndarray, place: np.ndarray, offset: int) -> Iterator[tuple[int, int]]:
        """Passage and diagonal band of each region with enough shared q-grams; one may come twice.

        ``hits`` are the places to look at in ``grams``; ``known``, ``owner`` and ``place`` are entries of the index.
        A phrase that a text repeats and many passages share gives their product of matches, so more than a
        portion is split by passage, then by place, with an overlap as long as a region.
        """
        left = np.searchsorted(known, grams[hits], "left")
        many = np.searchsorted(known, grams[hits], "right") - left
        total = int(many.sum())
        if not total:
            return
        if total > PORTION:
            first, last = int(owner.min()), int(owner.max())
            if first < last:
                lower = owner <= (first + last) // 2
                for part in (lower, ~lower):
                    yield from self._regions(grams, hits, known[part], owner[part], place[part], offset)
                return
            reach = len(self.texts[first]) + 2 * max(int(self.budgets[first]), 1)
            if hits[-1] - hits[0] > 4 * reach:
                middle = (hits[0] + hits[-1]) // 2
                for part in (hits <= middle + reach, hits >= middle):
                    yield from self._regions(grams, hits[part], known, owner, place, offset)
                return
        entry = np.repeat(left - np.cumsum(many) + many, many) + np.arange(total)
        at, item, places = np.repeat(hits, many), owner[entry], place[entry]
        width = np.maximum(self.budgets[item], 1)
        # A band covers two budgets of diagonals and starts every budget, so any k + 1 of them share one.
        band = (at - places + offset) // width  # never negative
        keys = np.concatenate([item << 40 | band, item << 40 | band - 1])
        places = np.concatenate([places] * 2)
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1])]  # a place counts once in a band
        found, shared = np.unique(keys[new], return_counts=True)
        item, band = found >> 40, found & (1 << 40) - 1
        lengths = np.array([len(t) for t in self.texts])
        enough = shared >= np.maximum(lengths[item] + 1 - Q * (self.budgets[item] + 1), 1)
        yield from zip(item[enough].tolist(), band[enough].tolist(), strict=True)


def banded_edits(passage: bytes, data: bytes, low: int, width: int, begin: int, end: int) -> int:
    """Fewest edits that turn ``passage`` into a piece of ``data[begin:end]``, on the diagonals from ``low`` to ``low + width``."""
    region = data[max(low, begin, 0) : max(0, min(low + width + len(passage), end))]
    if passage in region:
        return 0
    line = np.zeros(len(passage) + width + 1, np.uint8)
    lo, hi = max(low, begin), min(low + len(line), end)
    if hi > lo:
        line[lo - low : hi - low] = np.frombuffer(data, np.uint8, hi - lo, lo)
    return _least_cost(passage, line.tobytes(), width)


@lru_cache(maxsize=4096)
def _least_cost(passage: bytes, piece: bytes, width: int) -> int:
    """The alignment itself. Texts that repeat a phrase bring the same piece again and again, so results are kept for a while."""
    line = np.frombuffer(piece, np.uint8)
    steps = np.arange(width + 1)
    cost = np.zeros(width + 1, np.int64)
    for row, char in enumerate(passage):
        best = cost + (line[row : row + width + 1] != char)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
    return int(cost.min())


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06, block_chars: int = 8_000_000) -> DataFrame:
    """``(doc_id, item_id, edits)``: each benchmark passage found in each document.

    ``edits`` counts the inserted, deleted and replaced bytes of the best place, at most ``edit_share``
    of the passage's length; case, punctuation and white space don't count. Null and empty texts hold
    no passage, and passages of fewer than ten letters and digits are too short to name one. Repeated
    rows of documents or passages give one row. Other columns are not read.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex.build(sorted(map(tuple, part.collect())), edit_share))
        more = slim.mapInArrow(_searcher(shared), "doc_id long, item_id long, edits int")
        found = more if found is None else found.unionByName(more)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids: list[int], docs: list[bytes]) -> pa.RecordBatch:
            rows = [(ids[d], item, edits) for d, item, edits in shared.value.search(docs)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            return pa.record_batch(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())],
                ["doc_id", "item_id", "edits"],
            )

        for batch in batches:
            ids, docs, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                docs.append(normalised(text.as_py()))
                size += len(docs[-1])
                if size >= CHUNK:
                    yield found(ids, docs)
                    ids, docs, size = [], [], 0
            if ids:
                yield found(ids, docs)

    return search


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; their columns stay as they are."""
    return without(docs, find_passages(docs, benchmark).select("doc_id").distinct())


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in every document, with its number of edits."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
