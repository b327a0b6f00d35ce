"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch says which documents are new, revised or deleted. It is turned into signed sums: what a document
counted before is taken back, and what it counts now is added. Totals add up these sums, so a batch tokenises
its own documents only; of all others it looks through the ledger, some dozens of bytes each. The ledger
keeps every change that took effect, deletions included, and a document's greatest revision decides, in
whatever order batches arrive. A batch is committed under its id by one small file that is
created whole; committing the id again changes nothing, and a batch that stopped half-way left nothing that
readers see.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir, save_table
from ledgerline.llm.common import read_table
from ledgerline.sources.tables import exists, list_dir, put_once, read_text

#: How the tokenizers' rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "language", "tokenizer")
#: A document's state; the greatest by revision counts, then by the columns after it.
STATE = ("revision", "tokens", "deleted", "source", "language")
LEDGER = "doc_id long, tokenizer string, revision long, tokens long, deleted boolean, source string, language string"
TOTALS = "source string, language string, tokenizer string, documents long, tokens long"
#: Runs of white space from this length are counted apart from the rest of a text, as the splitter would overflow on them.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def tokenizer_ranks(path: str | None = None) -> tuple[str, bytes]:
    """Version and content of a rank file, by default one of the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return f"{os.path.basename(path).partition('.')[0]}-{hashlib.sha256(ranks).hexdigest()[:8]}", ranks


def text_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text of any kind. The last blank of a run belongs to the word after it, if there is one."""
    total, at = 0, 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : blank.start()])) + len(encoding._encode_single_piece(text[blank.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def count_tokens(changes: DataFrame, ranks: bytes) -> DataFrame:
    """``changes`` with ``tokens`` in place of ``text``; a null or empty text has none."""
    shared = changes.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, some hundred kilobytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            tokens = [text_tokens(encoding, t.as_py() or "") for t in batch["text"]]
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*(batch[n] for n in rest), pa.array(tokens, pa.int64())], [*rest, "tokens"])

    schema = "doc_id long, source string, language string, revision long, deleted boolean, tokens long"
    return changes.select("doc_id", "source", "language", "revision", "deleted", "text").mapInArrow(count, schema)


class TokenTotals:
    """Totals kept in a folder: data of each batch, and one commit file for each batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commit_file(self, batch_id: str, version: str) -> str:
        return f"{self.folder}/commits/{quote(batch_id, safe='')}.{quote(version, safe='')}.batch"

    def _read(self, table: str, schema: str) -> DataFrame:
        names = [n for n in list_dir(self.spark, f"{self.folder}/commits") if n.endswith(".batch")]
        paths = [f"{self.folder}/data/{read_text(self.spark, f'{self.folder}/commits/{n}')}/{table}" for n in names]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: str, changes: DataFrame, tokenizer: tuple[str, bytes]) -> bool:
        """Apply a batch once for each tokenizer; False if its id was committed with this one before.

        ``changes`` has doc_id, text, source, language, revision and deleted. Of all changes of one document, in this
        batch and earlier ones, the greatest revision counts, then the one with most tokens. Deleting an unknown
        document changes no total. Null sources and languages are groups of their own. Rows without a doc_id each
        count as a document that can't be revised.
        """
        version, ranks = tokenizer
        if exists(self.spark, self._commit_file(batch_id, version)):
            return False
        path = f"{self.folder}/data/{(part := uuid.uuid4().hex)}"
        state = F.struct("revision", "tokens", F.coalesce("deleted", F.lit(False)).alias("deleted"), "source", "language")
        named, unnamed = (count_tokens(changes.where(f"doc_id is {x}null"), ranks) for x in ("not ", ""))
        # Written once, as both the new states and the search for the old ones read it.
        latest = save_table(named.groupBy("doc_id").agg(F.max(state).alias("new")), "latest-changes")
        known = self._read("ledger", LEDGER).where(F.col("tokenizer") == version).join(latest.select("doc_id"), "doc_id", "left_semi")
        before = known.groupBy("doc_id").agg(F.max(F.struct(*STATE)).alias("old"))
        taken = latest.join(before, "doc_id", "left").where("old is null or new > old")
        nameless = unnamed.select(F.col("doc_id"), state.alias("new"), F.lit(None).cast(latest.schema["new"].dataType).alias("old"))
        changed = save_table(taken.unionByName(nameless), "changed-documents")
        changed.select("doc_id", F.lit(version).alias("tokenizer"), "new.*").write.parquet(f"{path}/ledger")
        signed = lambda side, sign: F.struct(F.col(side).alias("state"), F.lit(sign).cast("long").alias("documents"))
        parts = changed.select(F.explode(F.array(signed("new", 1), signed("old", -1))).alias("p")).where("not p.state.deleted")
        sums = [F.sum("p.documents").alias("documents"), F.sum(F.col("p.documents") * F.col("p.state.tokens")).alias("tokens")]
        totals = parts.groupBy(F.col("p.state.source").alias("source"), F.col("p.state.language").alias("language"), F.lit(version).alias("tokenizer")).agg(*sums)
        totals.coalesce(1).write.parquet(f"{path}/totals")
        return put_once(self.spark, self._commit_file(batch_id, version), part)

    def totals(self) -> DataFrame:
        """``(source, language, tokenizer, documents, tokens)`` over all committed batches."""
        rows = self._read("totals", TOTALS)
        return rows.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("documents", "tokens")]).where("documents <> 0")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents table, committed as one batch to a new folder of totals."""
    docs = read_table(spark, folder, "documents")
    inserts = docs.select("doc_id", "text", "source", F.col("lang").alias("language"), F.lit(0).cast("long").alias("revision"), F.lit(False).alias("deleted"))
    kept = TokenTotals(spark, new_work_dir(spark, "token-totals"))
    kept.commit("documents", inserts, tokenizer_ranks())
    return kept.totals()
