"""Clean and mix a corpus: from the documents table to shuffled training shards.

Each stage takes the documents that the stage before kept, and its result is written before the next
one reads it. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import save_table
from ledgerline.llm.common import given_ids, read_table, with_own_ids, without
from ledgerline.llm.decontaminate import decontaminated
from ledgerline.llm.language import known_languages
from ledgerline.llm.mixing import mix
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.llm.simhash import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts, texts without a letter, unclear ones.

    Each row is judged by itself, whether or not it has a doc_id of its own. An empty table stays empty.
    """
    return given_ids(known_languages(with_own_ids(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id that no other row has.

    In a group without such a row, any one stays. Repeated rows and null or empty texts are copies like others.
    """
    rows = with_own_ids(docs)
    groups = near_duplicates(rows, shingle_words=3, max_bits=3)
    return given_ids(without(rows, groups.where("doc_id <> component_id").select("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null texts hold none, and without passages all rows stay."""
    return given_ids(decontaminated(with_own_ids(docs), read_table(spark, sf_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until kinds, languages and sources have their shares.

    A null language or source is a group of its own, and a document without words costs nothing.
    """
    return mix(docs).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle into shards; adds each row's shard and slot, in place of columns of these names.

    Every row gets a place, whatever its values; repeated rows get one each.
    """
    rows = docs.drop("shard", "slot")
    return shuffle_into_shards(rows).select("row.*", "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
