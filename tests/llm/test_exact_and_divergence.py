from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from ledgerline.llm.divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence
from ledgerline.llm.exact import EXACT_DUPLICATES_SQL, directory, document_exact_duplicates, exact_duplicates
from tests.llm.rows import ODD_TEXTS, documents


def by_sql(path: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return Counter(con.execute(sql).fetchall())


@pytest.mark.parametrize("query,sql", [(document_exact_duplicates, EXACT_DUPLICATES_SQL), (document_source_divergence, SOURCE_DIVERGENCE_SQL)])
def test_whole_tables_match_duckdb(spark, odd, tiny, query, sql):
    for folder in (odd, tiny):
        assert Counter(tuple(r) for r in query(spark, folder).collect()) == by_sql(f"{folder}/documents.parquet", sql)


@pytest.mark.parametrize("key_bits", [64, 1])
def test_texts_with_one_hash_are_told_apart(spark, tmp_path, key_bits):
    rng = random.Random(12)
    texts = [rng.choice(["hot", "hot", f"text {k % 40}", f"text {k % 40} "]) for k in range(900)] + ODD_TEXTS
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents")
    got = exact_duplicates(docs, key_bits=key_bits, bucket_rows=20)
    assert Counter(tuple(r) for r in got.collect()) == by_sql(f"{tmp_path}/documents/*.parquet", EXACT_DUPLICATES_SQL)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_duplicates(docs).drop("text_sha256").collect()
    assert Counter(tuple(r) for r in got) == Counter([
        (1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False), (7, 8, 2, False), (8, 8, 2, True),
    ])
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_overfull_buckets_split_or_get_pages(spark):
    sizes = {0: 3, 1: 4, 2: 30, 3: 1, 6: 2, 7: 9}
    found = directory(spark.createDataFrame(list(sizes.items()), "slot long, size long"), 3, 10).collect()
    got = {r["slot"]: (*r["bucket"], r["pages"]) for r in found}
    assert got == {0: (2, 0, 1), 1: (2, 0, 1), 2: (3, 2, 3), 3: (3, 3, 1), 6: (3, 6, 1), 7: (3, 7, 1)}


def test_divergence_of_made_rows(spark, tmp_path):
    rng = random.Random(13)
    words = ["zeta", "Alpha", "ALPHA", "été", "Été", "naïve", "x1y", "mu-nu", "ß"]
    texts = [" ".join(rng.choices(words, weights=[k % 7 + 1 for k in range(len(words))], k=12)) for k in range(300)] + ODD_TEXTS
    langs = [rng.choice(["xx", "xx", "yy", None]) for _ in texts]
    sources = [rng.choice(["hot", "hot", "b", "é", "z", None]) for _ in texts]
    docs = documents(spark, texts, langs, sources).unionByName(documents(spark, ["rare words only"], ["alone"], ["b"], 5000)).unionByName(documents(spark, [None], ["alone"], ["c"], 5001))
    docs.write.parquet(f"{tmp_path}/documents")
    got = Counter(tuple(r) for r in source_divergence(docs).collect())
    assert got == by_sql(f"{tmp_path}/documents/*.parquet", SOURCE_DIVERGENCE_SQL)
    assert ("alone", "b", "pair", "c", 0, 1) in got
    assert source_divergence(docs.limit(0)).count() == 0
