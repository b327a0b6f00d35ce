from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm import sharding
from ledgerline.llm.mixing import leaf_budgets, mix
from ledgerline.llm.sharding import hypergeometric, permuted, shuffle_into_shards, uniform
from tests.llm.rows import ODD_TEXTS, documents, prose

RNG = random.Random(9)


def fill(budget, children):
    """Water level by bisection: ``children`` maps a name to its weight and supply."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(c, w * level) for w, c in children.values()) < budget else (low, level)
    return {k: min(c, w * high) for k, (w, c) in children.items()}


def test_budgets_go_to_siblings_before_ancestors(spark):
    target = {"kind": {"long": 3.0}, "language": {"en": 2.0, "no": 0.0}}
    supply = {(k, lang, s): RNG.randint(1, 900) for k in ("long", "short") for lang in ("en", "de", "no") for s in "abcd"}
    rows = spark.createDataFrame([(*k, v) for k, v in supply.items()], "kind string, language string, origin string, tokens long")
    got = {tuple(r)[:3]: r["given"] for r in leaf_budgets(rows, target, 3000.0, 2).collect()}
    below = lambda *path: sum(2 * v for k, v in supply.items() if k[: len(path)] == path and k[1] != "no")
    weight = lambda level, value: target.get(level, {}).get(value, 1.0)
    want = {}
    for kind, given in fill(3000, {k: (weight("kind", k), below(k)) for k in ("long", "short")}).items():
        for lang, part in fill(given, {x: (weight("language", x), below(kind, x)) for x in ("en", "de")}).items():
            want |= {(kind, lang, s): n for s, n in fill(part, {s: (1.0, below(kind, lang, s)) for s in "abcd"}).items()}
    assert got == pytest.approx(want, abs=0.01)


def test_leaves_take_whole_epochs_and_a_prefix(spark):
    sources = [RNG.choice(["hot", "hot", "hot", "b", None]) for _ in range(400)]
    docs = documents(spark, [prose(RNG, RNG.randint(1, 60)) for _ in sources], sources=sources).unionByName(documents(spark, ODD_TEXTS, first_id=900))
    mixed = mix(docs, total=24_000.0)
    assert mixed.select("row.*").columns == docs.columns
    taken, tokens = defaultdict(Counter), Counter()
    for r in mixed.select("row.doc_id", "row.text", "kind", "origin", "epoch").collect():
        taken[r["kind"], r["origin"], r["epoch"]][r["doc_id"]] += 1
        tokens[r["kind"], r["origin"]] += len((r["text"] or "").split())
    assert all(max(ids.values()) == 1 for ids in taken.values())  # once in an epoch
    for (kind, origin, epoch), ids in taken.items():
        assert epoch == 0 or set(ids) <= set(taken[kind, origin, epoch - 1])
    short = [tokens["short", x] for x in ("hot", "b", "(none)")]
    assert max(short) - min(short) <= 60  # equal shares, but for one document
    assert mix(docs.limit(0)).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    draws = spark.range(20_000).select(hypergeometric(F.lit(50), F.lit(20), F.lit(15), uniform(F.lit(3), "id")).alias("n"))
    counts = {r["n"]: r["count"] for r in draws.groupBy("n").count().collect()}
    expected = {k: 20_000 * comb(20, k) * comb(30, 15 - k) / comb(50, 15) for k in range(16)}
    assert sum((counts.get(k, 0) - e) ** 2 / e for k, e in expected.items() if e > 5) < 30


def test_all_orders_are_equally_likely(spark):
    places = spark.range(24_000).select(F.array(*[permuted(F.lit(k).cast("long"), F.lit(4).cast("long"), F.lit(7), F.col("id")) for k in range(4)]).alias("order"))
    counts = Counter(tuple(r["order"]) for r in places.collect())
    assert set(counts) == set(permutations(range(4)))
    assert sum((n - 1000) ** 2 / 1000 for n in counts.values()) < 50  # chance of more: one in a thousand
    for size in (1, 2, 3, 5, 11, 1000):
        got = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), F.lit(1)).alias("place")).collect()
        assert sorted(r["place"] for r in got) == list(range(size))


def test_rows_taken_from_files_are_numbered_anew(spark, tmp_path):
    docs = documents(spark, [f"text {k}" for k in range(450)])
    docs.repartition(5).write.parquet(f"{tmp_path}/documents")
    stored = spark.read.parquet(f"{tmp_path}/documents")
    for rows in (stored, stored.where("doc_id % 3 > 0"), stored.union(stored)):
        got = shuffle_into_shards(rows, shards=3).select("row.doc_id", "shard", "slot").collect()
        assert Counter(r["doc_id"] for r in got) == Counter(r["doc_id"] for r in rows.select("doc_id").collect())
        assert sorted((r["shard"], r["slot"]) for r in got) == [(s, k) for s in range(3) for k in range(len(got) // 3)]


def test_shards_are_exact_and_mixed(spark):
    docs = documents(spark, [f"text {k}" for k in range(1000)] + ODD_TEXTS)
    got = shuffle_into_shards(docs, shards=7)
    rows = got.select("row.doc_id", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, 1009))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [144] * 7
    assert all(sorted(s) == list(range(144)) for s in slots.values())
    first = Counter(r["shard"] for r in rows if r["doc_id"] <= 504)  # each shard gets about half of its rows from either half
    assert all(45 <= n <= 99 for n in first.values())
    assert [tuple(r) for r in sorted(rows)] == [tuple(r) for r in sorted(shuffle_into_shards(docs, shards=7).select("row.doc_id", "shard", "slot").collect())]
    repeated = docs.limit(3).unionByName(docs.limit(3))
    assert shuffle_into_shards(repeated, shards=2).count() == 6
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_whole_documents_reach_the_shards(spark, tmp_path, monkeypatch):
    docs = documents(spark, ["one", "zwölf", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    written = []
    monkeypatch.setattr(sharding, "save_table", lambda df, name: written.append(save_table(df, name)) or written[-1])
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.sharded_documents(spark, str(tmp_path)).collect()}
    assert got == {k: (len(t) + 8, zlib.crc32(t)) for k, t in enumerate((b"one", "zwölf".encode(), b""), 1)}
    shards = written[-1]
    assert shards.select("row.*").columns == docs.columns
    assert sorted(r["text"] or "" for r in shards.select("row.text").collect()) == ["", "one", "zwölf"]
