"""Similar names, the one-to-one crosswalk and stored price summaries, against plain Python."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import fold_name
from ledgerline.operators.similar import pairs_within_edits
from ledgerline.plans import locations, price_summaries, regional
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def all_pairs(names, most=2) -> set:
    names = sorted(set(names))
    return {(a, b, n) for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) <= most and (n := edits(a, b)) <= most}


def test_pairs_within_edits_are_all_pairs(spark):
    rng = random.Random(5)
    names = ["", "a", "ab", "abc", "b", "москва", "масква", "москв", "москваа", "🙂🙂", "🙂a"] + ["".join(rng.choices("abя", k=rng.randint(0, 9))) for _ in range(250)]
    rows = spark.createDataFrame([(n,) for n in names + [None, "a"]], "name string")
    for most in (1, 2, 3):
        assert {tuple(r) for r in pairs_within_edits(rows, "name", most).collect()} == all_pairs(names, most)


def test_misspelt_city_names(spark, odd):
    cities = TableFolder(spark, odd).city_ref.where("city_name is not null")
    ids = Counter(r[0] for r in cities.select(fold_name(F.col("city_name"))).collect())
    got = {tuple(r) for r in locations.run_misspelt_city_names(spark, odd).collect()}
    assert got == {(a, b, n, ids[a], ids[b]) for a, b, n in all_pairs(ids)}


def test_crosswalk_gives_each_side_its_best_free_partner(spark, odd):
    t = TableFolder(spark, odd)
    members = defaultdict(set)
    for r in t.members.select("id", "id_location").collect():
        members[r["id_location"]].add(r["id"])
    pairs = {(r["ok_city_id"], r["rs_city_id"]) for r in t.city_links.collect() if None not in (r["ok_city_id"], r["rs_city_id"])}
    taken, want = set(), set()
    for n, location, city in sorted((-len(members[a]), a, b) for a, b in pairs):
        if not taken & {("location", location), ("city", city)}:
            taken |= {("location", location), ("city", city)}
            want.add((location, city, -n))
    assert {tuple(r) for r in locations.run_crosswalk_one_to_one(spark, odd).collect()} == want


@pytest.mark.parametrize("batches", [1, 5])
def test_price_quantiles_hold_in_any_batching(spark, odd, scratch, batches):
    prices = TableFolder(spark, odd).price_reports
    root = f"{scratch}/summaries"
    for k in range(batches):
        part = prices.where(F.pmod(F.hash("price", "city_id"), F.lit(batches)) == k)
        assert price_summaries.add_prices(spark, root, part, f"batch {k}")
        assert not price_summaries.add_prices(spark, root, part, f"batch {k}")
    groups = defaultdict(list)
    for r in regional.parsed_prices(prices).where("product_id is not null and price is not null").collect():
        groups[r["product_id"], r["city_id"], False].append(r["price"])
        groups[r["product_id"], None, True].append(r["price"])
    found = price_summaries.price_quantiles(versioned.read_current(spark, root, "summaries")).collect()
    assert Counter((r["product_id"], r["city_id"], r["is_total"], r["n_prices"]) for r in found) == Counter((*k, len(v)) for k, v in groups.items())
    for r in found:
        values = sorted(groups[r["product_id"], r["city_id"], r["is_total"]])
        for q, price in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank, slack = ceil(q * len(values)), max(1, len(values) / 100)
            assert bisect_left(values, price) + 1 <= rank + slack and bisect_right(values, price) >= rank - slack and price in values
