"""Operators against brute-force Python versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators.asof import lookup_as_of
from ledgerline.operators.graph import connected_components, contract
from ledgerline.operators.history import current_with_run_start, validity_intervals
from ledgerline.operators.intervals import next_later, overlap_counts, running_totals, split_by_day
from ledgerline.operators.latest import first_arrival, latest_per_key
from ledgerline.operators.relational import rows_at_extremes
from ledgerline.operators.sketches import approx_distinct, approx_quantiles
from ledgerline.plans.warehouse.star import run_load_car_open_close_versions

T0 = dt.datetime(2025, 1, 1)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_latest_and_first_arrival(spark):
    df = spark.createDataFrame(
        [("k", 1, "b", "x"), ("k", 2, "a", "y"), ("k", 2, "a", "z"), ("j", 5, None, "w")],
        "key string, load_dttm int, source_id string, v string",
    )
    latest = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], ["load_dttm", "source_id"]).collect()}
    assert latest == {"k": "z", "j": "w"}
    first = {r["key"]: (r["load_dttm"], r["source_id"]) for r in first_arrival(df, ["key"]).collect()}
    assert first == {"k": (1, "b"), "j": (5, None)}


def test_late_change_splits_a_period(spark):
    # A at t1, A at t3, then B at t2 arriving later: three periods A, B, A.
    rows = [("c", "A", ts(1), ts(1), "s"), ("c", "A", ts(3), ts(3), "s"), ("c", "B", ts(2), ts(9), "s")]
    df = spark.createDataFrame(rows, "key string, v string, changed_at timestamp_ntz, load_dttm timestamp_ntz, source_id string")
    got = sorted((r["v"], r["valid_from_dttm"], r["valid_to_dttm"]) for r in validity_intervals(df, ["key"], "changed_at", ["v"]).collect())
    assert got == [("A", ts(1), ts(2)), ("A", ts(3), None), ("B", ts(2), ts(3))]


def test_equal_times_resolve_to_latest_load_and_nulls_compare_equal(spark):
    rows = [("c", None, ts(1), ts(1), "a"), ("c", "X", ts(1), ts(5), "a"), ("c", "X", ts(2), ts(2), "a"), ("c", None, ts(3), ts(3), "a"),
            ("c", None, ts(4), ts(4), "a")]
    df = spark.createDataFrame(rows, "key string, v string, changed_at timestamp_ntz, load_dttm timestamp_ntz, source_id string")
    got = sorted((r["v"] or "-", r["valid_from_dttm"], r["valid_to_dttm"]) for r in validity_intervals(df, ["key"], "changed_at", ["v"]).collect())
    assert got == [("-", ts(3), None), ("X", ts(1), ts(3))]


def test_current_with_run_start(spark):
    rows = [
        ("k", 1, "A", "l1"), ("k", 2, "B", "l2"), ("k", 3, "B", "l3"), ("k", 3, "B", "l3"),
        ("m", 1, None, "l1"), ("m", 2, None, "l2"),
        ("n", 1, "A", "l1"), ("n", 2, "B", "l2"), ("n", 3, "A", "l3"),
    ]
    df = spark.createDataFrame(rows, "key string, o int, v string, load_dttm string").withColumn("source_id", F.lit("s"))
    got = {r["key"]: (r["v"], r["load_dttm"]) for r in current_with_run_start(df, ["key"], ["o"], ["v"]).collect()}
    assert got == {"k": ("B", "l2"), "m": (None, "l1"), "n": ("A", "l3")}


def brute_as_of(rows, hist, t):
    out = []
    for key, at in rows:
        hit = [v for k, f, to, v in hist if k == key and f <= at and (to is None or at < to)]
        out.append((key, at, hit[0] if hit else None))
    return sorted(out, key=str)


def test_lookup_as_of_matches_brute_force(spark):
    rng = random.Random(7)
    hist, rows = [], []
    for key in ["a", "b", "c", "hot"]:
        edges = sorted(rng.sample(range(0, 24 * 200, 7), 6))
        for i, start in enumerate(edges):
            end = edges[i + 1] if i + 1 < len(edges) else None
            hist.append((key, ts(start), ts(end) if end is not None else None, i))
        for _ in range(200 if key == "hot" else 20):
            rows.append((key, ts(rng.uniform(-50, 24 * 260))))
    rows.append(("unknown", ts(5)))
    left = spark.createDataFrame(rows, "key string, at timestamp_ntz")
    history = spark.createDataFrame(hist, "key string, valid_from_dttm timestamp_ntz, valid_to_dttm timestamp_ntz, v int")
    for unit in ("day", "month"):
        got = sorted(((r["key"], r["at"], r["v"]) for r in lookup_as_of(left, history, ["key"], "at", {"v": "v"}, unit=unit).collect()), key=str)
        assert got == brute_as_of(rows, hist, None)


def brute_overlaps(rows):
    out = {}
    for rid, key, s, e in rows:
        n = 0
        for oid, okey, os_, oe in rows:
            if oid == rid or okey != key:
                continue
            if s < (oe or dt.datetime.max) and os_ < (e or dt.datetime.max):
                n += 1
        out[rid] = n
    return out


def test_overlap_counts_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        key = "hot" if i % 2 else rng.choice("abc")
        s = rng.randint(0, 24 * 30)
        length = rng.choice([0, 0, 1, 3, 7, 30, None])
        rows.append((f"r{i}", key, ts(s), ts(s + length) if length is not None else None))
    rows += [("z1", "z", ts(5), ts(5)), ("z2", "z", ts(5), ts(5)), ("z3", "z", ts(4), ts(6)), ("z4", "z", ts(5), None)]
    df = spark.createDataFrame(rows, "id string, key string, s timestamp_ntz, e timestamp_ntz")
    got = {r["id"]: r["n_overlaps"] for r in overlap_counts(df, ["key"], "id", "s", "e").collect()}
    assert got == brute_overlaps(rows)


def test_running_totals_over_days_keys_and_ties(spark):
    rows = [("k", ts(1), 0, 1, 5), ("k", ts(2), 1, 1, 3), ("k", ts(2), 0, 1, 5), ("k", ts(30), 0, 2, 8), ("m", ts(2), 0, 7, 1), (None, ts(2), 0, 1, 1), ("k", None, 0, 1, 1)]
    events = spark.createDataFrame(rows, "key string, at timestamp_ntz, then int, n int, mark long")
    got = {(r["key"], r["at"], r["then"]): (r["n_upto"], r["n_all"], r["mark_upto"]) for r in running_totals(events, ["key"], "at", "then", ["n"], ["mark"]).collect()}
    assert got == {("k", ts(1), 0): (1, 5, 5), ("k", ts(2), 0): (2, 5, 0), ("k", ts(2), 1): (3, 5, 3), ("k", ts(30), 0): (5, 5, 11), ("m", ts(2), 0): (7, 7, 1)}


def test_next_later_time_of_a_key(spark):
    times = spark.createDataFrame([("k", ts(h)) for h in (1, 1, 2, 30, 90)] + [("m", ts(5)), ("m", None)], "key string, at timestamp_ntz")
    got = {(r["key"], r["at"]): r["later"] for r in next_later(times, "key", "at", "later").collect()}
    assert got == {("k", ts(1)): ts(2), ("k", ts(2)): ts(30), ("k", ts(30)): ts(90), ("k", ts(90)): None, ("m", ts(5)): None}


def test_split_by_day_covers_exactly(spark):
    rows = [("a", ts(20), ts(52)), ("b", ts(0), ts(24)), ("c", ts(23.5), ts(24.25))]
    df = spark.createDataFrame(rows, "id string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r["id"], r["day"], round(r["covered_hours"], 6)) for r in split_by_day(df, "s", "e").collect())
    d = dt.date(2025, 1, 1)
    one = dt.timedelta(days=1)
    assert got == [("a", d, 4.0), ("a", d + one, 24.0), ("a", d + 2 * one, 4.0), ("b", d, 24.0), ("c", d, 0.5), ("c", d + one, 0.25)]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 120), rng.randint(0, 120)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(200, 260)]  # a long chain
    edges += [(500, 500)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_long_chains_need_few_rounds(spark):
    order = list(range(500))
    for chain in (order[::-1], random.Random(5).sample(order, len(order))):
        edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long")
        moves, alone = contract(edges)
        assert len(moves) <= 14
        assert alone.count() == 0


def test_rows_at_extremes_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [("a", 5, 0.5), ("b", 5, None), ("c", 1, 0.2), ("d", None, 0.5), ("e", 3, 0.1)], "name string, age int, share double"
    )
    got = sorted(r[0] for r in rows_at_extremes(df, [("age", "max"), ("age", "min"), ("share", "max")], "name").collect())
    assert got == ["a", "b", "c", "d"]


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    rows = [("small", f"c{i % 37}") for i in range(500)] + [("big", f"c{i}") for i in range(20000)] + [("big", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: r["n"] for r in approx_distinct(df, ["k"], "v", "n").collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_approx_quantiles_pick_observed_values_near_the_rank(spark):
    values = list(range(1, 1001)) + [7] * 50
    df = spark.createDataFrame([("p", v) for v in values], "k string, v long")
    got = approx_quantiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).first()
    ordered = sorted(values)
    n = len(values)
    for q, value in ((0.5, got["p50"]), (0.9, got["p90"])):
        import math

        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def brute_intervals(rows):
    """Reference intervals: winners per (key, ts) by load, consecutive equal values merged."""
    winners = {}
    for key, v, t, load in rows:
        cur = winners.get((key, t))
        if cur is None or (load, v or "") > (cur[1], cur[0] or ""):
            winners[(key, t)] = (v, load)
    out = []
    for key in sorted({k for k, _ in winners}):
        seq = sorted((t, v) for (k, t), (v, _) in winners.items() if k == key)
        kept = [seq[0]] + [b for a, b in zip(seq, seq[1:]) if b[1] != a[1]]
        for i, (t, v) in enumerate(kept):
            out.append((key, v, t, kept[i + 1][0] if i + 1 < len(kept) else None))
    return sorted(out, key=str)


def test_validity_intervals_across_many_days_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for key in ["hot"] * 400 + ["a"] * 30 + ["b"] * 3:
        t = ts(rng.randint(0, 24 * 40) + rng.choice([0, 0.5]))
        rows.append((key, rng.choice(["X", "Y", None]), t, ts(rng.randint(0, 2000))))
    df = spark.createDataFrame(rows, "key string, v string, changed_at timestamp_ntz, load_dttm timestamp_ntz").withColumn(
        "source_id", F.lit("s")
    )
    got = sorted(
        ((r["key"], r["v"], r["valid_from_dttm"], r["valid_to_dttm"]) for r in validity_intervals(df, ["key"], "changed_at", ["v"]).collect()),
        key=str,
    )
    assert got == brute_intervals(rows)


def test_histories_move_their_rows_once(spark, odd):
    plan = run_load_car_open_close_versions(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_approx_distinct_counts_empty_strings(spark):
    df = spark.createDataFrame([("a", ""), ("a", "x"), ("a", "x"), ("a", None), ("b", "")], "k string, v string")
    assert {tuple(r) for r in approx_distinct(df, ["k"], "v", "n").collect()} == {("a", 2), ("b", 1)}
