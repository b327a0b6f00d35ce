"""Warehouse loads: reloads change nothing, two batches equal one, merges equal a rebuild."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import ntz_literal
from ledgerline.operators.dependencies import determined_columns, keys_and_dependencies, smallest_keys
from ledgerline.operators.skyline import skyline
from ledgerline.plans.profiling import crosswalk_components
from ledgerline.plans.warehouse import audit, erasure, exports, fine_model, incremental, reconcile, star, vault
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder
from tests.test_operators import union_find

SPLIT = dt.datetime(2025, 10, 1)


def feeds(spark, folder):
    t = TableFolder(spark, folder)
    return {n: t.read(n) for n in star.FEEDS}


def split(batch, before: bool):
    moment = ntz_literal(SPLIT)
    return {n: df.where((F.col("load_dttm") < moment) if before else (F.col("load_dttm") >= moment)) for n, df in batch.items()}


def table_rows(spark, root, name):
    return sorted(map(tuple, versioned.read_current(spark, root, name).collect()), key=str)


def test_star_reload_changes_nothing_and_two_batches_equal_one(spark, odd, scratch):
    batch = feeds(spark, odd)
    once, twice, halves = f"{scratch}/once", f"{scratch}/twice", f"{scratch}/halves"
    star.load_star(spark, once, batch)
    star.load_star(spark, twice, batch)
    star.load_star(spark, twice, batch)
    star.load_star(spark, halves, split(batch, True))
    star.load_star(spark, halves, split(batch, False))
    for name in ("fct_rent", "dim_customer", "dim_car", "dim_fine", "rent_car_open", "dim_car_close"):
        expected = table_rows(spark, once, name)
        assert table_rows(spark, twice, name) == expected
        assert table_rows(spark, halves, name) == expected


def test_vault_two_batches_equal_one_load(spark, odd, scratch):
    batch = feeds(spark, odd)
    once, halves = f"{scratch}/once", f"{scratch}/halves"
    vault.load_vault(spark, once, batch)
    vault.load_vault(spark, halves, split(batch, True))
    vault.load_vault(spark, halves, split(batch, False))
    for name in vault.VAULT_TABLES:
        assert table_rows(spark, halves, name) == table_rows(spark, once, name), name


def test_vault_to_star_agrees_with_fact_where_links_are_single(spark, odd):
    t = TableFolder(spark, odd)
    v = vault.build_vault({n: t.read(n) for n in star.FEEDS})
    derived = vault.vault_to_star(v)
    fact = star.fct_rent(t.rent_feed, t.renter_feed, t.car_feed)
    single = t.rent_feed.groupBy("rent_code").agg(
        F.countDistinct("car_code").alias("c"), F.countDistinct("customer_no").alias("u")
    ).where("c = 1 AND u = 1").select("rent_code")
    cols = ["rent_code", "customer_no", "car_code"]
    a = derived.join(single, "rent_code").select(*cols, F.col("rent_cost").alias("cost"), F.col("rent_start_dttm").alias("s"))
    b = fact.join(single, "rent_code").select(*cols, "cost", F.col("start_rent_dttm").alias("s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_merge_matches_rebuild_and_is_idempotent(spark, odd, scratch):
    t = TableFolder(spark, odd)
    got = incremental.history_after_cutoff_merge(spark, t.renter_feed, f"{scratch}/h")
    full = vault.sat_customer_isactive(t.renter_feed).select("customer_no", "isactive", "valid_from_dttm", "valid_to_dttm")
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    late = t.renter_feed.where(F.col("load_dttm") >= ntz_literal(incremental.DEFAULT_CUTOFF))
    incremental.merge_activity_history(spark, f"{scratch}/h", late)
    again = incremental.read_activity_history(spark, f"{scratch}/h").select(*got.columns)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_rental_batches_are_applied_once_by_their_id(spark, odd, scratch):
    feed = TableFolder(spark, odd).rent_feed
    root, part = f"{scratch}/current", F.pmod(F.xxhash64("rent_code", "load_dttm"), F.lit(3))  # all load periods in each batch
    for k in (0, 1, 1, 2):
        current = incremental.apply_rental_batch(spark, root, feed.where(part == k), f"batch {k}")
    assert versioned.current_version(spark, root) == 3
    expected = incremental.merge_rentals(None, feed)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0


def test_merges_leave_untouched_partitions_alone(spark, odd, scratch):
    t = TableFolder(spark, odd)
    incremental.merge_activity_history(spark, f"{scratch}/h", t.renter_feed)
    before = {table: versioned.read_manifest(spark, f"{scratch}/h", table) for table in ("changes", "history")}
    incremental.merge_activity_history(spark, f"{scratch}/h", t.renter_feed.limit(1))
    for table, paths in before.items():
        after = versioned.read_manifest(spark, f"{scratch}/h", table)
        assert len(paths) > 10 and after.keys() == paths.keys() and sum(after[k] != paths[k] for k in paths) == 1
    incremental.merge_activity_history(spark, f"{scratch}/h", t.renter_feed.limit(0))
    assert versioned.read_manifest(spark, f"{scratch}/h", "history") == after

    # Made-up rentals: the second batch moves the only one of January to March.
    def rentals(code, start, load):
        row = dict(rent_code=code, rent_start_dttm=dt.datetime(2026, start, 1), load_dttm=dt.datetime(2026, load, 1))
        return spark.createDataFrame([tuple(row.get(c) for c in schemas.RENT_FEED.names)], schemas.RENT_FEED)

    incremental.apply_rental_batch(spark, f"{scratch}/r", rentals("a", 1, 4).union(rentals("b", 2, 4)), "first")
    february = versioned.read_manifest(spark, f"{scratch}/r", "current")["2026-02"]
    current = incremental.apply_rental_batch(spark, f"{scratch}/r", rentals("a", 3, 5), "second")
    assert sorted((r["rent_code"], r["rent_start_dttm"].month) for r in current.collect()) == [("a", 3), ("b", 2)]
    assert versioned.read_manifest(spark, f"{scratch}/r", "current").keys() == {"2026-02", "2026-03"}
    assert versioned.read_manifest(spark, f"{scratch}/r", "current")["2026-02"] == february


def test_keys_and_dependencies_match_a_search_of_all_sets(spark, odd):
    for name in ("renter_feed", "fine_feed"):
        table = TableFolder(spark, odd).read(name).drop("load_dttm", "source_id")
        rows, columns, keys = {tuple(r) for r in table.collect()}, range(len(table.columns)), []
        for size in range(1, len(columns) + 1):
            wider = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]
            keys += [s for s in wider if len({tuple(r[k] for k in s) for r in rows}) == len(rows)]
        seen = {(a, b): {(r[a], r[b]) for r in rows if None not in (r[a], r[b])} for a, b in permutations(columns, 2)}
        pairs = {(a, b) for (a, b), found in seen.items() if len(found) == len({x for x, _ in found})}
        want = {("key", ",".join(table.columns[k] for k in s), None) for s in keys} | {("dependency", table.columns[a], table.columns[b]) for a, b in pairs}
        assert set(keys_and_dependencies(table)) == want
        assert set(keys_and_dependencies(table, close_rows=40)) == want
    assert keys_and_dependencies(table.limit(0)) == []


def test_pairs_of_rows_rule_out_dependencies_before_they_are_counted(spark, odd):
    rows = TableFolder(spark, odd).rent_feed.drop("load_dttm", "source_id").distinct()
    keys, free = smallest_keys(rows)
    assert keys and ("car_code", "customer_no") in free
    assert determined_columns(rows, free) == determined_columns(rows)


def test_unbeaten_rows_are_those_that_no_row_beats(spark):
    rng = random.Random(3)
    points = [tuple(rng.randint(0, 9) for _ in range(3)) for _ in range(400)]
    beats = lambda a, b: a != b and all(x <= y for x, y in zip(a, b))
    got = skyline(spark.createDataFrame(points, "a long, b long, c long").repartition(5), ["a", "b", "c"])
    assert sorted(map(tuple, got.collect())) == sorted(p for p in points if not any(beats(q, p) for q in points))


def test_a_stopped_load_does_not_leak_into_another_batch(spark, odd, scratch, monkeypatch):
    batch = feeds(spark, odd)

    def stopped(*args):
        raise OSError("stopped before the commit")

    loads = [(star.load_star, "dim_customer"), (vault.load_vault, "h_customer")]
    changes = {True: split(batch, True)["renter_feed"], False: split(batch, False)["renter_feed"]}
    with monkeypatch.context() as m:
        m.setattr(versioned, "commit", stopped)
        for load, name in loads:
            with pytest.raises(OSError):
                load(spark, f"{scratch}/{name}", split(batch, True))
        with pytest.raises(OSError):
            incremental.merge_activity_history(spark, f"{scratch}/history", changes[True])
    for load, name in loads:
        load(spark, f"{scratch}/{name}", split(batch, False))
        load(spark, f"{scratch}/{name}-alone", split(batch, False))
        assert table_rows(spark, f"{scratch}/{name}", name) == table_rows(spark, f"{scratch}/{name}-alone", name)
    incremental.merge_activity_history(spark, f"{scratch}/history", changes[False])
    assert versioned.read_partitioned(spark, f"{scratch}/history", "changes").exceptAll(changes[False].distinct()).count() == 0


def test_bridges_point_at_versions_and_the_vault_gives_all_dimensions(spark, odd):
    tables = star.build_star(feeds(spark, odd))
    for kind in ("open", "close"):
        bridge, versions = (tables[n].select("version_id") for n in (f"rent_car_{kind}", f"dim_car_{kind}"))
        assert bridge.exceptAll(versions).count() == 0 and versions.exceptAll(bridge).count() == 0
    derived = vault.vault_dimensions(vault.build_vault(feeds(spark, odd)))
    for name, key in (("dim_licence", "licence_id"), ("dim_maintenance", "maintenance_id"), ("dim_fine", "fine_id")):
        assert derived[name].select(key).exceptAll(tables[name].select(key)).count() == 0
        assert derived[name].count() == tables[name].count()


def test_an_empty_commit_file_hides_no_version(spark, scratch):
    for k in range(3):
        version = versioned.next_version(spark, scratch)
        versioned.write_state(spark.range(k + 1), scratch, version, "t")
        versioned.commit(spark, scratch, version)
    open(f"{scratch}/{versioned.COMMITS}/000004", "w").close()
    assert versioned.current_version(spark, scratch) == 3
    assert versioned.read_current(spark, scratch, "t").count() == 3
    assert versioned.next_version(spark, scratch).startswith("000005-")


def test_identity_resolution_matches_union_find(spark, odd):
    t = TableFolder(spark, odd)
    pdf = t.renter_feed.select("customer_no", "passport", "licence_num").toPandas()
    edges = [(c, c) for c in pdf.customer_no.unique()]
    for doc in ("passport", "licence_num"):
        for _, grp in pdf.dropna(subset=[doc]).groupby(doc):
            holders = sorted(grp.customer_no.unique())
            edges += [(holders[0], h) for h in holders]
    want = union_find(edges)
    got = {r["customer_no"]: r["person_id"] for r in audit.customer_identity_resolution(t.renter_feed).collect()}
    assert got == want
    sizes = pd.Series(want).value_counts()
    got_sizes = {r["customer_no"]: r["group_size"] for r in audit.customer_identity_resolution(t.renter_feed).collect()}
    assert all(got_sizes[c] == sizes[p] for c, p in want.items())


def test_crosswalk_components_match_union_find(spark, odd):
    t = TableFolder(spark, odd)
    pdf = t.city_links.toPandas().dropna().drop_duplicates()
    edges = [(("c", int(r.rs_city_id)), ("l", int(r.ok_city_id))) for r in pdf.itertuples()]
    comp = union_find(edges)
    got = {r["rs_city_id"]: (r["component_id"], r["n_cities"], r["n_locations"]) for r in crosswalk_components(t.city_links).collect()}
    for node, root in comp.items():
        if node[0] != "c":
            continue
        members = [n for n, r in comp.items() if r == root]
        cities = [n[1] for n in members if n[0] == "c"]
        assert got[node[1]] == (min(cities), len(cities), len(members) - len(cities))


def auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    y = np.asarray(labels).astype(bool)
    n1, n0 = y.sum(), (~y).sum()
    return (ranks[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fine_payment_model_ranks_held_out_fines(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    t = TableFolder(spark, folder)
    scores = fine_model.fine_payment_scores(t.fine_feed, t.rent_feed).toPandas()
    labels = fine_model.labelled_fines(t.fine_feed).toPandas()
    scored = scores.merge(labels, on=["customer_no", "fixed_dttm"])
    assert len(scored) == len(scores) == (labels.fixed_dttm >= pd.Timestamp(fine_model.DEFAULT_SPLIT)).sum()
    assert scores.p_paid.between(0, 1).all()
    assert auc(scored.label, scored.p_paid) >= 0.65


def test_exported_changes_bring_an_old_copy_up_to_date(spark, odd, scratch):
    batch = feeds(spark, odd)
    old, new = (star.build_star(f) for f in (split(batch, True), batch))
    listed = exports.export_changes(spark, batch, scratch, SPLIT)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for table, keys in exports.KEYS.items():
        changed = versioned.read_current(spark, scratch, table).drop("change")
        assert rows(old[table].join(changed, keys, "left_anti").select(new[table].columns).unionByName(changed)) == rows(new[table])
        assert changed.count() == listed.where(F.col("table_name") == table).count()
    assert exports.export_changes(spark, batch, scratch).count() == 0  # goes on where the last one ended
    assert exports.export_changes(spark, batch, f"{scratch}/first").where("change <> 'added'").count() == 0


def test_gaps_explain_the_unmatched_keys(spark, odd, scratch):
    gaps = reconcile.run_star_vault_dimension_gaps(spark, odd).where("in_star <> in_satellite").groupBy("table_name").count()
    counted = reconcile.run_star_vault_reconciliation(spark, odd).where("n_unmatched > 0").select("table_name", "n_unmatched")
    assert sorted(map(tuple, gaps.collect())) == sorted(map(tuple, counted.collect()))


def test_erased_customers_leave_rentals_and_no_traces(spark, odd, scratch):
    batch = feeds(spark, odd)
    gone = erasure.departed_customers(batch["renter_feed"])
    assert gone.count() > 0
    after = erasure.erase_customers(spark, batch, gone, f"{scratch}/once")
    totals = lambda df: df.agg(F.count("*"), F.sum("cost")).first()
    fact = star.build_star(batch)["fct_rent"]
    assert totals(after) == totals(fact) and after.join(gone, "customer_no", "left_semi").count() == 0
    found = erasure.remains({"fct_rent": fact, **{n: batch[n] for n in ("renter_feed", "fine_feed")}}, erasure.traces(batch, gone))
    assert "renter_feed" in {r["table_name"] for r in found.collect()}
    staged = {n: versioned.read_current(spark, f"{scratch}/once/star", f"stage_{n}") for n in star.FEEDS}
    erasure.erase_customers(spark, staged, gone, f"{scratch}/twice")
    for table in ("dim_customer", "dim_licence", "dim_fine", "fct_rent"):
        assert table_rows(spark, f"{scratch}/twice/star", table) == table_rows(spark, f"{scratch}/once/star", table)
    with pytest.raises(ValueError, match="already holds"):
        erasure.erase_customers(spark, staged, gone, f"{scratch}/once")


def test_search_for_erased_customers_works_out_their_traces_once(spark, odd):
    batch = feeds(spark, odd)
    found = erasure.traces(batch, erasure.departed_customers(batch["renter_feed"]))
    joins = lambda *names: erasure.remains({n: batch[n] for n in names}, found)._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins("renter_feed", "rent_feed", "fine_feed") == joins("renter_feed")
