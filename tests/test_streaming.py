"""Streams end with the batch answer, whatever the batching, and restart without double counting.

The tests split a table into several Parquet files (the stream's arrivals), process some,
stop, add the rest and restart from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import regional
from ledgerline.plans.warehouse import vault
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming import aggregates, alarms, upserts, windows
from ledgerline.streaming.common import read_published, run_until_caught_up
from tests.oracle import assert_same


def arrivals(spark, folder, name, parts, scratch, order_by="load_dttm"):
    """Write the table as ``parts`` files, in shuffled order when ``order_by`` is None."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    key = F.rand(5) if order_by is None or order_by not in df.columns else F.col(order_by)
    chunks = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(key))).persist()
    out = []
    for i in range(1, parts + 1):
        path = f"{scratch}/{name}_parts/part{i}"
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def stream_dir(spark, name, scratch):
    return spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}_in")


def move_in(paths, scratch, name):
    target = f"{scratch}/{name}_in"
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, f"{os.path.basename(p)}-{f}"))


@pytest.mark.parametrize("order", ["load_dttm", None])
def test_price_stats_stream_restart(spark, odd, scratch, order):
    parts = arrivals(spark, odd, "price_reports", 4, scratch, order)
    watch = TableFolder(spark, odd).watch_products
    move_in(parts[:2], scratch, "price_reports")
    run_until_caught_up(aggregates.maintain_price_stats(stream_dir(spark, "price_reports", scratch), watch, f"{scratch}/t", f"{scratch}/ck"))
    move_in(parts[2:], scratch, "price_reports")
    run_until_caught_up(aggregates.maintain_price_stats(stream_dir(spark, "price_reports", scratch), watch, f"{scratch}/t", f"{scratch}/ck"))
    assert_same(read_published(spark, f"{scratch}/t"), odd, regional.PRICE_STATS_SQL)


def test_birthdays_stream_restart(spark, odd, scratch):
    parts = arrivals(spark, odd, "members", 3, scratch, None)
    move_in(parts[:1], scratch, "members")
    run_until_caught_up(aggregates.maintain_birthdays(stream_dir(spark, "members", scratch), f"{scratch}/t", f"{scratch}/ck"))
    move_in(parts[1:], scratch, "members")
    run_until_caught_up(aggregates.maintain_birthdays(stream_dir(spark, "members", scratch), f"{scratch}/t", f"{scratch}/ck"))
    assert_same(read_published(spark, f"{scratch}/t"), odd, regional.BIRTHDAYS_BY_MONTH_SQL)


def test_fine_upsert_in_any_order_and_replay(spark, odd, scratch):
    parts = arrivals(spark, odd, "fine_feed", 4, scratch, None)
    move_in(parts[:3], scratch, "fine_feed")
    run_until_caught_up(upserts.maintain_fine_satellite(stream_dir(spark, "fine_feed", scratch), f"{scratch}/t", f"{scratch}/ck"))
    move_in(parts[3:], scratch, "fine_feed")
    run_until_caught_up(upserts.maintain_fine_satellite(stream_dir(spark, "fine_feed", scratch), f"{scratch}/t", f"{scratch}/ck"))
    table = upserts.read_fine_satellite(spark, f"{scratch}/t").select(*upserts.FINE_COLUMNS)
    assert_same(table, odd, upserts.FINE_FEED_STREAMING_UPSERT_SQL)
    # Replaying a whole delivery batch into the table changes nothing.
    replay = upserts.merge_fines(table, spark.read.parquet(parts[0])).select(*upserts.FINE_COLUMNS)
    assert replay.exceptAll(table).count() == 0 and table.exceptAll(replay).count() == 0
    # Each batch rewrote only the months it touched: the last batch's folder holds no more months
    # than its deliveries name.
    manifest = versioned.read_manifest(spark, f"{scratch}/t", "s_customer_fine")
    last = max(p.split("/v")[-1].split("/")[0] for p in manifest.values())
    months_last = spark.read.parquet(parts[3]).select(F.trunc(F.to_date("fixed_dttm"), "month")).distinct().count()
    assert sum(1 for p in manifest.values() if f"/v{last}/" in p) == months_last


def test_car_state_stream_with_late_events(spark, odd, scratch):
    parts = arrivals(spark, odd, "rent_events", 3, scratch, None)
    move_in(parts[:2], scratch, "rent_events")
    run_until_caught_up(upserts.maintain_car_state(stream_dir(spark, "rent_events", scratch), f"{scratch}/t", f"{scratch}/ck"))
    move_in(parts[2:], scratch, "rent_events")
    run_until_caught_up(upserts.maintain_car_state(stream_dir(spark, "rent_events", scratch), f"{scratch}/t", f"{scratch}/ck"))
    assert_same(versioned.read_current(spark, f"{scratch}/t", "state"), odd, upserts.RENT_EVENTS_CURRENT_STATE_STREAMING_SQL)


def test_hourly_windows_any_order_and_late_side_output(spark, odd, scratch):
    parts = arrivals(spark, odd, "rent_feed", 3, scratch, None)
    move_in(parts, scratch, "rent_feed")
    run_until_caught_up(windows.maintain_hourly_starts(stream_dir(spark, "rent_feed", scratch), f"{scratch}/t", f"{scratch}/ck"))
    assert_same(windows.hourly_counts(spark, f"{scratch}/t"), odd, windows.HOURLY_RENTAL_STARTS_WINDOWED_SQL)
    late = spark.read.parquet(f"{scratch}/t/late")
    rent = TableFolder(spark, odd).rent_feed
    expected_late = windows.assign_windows(rent).where(~F.col("on_time")).count()
    assert late.count() == expected_late
    latest = windows.emitted_windows(spark, f"{scratch}/t").groupBy("window_start").agg(F.max_by("n_rentals", "emitted_in_batch").alias("n"))
    final = windows.hourly_counts(spark, f"{scratch}/t").where(F.col("window_end") + F.expr("INTERVAL 24 HOURS") < F.lit(rent.agg(F.max("load_dttm")).first()[0]))
    assert latest.exceptAll(final.select("window_start", "n_rentals")).count() == 0 and latest.count() == final.count()


def test_a_window_is_emitted_again_when_a_late_delivery_counts(spark, scratch):
    # Made-up rentals: the third batch brings one that counts after its window was emitted, the fourth a repeated one.
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    batches = [[("a", day(1, 5), day(1, 6))], [("b", day(9), day(9))], [("c", day(1, 5), day(1, 7))], [("c", day(1, 5), day(1, 7)), ("d", day(9), day(9))]]
    for k, rows in enumerate(batches):
        rows = [tuple(dict(rent_code=r, rent_start_dttm=s, load_dttm=l).get(c) for c in schemas.RENT_FEED.names) for r, s, l in rows]
        spark.createDataFrame(rows, schemas.RENT_FEED).coalesce(1).write.parquet(f"{scratch}/rents{k}")
        move_in([f"{scratch}/rents{k}"], scratch, "rent_feed")
        run_until_caught_up(windows.maintain_hourly_starts(stream_dir(spark, "rent_feed", scratch), f"{scratch}/t", f"{scratch}/ck"))
    emitted = windows.emitted_windows(spark, f"{scratch}/t").orderBy("emitted_in_batch").collect()
    assert [(r["window_start"], r["n_rentals"], r["emitted_in_batch"]) for r in emitted] == [(day(1, 5), 1, 1), (day(1, 5), 2, 2)]


@pytest.mark.parametrize("parts", [1, 4])
def test_alarms_are_the_same_in_any_batching(spark, odd, scratch, parts):
    paths = arrivals(spark, odd, "rent_events", parts, scratch)
    for chunk in (paths[:2], paths[2:]):
        move_in(chunk, scratch, "rent_events")
        run_until_caught_up(alarms.maintain_alarms(stream_dir(spark, "rent_events", scratch), f"{scratch}/t", f"{scratch}/ck"))
    assert_same(alarms.raised_alarms(spark, f"{scratch}/t"), odd, alarms.UNCLOSED_RENTAL_ALARMS_STREAMING_SQL)
    events = TableFolder(spark, odd).rent_events
    clock = events.agg(F.max("load_dttm")).first()[0]
    kept = versioned.read_current(spark, f"{scratch}/t", "closes")
    assert kept.where(F.col("closed_at") + F.expr("INTERVAL 48 HOURS") <= F.lit(clock)).count() == 0
    late = events.where("lower(trim(event_kind)) in ('open', 'close') and load_dttm > event_dttm + INTERVAL 24 HOURS").count()
    assert spark.read.parquet(f"{scratch}/t/late").count() == late


def test_streams_survive_late_and_empty_batches(spark, odd, scratch):
    t = TableFolder(spark, odd)
    late = windows.assign_windows(t.rent_feed).where("not on_time").select(*t.rent_feed.columns)
    for k, rows in enumerate([late, t.rent_feed.limit(0), t.rent_feed]):
        rows.coalesce(1).write.parquet(f"{scratch}/rents{k}")
        move_in([f"{scratch}/rents{k}"], scratch, "rent_feed")
        run_until_caught_up(windows.maintain_hourly_starts(stream_dir(spark, "rent_feed", scratch), f"{scratch}/t", f"{scratch}/ck"))
        if k == 0:
            assert windows.hourly_counts(spark, f"{scratch}/t").count() == 0
    assert_same(windows.hourly_counts(spark, f"{scratch}/t"), odd, windows.HOURLY_RENTAL_STARTS_WINDOWED_SQL)
    assert windows.late_counts(spark, f"{scratch}/t").agg(F.sum("n_late")).first()[0] == 2 * late.count()
    for k, rows in enumerate([t.fine_feed.limit(0), t.fine_feed]):
        rows.coalesce(1).write.parquet(f"{scratch}/fines{k}")
        move_in([f"{scratch}/fines{k}"], scratch, "fine_feed")
        run_until_caught_up(upserts.maintain_fine_satellite(stream_dir(spark, "fine_feed", scratch), f"{scratch}/f", f"{scratch}/fk"))
    assert_same(upserts.read_fine_satellite(spark, f"{scratch}/f").select(*upserts.FINE_COLUMNS), odd, upserts.FINE_FEED_STREAMING_UPSERT_SQL)


def test_undated_rows_of_earlier_batches_are_kept(spark, scratch):
    # Made-up fines and events without a time, one in each of two batches.
    for k, code in enumerate(["a", "b"]):
        fine, event = dict(customer_no=code, fine_reason="r"), dict(rent_code=code, event_kind="open", place="p")
        for name, row in (("fine_feed", fine), ("rent_events", event)):
            schema = schemas.TABLES[name]
            spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).coalesce(1).write.parquet(f"{scratch}/{name}{k}")
            move_in([f"{scratch}/{name}{k}"], scratch, name)
        run_until_caught_up(upserts.maintain_fine_satellite(stream_dir(spark, "fine_feed", scratch), f"{scratch}/f", f"{scratch}/fk"))
        run_until_caught_up(upserts.maintain_car_state(stream_dir(spark, "rent_events", scratch), f"{scratch}/e", f"{scratch}/ek"))
    assert {r["customer_no"] for r in upserts.read_fine_satellite(spark, f"{scratch}/f").collect()} == {"a", "b"}
    assert {r["rent_code"] for r in versioned.read_partitioned(spark, f"{scratch}/e", "events").collect()} == {"a", "b"}
