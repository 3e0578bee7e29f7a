"""Streaming jobs over landing folders built here, file by file, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq

from shelfwise.plans import streams
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import sales_stream, snapshot_stream

D = dt.date


def line(day, oid, sku, store, units, sales, ingested):
    return (day, oid, sku, store, "Store", units, None if sales is None else Decimal(sales), Decimal("0.00"),
            Decimal("0.00"), 0, None, None, ingested)


def land(spark, folder, name, rows, schema):
    """Drop one Parquet file into the landing folder, as an upstream loader would."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")


def test_incremental_load_skips_repeats_across_batches_and_restarts(spark, tmp_path):
    src, target, ck = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ck")
    t1, t2 = dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 2, 20, 1)
    a = line(D(2024, 1, 1), "O1", "S1", "T1", 2, "10.00", t1)
    b = line(D(2024, 1, 1), None, "S1", "T1", None, None, t1)          # nulls in several columns
    late = line(D(2024, 1, 3), "O3", "S2", "T1", 1, "5.00", t2)          # 48 days late
    land(spark, src, "day1", [a, a, b], SCHEMAS["fact_sales"])
    out = sales_stream.incremental_sales_load(spark, src, target, ck, max_files_per_trigger=1)
    assert out.count() == 2
    land(spark, src, "day2", [a, b, late, late], SCHEMAS["fact_sales"])   # repeats of earlier lines
    out = sales_stream.incremental_sales_load(spark, src, target, ck, max_files_per_trigger=1)
    rows = sorted(out.collect(), key=lambda r: (r.order_date, r.order_id or ""))
    assert len(rows) == 3
    assert {r.order_date for r in rows} == {D(2024, 1, 1), D(2024, 1, 3)}
    again = sales_stream.incremental_sales_load(spark, src, target, ck, max_files_per_trigger=1)
    assert again.count() == 3


def test_store_day_sales_and_weekly_sales_over_batches(spark, tmp_path):
    src = str(tmp_path / "landing")
    t = dt.datetime(2024, 1, 2, 1)
    a = line(D(2024, 1, 1), "O1", "S1", "T1", 2, "10.00", t)
    c = line(D(2024, 1, 1), "O2", "S1", "T1", 1, "4.00", t)
    very_late = line(D(2024, 1, 2), "O9", "S1", "T1", 3, "7.00", dt.datetime(2024, 1, 15, 0, 0))
    land(spark, src, "f1", [a, a], SCHEMAS["fact_sales"])
    land(spark, src, "f2", [a, c, very_late], SCHEMAS["fact_sales"])
    sd = sales_stream.store_day_sales(spark, src, str(tmp_path / "sd"), str(tmp_path / "sdck"), 1)
    got = {(r.store, r.order_date): (r.lines, r.sales, r.units) for r in sd.collect()}
    assert got == {("T1", D(2024, 1, 1)): (2, Decimal("14.00"), 3), ("T1", D(2024, 1, 2)): (1, Decimal("7.00"), 3)}
    wk = sales_stream.weekly_sales_stream(spark, src, str(tmp_path / "wk"), str(tmp_path / "wkck"), 14, 1)
    r = wk.first()
    # repeats count; the line ingested exactly at the week's close (2024-01-15 00:00 UTC) is late
    assert (r.week_start, r.sales, r.units, r.late_lines) == (D(2024, 1, 1), Decimal("34.00"), 7, 1)


def test_snapshot_upsert_replaces_reloaded_day(spark, tmp_path):
    src, target, ck = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ck")
    schema = SCHEMAS["stock_snapshots"]
    land(spark, src, "d1", [(D(2024, 1, 1), "S1", "T1", 5), (D(2024, 1, 1), "S2", "T1", None),
                            (D(2024, 1, 1), "S1", "T1", 5)], schema)
    land(spark, src, "d2", [(D(2024, 1, 2), "S1", "T1", 4)], schema)
    snapshot_stream.snapshot_upsert(spark, src, target, ck, max_files_per_trigger=1)
    land(spark, src, "d3", [(D(2024, 1, 1), "S1", "T1", 7)], schema)           # day 1 reloaded for one key
    out = snapshot_stream.snapshot_upsert(spark, src, target, ck, max_files_per_trigger=1)
    got = {(r.snapshot_date, r.sku, r.store): r.on_hand_units for r in out.collect()}
    assert got == {(D(2024, 1, 1), "S1", "T1"): 7, (D(2024, 1, 1), "S2", "T1"): None, (D(2024, 1, 2), "S1", "T1"): 4}


def test_stockout_alerts_carry_state_across_batches(spark, tmp_path):
    src = str(tmp_path / "landing")
    schema = SCHEMAS["stock_snapshots"]
    days = [(D(2024, 1, 1), 3), (D(2024, 1, 2), 0), (D(2024, 1, 3), 0), (D(2024, 1, 4), None), (D(2024, 1, 5), 2),
            (D(2024, 1, 6), 0)]
    for i, (d, v) in enumerate(days):
        rows = [(d, "S1", "T1", v), (d, "S1", "T1", v)]
        if i == 0:
            rows.append((d, "S2", "T1", 0))                                  # first snapshot already empty
        land(spark, src, f"d{i}", rows, schema)
    out = snapshot_stream.stockout_alerts(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), 1)
    got = sorted((r.sku, r.snapshot_date, r.prev_on_hand) for r in out.collect())
    assert got == [("S1", D(2024, 1, 2), 3), ("S1", D(2024, 1, 6), 2), ("S2", D(2024, 1, 1), None)]


def test_replayed_upsert_restores_a_partition_damaged_during_the_swap(spark, tmp_path):
    from shelfwise.streaming.sinks import upsert_partitions
    schema = SCHEMAS["stock_snapshots"]
    target, staging = str(tmp_path / "target"), str(tmp_path / "staging")
    day = D(2024, 1, 1)
    def rows(data):
        return spark.createDataFrame(data, schema)
    upsert_partitions(rows([(day, "K1", "T1", 1), (day, "K2", "T1", 2)]), target, ["snapshot_date", "sku", "store"],
                      "snapshot_date", staging, schema, batch_id=0)
    batch = rows([(day, "K1", "T1", 10)])
    upsert_partitions(batch, target, ["snapshot_date", "sku", "store"], "snapshot_date", staging, schema, batch_id=1)
    # a stop inside the partition swap leaves the day with only part of its rows
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(target))
    upsert_partitions(batch, target, ["snapshot_date", "sku", "store"], "snapshot_date", staging, schema, batch_id=1)
    got = {r.sku: r.on_hand_units for r in spark.read.schema(schema).parquet(target).collect()}
    assert got == {"K1": 10, "K2": 2}


def test_store_day_sales_counts_lines_loaded_a_week_behind_the_others(spark, tmp_path):
    src = str(tmp_path / "landing")
    for k, (order, loaded) in enumerate([("O1", 9), ("O2", 10), ("O3", 2)]):
        land(spark, src, f"f{k}", [line(D(2024, 1, 1), order, "S1", "T1", 1, "1.00", dt.datetime(2024, 1, loaded))],
             SCHEMAS["fact_sales"])
    out = sales_stream.store_day_sales(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), 1)
    assert [(r.lines, r.sales) for r in out.collect()] == [(3, Decimal("3.00"))]


def test_alerts_for_a_new_store_whose_history_arrives_weeks_late(spark, tmp_path):
    src, schema = str(tmp_path / "landing"), SCHEMAS["stock_snapshots"]
    land(spark, src, "a", [(D(2024, 2, 1), "S1", "T1", 3)], schema)
    land(spark, src, "b", [(D(2024, 2, 2), "S1", "T1", 3)], schema)
    land(spark, src, "c", [(D(2024, 1, 5), "S1", "T2", 2), (D(2024, 1, 6), "S1", "T2", 0)], schema)
    out = snapshot_stream.stockout_alerts(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), 1)
    assert [(r.store, r.snapshot_date) for r in out.collect()] == [("T2", D(2024, 1, 6))]


def test_a_day_and_its_reload_in_one_batch_keep_the_newer_file(spark, tmp_path):
    src, schema = str(tmp_path / "landing"), SCHEMAS["stock_snapshots"]
    for name, count, time in (("b-first", 5, 1_700_000_000), ("a-reload", 7, 1_700_000_100)):
        land(spark, src, name, [(D(2024, 1, 1), f"S{k}", "T1", count) for k in range(20)], schema)
        os.utime(f"{src}/{name}.parquet", (time, time))
    out = snapshot_stream.snapshot_upsert(spark, src, str(tmp_path / "target"), str(tmp_path / "ck"))
    assert {r.on_hand_units for r in out.collect()} == {7}


def test_a_replaced_table_file_is_read_anew(spark, tmp_path):
    one = line(D(2024, 1, 1), "O1", "S1", "T1", 1, "1.00", dt.datetime(2024, 1, 2))
    two = line(D(2024, 1, 1), "O2", "S1", "T1", 1, "2.00", dt.datetime(2024, 1, 2))
    for lines in ([one], [one, two]):
        land(spark, str(tmp_path), "fact_sales", lines, SCHEMAS["fact_sales"])
        assert streams.sales_incremental_load(spark, str(tmp_path)).count() == len(lines)
        assert streams.sales_incremental_load(spark, str(tmp_path)).count() == len(lines)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    """Days of four pairs over five months, in several orders and batch sizes, with gaps, nulls and repeats."""
    pick, schema = random.Random(8), SCHEMAS["stock_snapshots"]
    days = [D(2024, 1, 20) + dt.timedelta(days=9 * k) for k in range(14)]
    counts = [(d, sku, store, pick.choice((0, 0, 2, None))) for d in days for sku in ("S1", "S2") for store in ("T1", "T2")
              if pick.random() < 0.8]
    want = set()
    for pair in {(sku, store) for _, sku, store, _ in counts}:
        before = None
        for day, *own, count in counts:
            if tuple(own) == pair and count is not None:
                if count == 0 and before != 0:
                    want.add((*pair, day, before))
                before = count
    assert want
    for attempt, (size, restarts) in enumerate([(60, False), (9, False), (5, True)]):
        src, out, ck = (str(tmp_path / f"{name}{attempt}") for name in ("landing", "out", "ck"))
        pick.shuffle(counts)
        for k in range(0, len(counts), size):
            land(spark, src, f"f{k:03}", [*counts[k:k + size], counts[0]], schema)
            if restarts:
                snapshot_stream.stockout_alerts(spark, src, out, ck, 1)
        assert {tuple(r) for r in snapshot_stream.stockout_alerts(spark, src, out, ck, 1).collect()} == want


def test_a_late_count_withdraws_the_only_alert_of_a_month(spark, tmp_path):
    src, schema = str(tmp_path / "landing"), SCHEMAS["stock_snapshots"]
    places = src, str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, src, "a", [(D(2024, 1, 5), "S1", "T1", 4), (D(2024, 3, 1), "S1", "T1", 0)], schema)
    assert [r.prev_on_hand for r in snapshot_stream.stockout_alerts(spark, *places).collect()] == [4]
    land(spark, src, "b", [(D(2024, 1, 9), "S1", "T1", 0)], schema)
    assert [(r.snapshot_date, r.prev_on_hand) for r in snapshot_stream.stockout_alerts(spark, *places).collect()] == [
        (D(2024, 1, 9), 4)]


def test_store_day_totals_come_from_one_read_of_the_lines(spark, tmp_path, monkeypatch):
    """The first batch is totalled from its cached lines, and no batch totals its lines more than once."""
    src, seen = str(tmp_path / "landing"), []
    merge, upsert = sales_stream.merge_new_lines, sales_stream.upsert_partitions

    def merged(batch, target, then=None):
        def look(stored):
            seen.append(("files", bool(stored.inputFiles())))
            then(stored)
        merge(batch, target, look)

    def upserted(rows, *args, **kwargs):
        seen.append(("cached", rows.is_cached))
        upsert(rows, *args, **kwargs)

    monkeypatch.setattr(sales_stream, "merge_new_lines", merged)
    monkeypatch.setattr(sales_stream, "upsert_partitions", upserted)
    t = dt.datetime(2024, 1, 2, 1)
    a, b, c = (line(D(2024, 1, day), f"O{k}", "S1", store, k, sales, t)
               for k, day, store, sales in ((1, 1, "T1", "1.00"), (2, 2, None, "2.00"), (3, 1, "T1", None)))
    undated = line(None, "O4", "S1", "T1", 4, "4.00", t)
    for name, rows in (("f1", [a, a, b, undated]), ("f2", [a, c, c])):
        land(spark, src, name, rows, SCHEMAS["fact_sales"])
        found = sales_stream.store_day_sales(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        ("T1", D(2024, 1, 1), 2, Decimal("1.00"), 4), (None, D(2024, 1, 2), 1, Decimal("2.00"), 2)]
    assert seen == [("files", False), ("cached", True), ("files", True), ("cached", True)]
