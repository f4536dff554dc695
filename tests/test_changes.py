"""Refresh of corrected days, releases from quarantine and checks of new loads, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faregate.plans import journal, warehouse
from faregate.plans.jobs import restore_raw_trips
from faregate.plans.new_loads import read_checked_loads, validate_new_loads
from faregate.plans.refresh import compare_days, day_fingerprints, refresh_days
from faregate.plans.release import release_trips
from faregate.plans.validation import validate_trips_since
from faregate.plans.warehouse import Warehouse, read_clean_trips, read_quarantine, read_raw_trips
from faregate.schemas import LANDED_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA
from tests.test_jobs import CLOCK, D1, D2, D3, D5, landed_trip

LOADED = dt.datetime(2025, 1, 9, 5, 0)


def stored_trip(day, minute, loaded=LOADED, **changes):
    row = landed_trip(day, minute, **changes)
    del row["source_file"]
    return row | {"partition_date": day, "ingestion_date": loaded}


def raw_table(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIPS_SCHEMA)


class Stop(Exception):
    """Made up for the tests: the job ends here."""


def stop_at_write(monkeypatch, number):
    """Let the journal's n-th write to a table or to its notes end the job."""
    left = [number]

    def counted(write):
        def stopping(*args, **kwargs):
            left[0] -= 1
            if left[0] == 0:
                raise Stop
            return write(*args, **kwargs)

        return stopping

    monkeypatch.setattr(journal, "overwrite_partitions", counted(warehouse.overwrite_partitions))
    monkeypatch.setattr(journal.Journal, "_write_note", counted(journal.Journal._write_note))


def test_corrected_day_is_reloaded_though_its_count_is_the_same(spark, tmp_path):
    """One value moved to the next column, one NaN for a NULL, a repeat gone for a new row, and a day without rows."""
    landed = [landed_trip(D1, 0), landed_trip(D1, 1, extra=None, mta_tax=2.0), landed_trip(D2, 0), landed_trip(D2, 1, tip_amount=float("nan"))]
    landed += [landed_trip(D3, 0), landed_trip(D3, 0), landed_trip(D3, 7)]
    stored = [stored_trip(D1, 0), stored_trip(D1, 1, extra=2.0, mta_tax=None), stored_trip(D2, 1), stored_trip(D2, 0)]
    stored += [stored_trip(D3, 0)] * 3 + [stored_trip(D5, 0), stored_trip(dt.date(2025, 2, 1), 0)]
    trips = spark.createDataFrame(landed, LANDED_TRIPS_SCHEMA)
    path = str(tmp_path / "raw")
    restore_raw_trips(raw_table(spark, stored), path)
    report = {r[0]: tuple(r)[1:] for r in refresh_days(spark, trips, path, D1, D5, CLOCK).collect()}
    assert report == {
        D1: (2, 2, 1, 1, "replace"),
        D2: (2, 2, 0, 0, "skip"),
        D3: (3, 3, 1, 1, "replace"),
        dt.date(2025, 1, 4): (0, 0, 0, 0, "load"),
        D5: (1, 0, 1, 0, "replace"),
    }
    after = read_raw_trips(spark, path)
    assert Counter(r[0] for r in after.select("partition_date").collect()) == {D1: 2, D2: 2, D3: 3, dt.date(2025, 2, 1): 1}
    assert after.where(F.col("ingestion_date") == F.lit(LOADED)).count() == 3
    again = compare_days(spark, after, trips, D1, D5).collect()
    assert all(r["action"] == "skip" for r in again if r["incoming_rows"]) and not sum(r["removed_rows"] + r["added_rows"] for r in again)


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [stored_trip(D1, m) for m in range(20)] + [stored_trip(D1, 0)]
    prints = lambda rows, parts: day_fingerprints(raw_table(spark, rows).repartition(parts)).collect()
    assert prints(rows, 1) == prints(rows[::-1], 4) != prints(rows[:-1] + [stored_trip(D1, 1)], 4)


def failing_trips():
    only_passengers = [stored_trip(D1, m, passenger_count=0) for m in range(3)] + [stored_trip(D1, 0, passenger_count=0)]
    both = [stored_trip(D1, 8, passenger_count=None, trip_distance=0.0), stored_trip(D2, 8, passenger_count=None, trip_distance=0.0)]
    return only_passengers, both, [stored_trip(D3, 1, passenger_count=0, tpep_dropoff_datetime=dt.datetime(2025, 1, 3, 9, 0, 0, 123456))]


def state(spark, wh):
    clean = Counter((r["partition_date"], r["tpep_pickup_datetime"]) for r in read_clean_trips(spark, wh.clean_trips).collect())
    return clean, Counter((r["ingestion_date"], r["record_content"]) for r in read_quarantine(spark, wh.quarantine).collect())


def test_release_moves_trips_that_fail_only_waived_rules(spark, tmp_path):
    only, both, exact = failing_trips()
    wh = Warehouse(str(tmp_path))
    validate_trips_since(raw_table(spark, only + both + exact + [stored_trip(D1, 5)]), wh.quarantine, D1, CLOCK)
    with pytest.raises(ValueError, match="T9"):
        release_trips(spark, wh, ["T2", "T9"])
    assert release_trips(spark, wh, []).count() == 0
    released = release_trips(spark, wh, ["T2"]).collect()
    assert Counter(map(tuple, released)) == Counter(map(tuple, raw_table(spark, only + exact).collect()))
    assert {r["ingestion_date"] for r in read_quarantine(spark, wh.quarantine).collect()} == {D1, D2}
    assert release_trips(spark, wh, ["T2"]).count() == 0 and sum(state(spark, wh)[0].values()) == 5
    assert release_trips(spark, wh, ["T1", "T2", "T3", "T4", "T5", "T6"]).count() == 2
    assert read_quarantine(spark, wh.quarantine).count() == 0


@pytest.mark.parametrize("write", range(1, 5))
def test_stopped_release_is_finished_by_the_next_run(spark, tmp_path, monkeypatch, write):
    only, both, exact = failing_trips()
    whole, cut = Warehouse(str(tmp_path / "whole")), Warehouse(str(tmp_path / "cut"))
    for wh in (whole, cut):
        validate_trips_since(raw_table(spark, only + both + exact), wh.quarantine, D1, CLOCK)
    release_trips(spark, whole)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        stop_at_write(patched, write)
        release_trips(spark, cut)
    release_trips(spark, cut)
    assert state(spark, cut) == state(spark, whole)


@pytest.mark.parametrize("write", [None, 1, 2, 3, 4])
def test_every_load_is_checked_once(spark, tmp_path, monkeypatch, write):
    later = LOADED + dt.timedelta(days=1)
    first = [stored_trip(D1, 0), stored_trip(D1, 1, passenger_count=0), stored_trip(D1, 1, passenger_count=0), stored_trip(D2, 0)]
    second = [stored_trip(D1, 1, later, passenger_count=0), stored_trip(D3, 0, later, trip_distance=None)]
    wh = Warehouse(str(tmp_path))
    assert validate_new_loads(spark, raw_table(spark, first), wh, CLOCK) == 2
    everything = raw_table(spark, first + second)
    if write:
        with monkeypatch.context() as patched, pytest.raises(Stop):
            stop_at_write(patched, write)
            validate_new_loads(spark, everything, wh, CLOCK)
    validate_new_loads(spark, everything, wh, CLOCK)
    assert validate_new_loads(spark, everything, wh, CLOCK) == 0
    assert sorted(map(tuple, read_checked_loads(spark, wh.checked_loads).collect())) == [
        (D1, LOADED, 1, 3, 2), (D1, later, 2, 1, 1), (D2, LOADED, 1, 1, 0), (D3, later, 2, 1, 1),
    ]
    assert Counter(r["ingestion_date"] for r in read_quarantine(spark, wh.quarantine).collect()) == {D1: 3, D3: 1}
