"""Incomplete days, weather neighbours and zone history on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from faregate.plans.zone_history import name_pickups, read_zone_history, record_zones
from faregate.schemas import LANDED_TRIPS_SCHEMA, ZONE_SOURCE_SCHEMA
from tests.test_jobs import landed_trip


def test_zone_history_keeps_old_names(spark, tmp_path):
    path = str(tmp_path / "history")
    lookup = lambda *rows: spark.createDataFrame([(i, "B", zone, None) for i, zone in rows], ZONE_SOURCE_SCHEMA)
    first, second = lookup((1, "Old"), (2, None), (3, "Gone")), lookup((2, None), (1, "New"), (4, "Late"))
    assert record_zones(spark, first, path, "2025-01-01")
    assert not record_zones(spark, first, path, "2025-02-01")
    assert record_zones(spark, second, path, "2025-03-01") and record_zones(spark, second, path, "2025-03-01")
    assert not record_zones(spark, second, path, "2025-03-02")
    history = read_zone_history(spark, path)
    march = dt.date(2025, 3, 1)
    assert sorted((r["LocationID"], r["Zone"], r["valid_from"], r["valid_to"]) for r in history.where("LocationID <> 2").collect()) == [
        (1, "New", march, None), (1, "Old", None, march), (3, "Gone", None, march), (4, "Late", march, None),
    ]
    assert tuple(history.where("LocationID = 2").first()) == (2, "B", None, None, None, None)
    trips = [landed_trip(day, 0, PULocationID=zone) for day in (dt.date(2024, 1, 1), dt.date(2025, 2, 28), march) for zone in (1, 3, 4, None)]
    named = name_pickups(spark.createDataFrame(trips, LANDED_TRIPS_SCHEMA), history).orderBy("tpep_pickup_datetime", F.coalesce("PULocationID", F.lit(9)))
    assert [r["pu_Zone"] for r in named.collect()] == ["Old", "Gone", None, None] * 2 + ["New", None, "Late", None]
