"""Readers of landed files: written here in their source formats and read back."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from faregate.schemas import TRIP_SOURCE_SCHEMA, conform
from faregate.sources.documents import permits_in_window, read_permits_json, read_poi_json, read_weather_json
from faregate.sources.zones import read_zone_csv


def test_zone_csv_tokens(spark, tmp_path):
    # Made-up lookup rows in the quoted CSV layout, with Windows line ends.
    text = (
        '"LocationID","Borough","Zone","service_zone"\r\n'
        '31,"Harbour","Ferry Pier","Quays"\r\n'
        '32,"Uplands","N/A","N/A"\r\n'
        '33,"N/A","Old Mill","N/A"\r\n'
        '7,"Queens","","Boro Zone"\r\n'
        '8," ","Trailing ","NULL"\r\n'
    )
    path = tmp_path / "zones.csv"
    path.write_text(text, encoding="utf-8")
    got = {r["LocationID"]: tuple(r)[1:] for r in read_zone_csv(spark, str(path)).collect()}
    assert got[31] == ("Harbour", "Ferry Pier", "Quays")
    assert got[32] == ("Uplands", None, None)
    assert got[33] == (None, "Old Mill", None)
    assert got[7] == ("Queens", None, "Boro Zone")
    assert got[8] == (" ", "Trailing ", None)


def test_weather_json_keeps_nine_keys(spark, tmp_path):
    doc = {
        "latitude": 40.7, "longitude": -74.0, "generationtime_ms": 6.2, "utc_offset_seconds": 0, "timezone": "GMT",
        "timezone_abbreviation": "GMT", "elevation": 10.0, "extra_key": 1,
        "hourly_units": {"time": "iso8601", "temperature_2m": "°C", "precipitation": "mm"},
        "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.5, None], "precipitation": [0.0, 0.2]},
    }
    (tmp_path / "w1.json").write_text(json.dumps(doc))
    (tmp_path / "w2.json").write_text(json.dumps({"latitude": 41.0}))
    rows = {r["latitude"]: r for r in read_weather_json(spark, str(tmp_path)).collect()}
    assert len(rows[40.7]) == 9 and "extra_key" not in rows[40.7].asDict()
    assert rows[40.7]["hourly"]["temperature_2m"] == [1.5, None]
    assert rows[41.0]["timezone"] is None and rows[41.0]["hourly"] is None


def test_permit_window_bounds(spark, tmp_path):
    lines = [
        {"event_id": 1, "start_date": "2025-01-01T00:00:00.000"},
        {"event_id": 2, "start_date": "2025-01-31T23:59:59.999"},
        {"event_id": 3, "start_date": "2025-02-01T00:00:00.000"},
        {"event_id": 4, "start_date": "2024-12-31T23:59:59.999"},
        {"event_id": 5, "start_date": "not a time"},
        {"event_id": 6, "start_date": None},
        {"event_id": 7, "start_date": "2025-02-30T10:00:00.000"},
    ]
    (tmp_path / "p.json").write_text("\n".join(json.dumps(x) for x in lines))
    permits = read_permits_json(spark, str(tmp_path))
    got = sorted(r["event_id"] for r in permits_in_window(permits, "2025-01-01", "2025-01-31").collect())
    assert got == [1, 2]


def test_poi_json_elements(spark, tmp_path):
    doc = {
        "area": "Manhattan",
        "fetched_at": "2025-02-03T18:23:26Z",
        "elements": [
            {"type": "node", "id": 1, "lat": 40.7, "lon": -73.9, "tags": {"amenity": "theatre;cinema", "name": "A"}},
            {"type": "way", "id": 2, "tags": {"amenity": "bus_station"}},
        ],
    }
    (tmp_path / "poi.json").write_text(json.dumps(doc))
    docs = read_poi_json(spark, str(tmp_path))
    els = docs.select(F.explode("elements").alias("e")).select("e.*").collect()
    assert [e["id"] for e in els] == [1, 2]
    assert els[0]["tags"]["amenity"] == "theatre;cinema" and els[1]["lat"] is None


def test_conform_matches_names_without_case_and_fails_bad_casts(spark):
    df = spark.createDataFrame([("7", 1.5, "x")], "vendorid string, TRIP_DISTANCE double, undeclared string")
    out = conform(df, TRIP_SOURCE_SCHEMA).first()
    assert out["VendorID"] == 7 and out["trip_distance"] == 1.5 and out["fare_amount"] is None
    assert "undeclared" not in conform(df, TRIP_SOURCE_SCHEMA).columns
    bad = spark.createDataFrame([("seven",)], "VendorID string")
    with pytest.raises(Exception, match="CAST|cast|NumberFormat|CAST_INVALID_INPUT"):
        conform(bad, TRIP_SOURCE_SCHEMA).collect()


def test_floating_values_under_an_integer_column(spark):
    schema = T.StructType([T.StructField("n", T.LongType())])
    whole = spark.createDataFrame([(2.0,), (float("nan"),), (None,)], "n double")
    assert [r["n"] for r in conform(whole, schema).collect()] == [2, None, None]
    with pytest.raises(Exception, match="not a whole number"):
        conform(spark.createDataFrame([(1.5,)], "n double"), schema).collect()
