"""Loading downloaded files and exporting reports, with small files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from faregate.plans import reports
from faregate.plans.source_files import load_source_folder, read_trip_files, write_trip_months
from faregate.schemas import TRIP_SOURCE_SCHEMA
from faregate.sources import landed
from tests.test_jobs import D1, landed_trip

HOURLY = {"time": ["2025-01-01T00:00"], "temperature_2m": [None], "precipitation": [0.5]}
ZONES = '"LocationID","Borough","Zone","service_zone"\n1,"Queens","A ""B"",\nC ","N/A"\n'


@pytest.fixture()
def files(spark, tmp_path):
    """A folder as a downloader leaves it, each JSON file one document on several lines."""
    root = tmp_path / "files"
    trips = [{k: v for k, v in landed_trip(D1, m).items() if k != "source_file"} for m in range(3)]
    spark.createDataFrame(trips, TRIP_SOURCE_SCHEMA).write.parquet(f"{root}/trips/yellow/2025/yellow_tripdata_2025-01.parquet")
    texts = {
        "geo/taxi_zone_lookup.csv": ZONES,
        "weather/openmeteo_hourly_2025-01-01_2025-01-31.json": json.dumps({"latitude": 40.7, "hourly": HOURLY, "extra": 1}, indent=1),
        "events/nyc_permitted_events_2025-01-01_2025-01-31.json": json.dumps([{"event_id": 1, "event_name": "a\nb"}, {"event_id": 2}], indent=1),
        "pois/osm_pois_staten_island.json": json.dumps({"version": 0.6, "elements": [{"type": "node", "id": 7, "tags": {"name": "é"}}]}, indent=1),
    }
    for name, text in texts.items():
        (root / name).parent.mkdir(exist_ok=True, parents=True)
        (root / name).write_text(text)
    return root


def test_downloaded_folder(spark, files, tmp_path):
    out = str(tmp_path / "tables")
    report = {r["table_name"]: (r["rows"], r["null_values"]) for r in load_source_folder(spark, str(files), out, whole_files=True).collect()}
    assert report == {"yellow_trips": (3, 27), "taxi_zones": (1, 1), "weather_docs": (1, 7), "permits": (2, 21), "poi_docs": (1, 0)}
    assert tuple(landed.taxi_zones(spark, out).first()) == (1, "Queens", 'A "B",\nC ', None)
    weather = landed.weather_docs(spark, out).first()
    assert (weather["start_date"], weather["end_date"]) == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    pois = landed.poi_docs(spark, out).first()
    assert pois["area"] == "Staten Island" and pois["elements"][0]["tags"] == {"name": "é"} and pois["fetched_at"]
    assert landed.yellow_trips(spark, out).first()["source_file"] == "yellow_tripdata_2025-01.parquet"


def test_trips_are_written_by_month_without_a_sort(spark, tmp_path):
    """Also when a month's file lies in two folders; a table that is there already stays as it is."""
    for place, month, minutes in (("a", "01", 2), ("b", "01", 3), ("b", "02", 4)):
        trips = [{k: v for k, v in landed_trip(D1, m).items() if k != "source_file"} for m in range(minutes)]
        spark.createDataFrame(trips, TRIP_SOURCE_SCHEMA).write.parquet(f"{tmp_path}/files/{place}/yellow_tripdata_2025-{month}.parquet")
    months, path = read_trip_files(spark, f"{tmp_path}/files"), landed.table_path(str(tmp_path), landed.YELLOW_TRIPS)
    write_trip_months(months, path)
    counts = {r[0]: r[1] for r in landed.yellow_trips(spark, str(tmp_path)).groupBy("source_file").count().collect()}
    assert counts == {"yellow_tripdata_2025-01.parquet": 5, "yellow_tripdata_2025-02.parquet": 4}
    with pytest.raises(PySparkException):
        write_trip_months(months, path)


@pytest.mark.parametrize(
    "name,text",
    [
        ("events/more.json", '{"event_id": 3}\n{"event_id": '),
        ("events/more.json", '{"event_id": "three"}'),
        ("weather/undated.json", '{"latitude": 1}'),
        ("geo/taxi_zone_lookup.csv", '"LocationID","Borough"\n1,"Queens"\n'),
        ("trips/yellow/2025/yellow_tripdata_2025-02.parquet", "not Parquet"),
    ],
)
def test_broken_files_fail_the_load(spark, files, tmp_path, name, text):
    for old in ("weather/openmeteo_hourly_2025-01-01_2025-01-31.json", "events/nyc_permitted_events_2025-01-01_2025-01-31.json", "pois/osm_pois_staten_island.json"):
        (files / old).write_text(json.dumps(json.loads((files / old).read_text())))
    (files / name).write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_source_folder(spark, str(files), str(tmp_path / "tables"))
