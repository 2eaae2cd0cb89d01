"""Test the rules for zero readings, weather and exports on cases small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from fitloom.plans.energy import compact_energy_exports
from fitloom.plans.energy.faults import ZeroReadingRules, classify_readings
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SCHEMAS, WEATHER_MEASURES

WINTER_HOURS = [*range(501), *range(8283, 8784)]

# Case name -> (meter, hours with zero readings, hours with other readings, hours expected to be flagged as faults).
SERIES_CASES = {
    "any electricity zero": (0, [7], [6, 8], [7]),
    "short steam run": (2, range(100, 147), [147], []),
    "long steam run": (2, range(100, 148), [148], range(100, 148)),
    "run cut by a reading": (2, [*range(100, 130), *range(131, 160)], [130], []),
    "run across a time gap": (
        2,
        [*range(100, 124), *range(900, 924)],
        [],
        [*range(100, 124), *range(900, 924)],
    ),
    "summer shutdown": (3, range(3000, 7501), [2999, 7501], []),
    "shutdown an hour early": (3, range(2999, 3047), [], range(2999, 3047)),
    "both winters": (1, WINTER_HOURS, [501], []),
    "one winter only": (1, range(501), [501], range(501)),
    "whole year": (1, range(8784), [], []),
    "winter without hour 500": (
        1,
        set(WINTER_HOURS) - {500},
        [501],
        set(WINTER_HOURS) - {500},
    ),
    "both winters and a summer fault": (
        1,
        [*WINTER_HOURS, *range(4000, 4050)],
        [501, 4050],
        range(4000, 4050),
    ),
    "short december run still counts": (1, [*range(501), 8283, 8783], [501], []),
}


def make_readings(table, series):
    records = [
        (building_id, meter, datetime(2016, 1, 1) + timedelta(hours=hour), value)
        for building_id, (meter, zero_hours, other_hours, *_) in enumerate(series)
        for hours, value in ((zero_hours, 0.0), (other_hours, float("nan")))
        for hour in hours
    ]
    return table(
        SCHEMAS["meter_readings"],
        [(reading_id, *record) for reading_id, record in enumerate(records)],
    )


def test_classifies_zero_runs_by_meter_and_season(table):
    readings_df = make_readings(table, SERIES_CASES.values())
    classified = classify_readings(readings_df).toPandas()
    assert len(classified) == readings_df.count()
    faults = classified[classified.verdict == "bad_zero"]
    actual = {
        name: sorted(faults.hour[faults.building_id == building_id])
        for building_id, name in enumerate(SERIES_CASES)
    }
    assert actual == {name: sorted(case[3]) for name, case in SERIES_CASES.items()}


def test_applies_custom_rules_and_flags_unknown_meters(table):
    readings_df = make_readings(
        table, [(2, [10, 11], []), (2, [30, 31], []), (9, [1], [2])]
    )
    classified_df = classify_readings(
        readings_df, ZeroReadingRules(long_run=2, summer=(20, 40))
    )
    verdicts = {(row.building_id, row.verdict) for row in classified_df.collect()}
    assert verdicts == {(0, "bad_zero"), (1, "kept"), (2, "unknown_meter")}


def test_exports_are_downcast_without_data_loss(spark, tmp_path):
    exports = {
        "meter_readings": "reading_id,building_id,meter,ts,meter_reading\n1,127,0,2016-03-13 02:30:00,\n",
        "meter_requests": "row_id,building_id,meter,ts\n",
        "buildings": (
            "building_id,site_id,primary_use,square_feet,year_built,floor_count\n"
            '1,2,"a, ""b""\n",40000,,1e39\n'
        ),
        "weather": f"site_id,ts,{','.join(WEATHER_MEASURES)}\n0,2016-01-01 00:00:00,1.5,,,,,,\n",
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    out = OutputFolder(spark, tmp_path / "out")
    report = compact_energy_exports(spark, str(tmp_path), out.root).collect()
    assert [
        row.stored_type for row in report if row.table_name == "meter_requests"
    ] == ["bigint"] * 3
    buildings_df = out.read_table("buildings")
    readings_df = out.read_table("meter_readings")
    assert [dtype for _, dtype in buildings_df.dtypes] == [
        "tinyint",
        "tinyint",
        "string",
        "int",
        "double",
        "double",
    ]
    assert tuple(buildings_df.first()) == (1, 2, 'a, "b"\n', 40000, None, 1e39)
    assert dict(readings_df.dtypes)["building_id"] == "smallint"
    assert readings_df.first().ts == datetime(2016, 3, 13, 2, 30)
    assert out.read_table("sizes").count() == 4
