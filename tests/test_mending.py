"""Mending the observation table, converting archived units and tracking fields, on rows written by hand."""

import datetime as dt
import json

from stationlake.operators import entities, mending

CURATED = ("observationTime timestamp, stationId string, elevationInMeter double, tempInDegC double, windSpeedInKmpH double, "
           "relHumidityInPct double, ingestionDatetime timestamp")
LANDING = ", ".join(f"{c} string" for c in ("source_file", "timestamp", "station", "elevation", "temperature", "windSpeed",
                                            "relativeHumidity", "ingestionDatetime"))


def _time(hour):
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)


def _cell(value, unit):
    return json.dumps({"unitCode": unit, "value": value})


def _landed(hour, station, elevation, temp, wind, humidity, units=("wmoUnit:m", "wmoUnit:degC", "wmoUnit:km_h-1", "wmoUnit:percent")):
    cells = [_cell(v, u) for v, u in zip((elevation, temp, wind, humidity), units)]
    return ("day.csv", f"2026-03-01T{hour:02}:00:00+00:00", f"https://h/stations/{station}", *cells, "2026-03-02 00:00:00")


def test_rows_of_faulty_loads_are_mended(spark):
    landing = spark.createDataFrame([
        _landed(1, "LONGERX", 10, 5, 7, 50), _landed(2, "ABCD", 10, 5, None, 50),
        _landed(3, "ABCD", 10, 5, 7, 50), _landed(3, "ABCD", 10, 5, 8, 50),  # two answers for one gap
        _landed(1, "P12345", 1, 1, 1, 1), _landed(1, "Q12345", 1, 1, 1, 1)], LANDING)
    curated = spark.createDataFrame([
        (_time(1), "NGERX", 10.0, None, None, 50.0, _time(9)), (_time(1), "NGERX", 10.0, 5.0, 7.0, None, _time(8)),  # one reading, twice
        (_time(2), "/ABCD", None, 6.0, None, 50.0, _time(9)),  # its temperature fits nothing landed
        (_time(3), "/ABCD", 10.0, 5.0, None, 50.0, _time(9)), (_time(1), "12345", 1.0, 1.0, 1.0, 1.0, None)], CURATED)
    projected = entities.project_observation(landing)
    mended = mending.mend_observations(curated, landing, projected)
    rows = sorted(((r.observationTime.hour, r.stationId, *r[2:6]) for r in mended.collect()), key=str)
    assert rows == sorted([(1, "LONGERX", 10, 5, 7, 50), (2, "ABCD", None, 6, None, 50), (3, "ABCD", 10, 5, None, 50), (1, "12345", 1, 1, 1, 1)], key=str)
    assert mended.where("stationId = 'LONGERX'").first().ingestionDatetime == curated.collect()[1].ingestionDatetime
    again = mending.mend_observations(mended, landing, projected)
    assert again.exceptAll(mended).isEmpty() and again.count() == mended.count()


def test_archived_numbers_take_the_columns_units(spark):
    archive = spark.createDataFrame([_landed(1, "ABCD", 100, 50, 10, 40, ("wmoUnit:ft", "wmoUnit:degF", "wmoUnit:m_s-1", "wmoUnit:percent")),
                                     _landed(2, "ABCD", 100, 50, 10, None, ("wmoUnit:m", "wmoUnit:K", None, "other"))], LANDING)
    rows = [tuple(round(v, 6) if v is not None else None for v in r[2:6]) for r in mending.convert_archive(archive).orderBy("observationTime").collect()]
    assert rows == [(30.48, 10, 36, 40), (100, None, None, None)]
    dropped = {(r.column, r.unit, r.numbers) for r in mending.dropped_numbers(archive).collect()}
    assert dropped == {("tempInDegC", "wmoUnit:K", 1), ("windSpeedInKmpH", None, 1)}
