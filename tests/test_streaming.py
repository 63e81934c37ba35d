"""File-stream loaders: one file per batch, watermark drops, and restarts that never double count."""

import os
import time

from pyspark.sql import functions as F

from stationlake.operators.sinks import land_append
from stationlake.streaming import jobs
from stationlake.streaming.files import OBSERVATION_LANDING_COLUMNS

EMPTY = '{"unitCode": "wmoUnit:degC", "value": null, "qualityControl": "Z"}'


def _row(file_day, ts, station, temp, stamp):
    # Made-up landed observation row.
    cell = '{"unitCode": "wmoUnit:degC", "value": %s, "qualityControl": "V"}' % temp
    return (f"{file_day}_observations.csv", ts, f"https://h/stations/{station}", EMPTY, cell, EMPTY, EMPTY, EMPTY,
            EMPTY, "Clear", "", stamp)


FILES = [
    [_row("20260301", "2026-03-01T10:53:00+00:00", "S1", 10, "2026-03-02 00:30:00"),
     _row("20260301", "2026-03-01T10:53:00+00:00", "S1", 10, "2026-03-02 00:30:00"),
     _row("20260301", "2026-03-01T11:53:00+00:00", "S1", 12, "2026-03-02 00:30:00")],
    [_row("20260302", "2026-03-02T10:53:00+00:00", "S1", 14, "2026-03-03 00:30:00"),
     _row("20260302", "2026-03-01T11:53:00+00:00", "S1", 12, "2026-03-03 00:30:00"),   # re-landed copy
     _row("20260302", "2026-03-01T04:53:00+00:00", "S1", 9, "2026-03-03 00:30:00"),    # older than 11:53 - 6 h
     _row("20260302", "2026-03-02T05:00:00+00:00", "S2", 8, "2026-03-03 00:30:00")],
    [_row("20260303", "2026-03-03T01:00:00+00:00", "S2", 6, "2026-03-04 00:30:00"),
     _row("20260303", "bad time", "S2", 6, "2026-03-04 00:30:00")],
]


def _land(spark, path, files):
    for rows in files:
        df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in OBSERVATION_LANDING_COLUMNS))
        land_append(df.coalesce(1), path)
        time.sleep(0.05)


def _hourly(df):
    return {(r.stationId, r.window_start.hour, r.window_start.day): (r.readings, r.avg_temp) for r in df.collect()}


def test_hourly_stream_watermark_and_restart(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _land(spark, landing, FILES[:2])
    first = _hourly(jobs.stream_hourly_temperature(spark, landing, work, 6))
    assert first[("S1", 10, 1)] == (2, 10.0)              # repeats count
    assert first[("S1", 11, 1)] == (2, 12.0)              # the re-landed copy is within the delay
    assert ("S1", 4, 1) not in first                      # the late row is dropped
    assert first[("S2", 5, 2)] == (1, 8.0)
    _land(spark, landing, FILES[2:])
    again = _hourly(jobs.stream_hourly_temperature(spark, landing, work, 6))
    assert again[("S1", 10, 1)] == (2, 10.0)              # resumed: nothing counted twice
    assert again[("S2", 1, 3)] == (1, 6.0)
    assert len(again) == len(first) + 1


def test_dedupe_stream_emits_each_reading_once(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _land(spark, landing, FILES)
    out = jobs.stream_dedupe(spark, landing, work, 48).collect()
    keys = sorted((r.stationId, r.observationTime.isoformat(), r.tempInDegC) for r in out)
    assert len(keys) == len(set(keys)) == 6
    kept = [r for r in out if r.observationTime.hour == 11]
    assert [r.ingestionDatetime.day for r in kept] == [2]  # the first file's copy wins
    assert jobs.stream_dedupe(spark, landing, work, 48).count() == 6


def test_incremental_load_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, FILES[:1])
    table = "obs_" + os.path.basename(scratch).replace("-", "_")
    path = f"{scratch}/table"
    first = jobs.incremental_load(spark, landing, table, f"{scratch}/ckpt", path).count()
    assert first == 2                                      # exact repeat collapsed
    _land(spark, landing, FILES[1:])
    total = jobs.incremental_load(spark, landing, table, f"{scratch}/ckpt", path)
    assert total.count() == 7                              # the re-landed copy adds nothing
    assert total.where(F.col("stationId") == "S1").count() == 4
    assert jobs.incremental_load(spark, landing, table, f"{scratch}/ckpt", path).count() == 7


def test_current_conditions_ignore_late_readings_and_survive_a_restart(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land(spark, landing, FILES[1:2])
    first = {r.stationId: r for r in jobs.stream_conditions(spark, landing, work).collect()}
    assert (first["S1"].tempInDegC, first["S2"].tempInDegC) == (14, 8)
    late = [_row("20260304", "2026-03-02T10:53:00+00:00", "S1", 15, "2026-03-02 00:30:00"),  # same time, ingested earlier
            _row("20260304", "2026-03-02T11:53:00+00:00", "S1", "null", "2026-03-05 00:30:00"),  # newer, without a value
            _row("20260304", "2026-03-02T05:00:00+00:00", "S3", "null", "2026-03-05 00:30:00")]
    _land(spark, landing, [FILES[0], FILES[2], late])
    for _ in range(2):  # the second run finds no new file
        last = {r.stationId: r for r in jobs.stream_conditions(spark, landing, work).collect()}
        assert {s: r.tempInDegC for s, r in last.items()} == {"S1": 14, "S2": 6, "S3": None}
        assert last["S3"].temp_time is None and last["S1"].wind_time is None
