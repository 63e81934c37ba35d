"""Landing and loading: replace, day partitions, appends, header-matched reads and table modes."""

import uuid

import pytest
from pyspark.sql import functions as F

from stationlake.session import shared_dir
from stationlake.operators.sinks import land_append, land_days, land_snapshot, load, new_readings_only
from stationlake.sources.landing import read_landing

COLS = ["id", "name", "note"]
# Made-up rows with text that CSV must carry intact.
TRICKY = [("A1", "O'Hare, Unit \"2\"", "  leading and trailing  "), ("A2", "line one\nline two", "Ünïcödé"),
          ("A3", None, ""), ("A4", "back\\slash", "a,b,c")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, note string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_round_trip_and_replace(spark, scratch):
    path = f"{scratch}/snap"
    land_snapshot(_frame(spark, [("OLD", "x", "y")]), path)
    land_snapshot(_frame(spark, TRICKY).repartition(3), path)
    back = read_landing(spark, path, COLS)
    expected = sorted(tuple(None if v == "" else v for v in r) for r in TRICKY)
    assert _rows(back) == expected


def test_skip_empty_keeps_previous_output(spark, scratch):
    path = f"{scratch}/snap"
    land_snapshot(_frame(spark, TRICKY), path)
    assert land_snapshot(_frame(spark, TRICKY).limit(0), path) is False
    assert read_landing(spark, path, COLS).count() == len(TRICKY)


def test_append_does_not_repeat_header(spark, scratch):
    path = f"{scratch}/app"
    land_snapshot(_frame(spark, TRICKY), path)
    land_append(_frame(spark, TRICKY), path)
    back = read_landing(spark, path, COLS)
    assert back.count() == 2 * len(TRICKY)
    assert back.where((F.col("id") == "id") & (F.col("name") == "name")).count() == 0


def test_read_by_header_name_and_failures(spark, scratch):
    path = f"{scratch}/mixed"
    land_append(_frame(spark, TRICKY[:2]), path)
    land_append(_frame(spark, TRICKY[2:]).select("note", "id", "name"), path)
    assert _rows(read_landing(spark, path, COLS)) == sorted(
        tuple(None if v == "" else v for v in r) for r in TRICKY)
    assert read_landing(spark, f"{scratch}/missing", COLS).count() == 0
    land_append(_frame(spark, TRICKY[:1]).withColumnRenamed("note", "other"), path)
    with pytest.raises(Exception, match="landed header does not match"):
        read_landing(spark, path, COLS).collect()


def test_day_partitions_replace_only_written_days(spark, scratch):
    path = f"{scratch}/days"
    rows = [("d1", "a", "20260101"), ("d1", "a", "20260101"), ("d2", "b", "20260102")]
    df = spark.createDataFrame(rows, "id string, name string, day string")
    land_days(df, path)
    land_days(df.where("day = '20260101'").distinct(), path)
    back = read_landing(spark, path, ["id", "name"], partition_columns=["day"])
    assert _rows(back) == [("d1", "a", "20260101"), ("d2", "b", "20260102")]


def _table():
    return "t_" + uuid.uuid4().hex[:10]


def test_load_modes(spark, scratch):
    name = _table()
    first = spark.createDataFrame([(1, "a")], "n int, s string")
    load(first, name, "append", path=f"{scratch}/{name}")          # created when absent
    load(spark.createDataFrame([("2", "b")], "x string, y string"), name, "append")  # by position, cast
    assert spark.table(name).schema.simpleString() == "struct<n:int,s:string>"
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b")]
    load(spark.createDataFrame([("3", "c")], "x string, y string"), name, "append", truncate=True)
    assert [tuple(r) for r in spark.table(name).collect()] == [(3, "c")]
    assert spark.table(name).schema.simpleString() == "struct<n:int,s:string>"
    load(spark.createDataFrame([(1.5,)], "z double"), name, "overwrite")
    assert spark.table(name).columns == ["z"]
    assert load(spark.createDataFrame([], "z double"), name, "overwrite") is False
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError):
        load(first, name, "w")


def test_new_readings_only_is_null_safe_and_keeps_earliest(spark):
    existing = spark.createDataFrame([("S", None, 1.0)], "k string, v double, t double")
    incoming = spark.createDataFrame([("S", None, 5.0), ("S", 2.0, 9.0), ("S", 2.0, 3.0), ("S", 2.0, None)],
                                     "k string, v double, t double")
    out = new_readings_only(incoming, existing, ["k", "v"], order="t").collect()
    assert [tuple(r) for r in out] == [("S", 2.0, 3.0)]


def test_backfill_twice_leaves_partitions_as_after_one_run(spark, sf001, scratch):
    from stationlake.plans.crawl import backfill_days

    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    runs = spark.read.parquet(f"{sf001}/crawl_runs.parquet")
    counts = {r.target_day: r.records for r in
              backfill_days(spark, responses, runs, scratch, "20260320", "20260325").collect()}
    backfill_days(spark, responses, runs, scratch, "20260320", "20260325")
    landed = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        f"{scratch}/observations")
    per_day = {str(r.day): r["count"] for r in landed.groupBy("day").count().collect()}
    assert per_day == {d: n for d, n in counts.items() if n}
    day = next(d for d, n in sorted(counts.items()) if n)
    stamps = {r.ingestionDatetime for r in landed.where(F.col("day") == int(day)).select("ingestionDatetime")
              .distinct().collect()}
    run_ts = runs.where((F.col("target_day") == day) & (F.col("status") == "success")).orderBy(
        F.desc("run_ts")).first().run_ts
    assert stamps == {run_ts.strftime("%Y-%m-%d %H:%M:%S")}


def test_inferred_types_are_optional(spark, scratch):
    path = f"{scratch}/typed"
    # Made-up landed rows: a numeric-looking id, a measure, a flag and a stamp.
    rows = [("00123", "1.5", "true", "2026-02-01 00:30:00"), ("00124", "2", "false", None)]
    land_snapshot(spark.createDataFrame(rows, "id string, v string, f string, ts string"), path)
    text = read_landing(spark, path, ["id", "v", "f", "ts"])
    assert [t for _, t in text.dtypes] == ["string"] * 4 and text.orderBy("id").first().id == "00123"
    typed = read_landing(spark, path, ["id", "v", "f", "ts"], infer=True)
    assert [t for _, t in typed.dtypes] == ["bigint", "double", "boolean", "timestamp"]
    assert sorted(r.id for r in typed.collect()) == [123, 124]


def test_quarantine_and_load_split(spark, scratch):
    from stationlake.plans.quality import quarantine_and_load
    from stationlake.streaming.files import OBSERVATION_LANDING_COLUMNS

    good = '{"unitCode": "wmoUnit:degC", "value": 1.5, "qualityControl": "V"}'
    empty = '{"unitCode": "wmoUnit:degC", "value": null, "qualityControl": "Z"}'

    def row(ts, station, temp):
        # Made-up landed observation row.
        return ("20260301_observations.csv", ts, station, good, temp, good, good, good, good, "Clear", "",
                "2026-03-02 00:30:00")

    rows = [row("2026-03-01T10:53:00+00:00", "https://h/stations/S1", good),
            row("2026-03-01T11:53:00+00:00", "https://h/stations/S1", empty),        # null value passes
            row("2026-03-01 12:53", "https://h/stations/S1", good),                  # bad_timestamp
            row("2026-03-01T13:53:00+00:00", "https://h/stations/", "junk"),         # no_station first
            row("2026-03-01T14:53:00+00:00", "https://h/stations/S2", "{'value': ")]  # bad_cell
    landing = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in OBSERVATION_LANDING_COLUMNS))
    name = "validated_" + scratch.rsplit("-", 1)[-1]
    quarantined = quarantine_and_load(landing, f"{scratch}/quarantine", name, f"{scratch}/table")
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_cell", "bad_timestamp", "no_station"]
    loaded = spark.table(name)
    assert loaded.count() == 2 and loaded.where("tempInDegC IS NULL").count() == 1


def test_overwritten_table_lies_in_the_shared_folder(spark):
    name = "located_" + uuid.uuid4().hex[:8]
    for value in (1, 2):
        load(spark.createDataFrame([(value,)], "a int"), name, "overwrite")
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    assert shared_dir(spark).removeprefix("file:") in details["Location"]
    assert [r.a for r in spark.table(name).collect()] == [2]


def test_landing_days_does_not_sort_rows_by_day(spark, scratch):
    rows = spark.range(40, numPartitions=1).selectExpr("cast(id AS string) AS id", "cast(20260301 + id % 2 AS string) AS day")
    land_days(rows, f"{scratch}/days")
    for day in (0, 1):
        landed = spark.read.option("header", True).csv(f"{scratch}/days/day={20260301 + day}").collect()
        assert [int(r.id) for r in landed] == list(range(day, 40, 2))
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
