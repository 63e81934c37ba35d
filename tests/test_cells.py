"""Nested-cell decoding, URL ids and time parsing on small rows, including odd cells."""

import ast
import json
import math

from pyspark.sql import functions as F

from stationlake.functions import cells, times, urls
from stationlake.operators.entities import project_observation, project_office
from stationlake.operators.quality import repair_literal_cells


def _one_column(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_value_of_json_and_python_literal_cells(spark):
    rows = [
        ("{'value': 2, 'qualityControl': 'V'}", 2.0),
        ("{'value': None, 'qualityControl': 'Z'}", None),
        ("{'value': 1.5, 'qualityControl': None}", 1.5),          # a None elsewhere keeps the value
        ('{"unitCode": "wmoUnit:degC", "value": -3.7, "qualityControl": "V"}', -3.7),
        ("", None), (None, None), ("junk", None), ("NaN", None),
        ('{"value":"1.5"}', None),                                # quoted number is not numeric
        ('{"value": NaN}', None), ('{"value": 1e400}', None),     # not finite
        ('{"unitCode": "wmoUnit:degC", "value": ', None),          # truncated
        ("{'note': 'None of these', 'value': 4}", 4.0),           # keyword inside quotes untouched
        ("{'value': True}", None),
    ]
    df = spark.createDataFrame(rows, "c string, expected double")
    got = df.select(cells.cell_value("c").alias("v"), "expected").collect()
    for r in got:
        assert (r.v is None and r.expected is None) or math.isclose(r.v, r.expected), r


def test_cell_states(spark):
    df = _one_column(spark, [None, "", "junk", '{"value": ', '{"value": null}', "{'value': None}",
                             '{"value":"1.5"}', '{"value": 3}'])
    states = [r[0] for r in df.select(cells.cell_state("c")).collect()]
    assert states == ["empty", "empty", "unparsable", "unparsable", "null_value", "null_value", "null_value",
                      "usable"]


def test_quality_code_field(spark):
    df = _one_column(spark, ["{'value': 1, 'qualityControl': 'S'}", '{"value": 1, "qualityControl": "V"}',
                             '{"value": 1}', "junk"])
    assert [r[0] for r in df.select(cells.cell_field("c", "qualityControl")).collect()] == ["S", "V", None, None]


def _literal_to_json(text):
    """The object that a cell holds by Python's own parsers, as JSON text; None where it holds none."""
    def no_constants(name):
        raise ValueError(name)

    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=no_constants)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    return json.dumps(value) if isinstance(value, dict) else None


def test_jvm_decoding_agrees_with_python_literal_parsing(spark, odd_dir):
    """Brute force: every distinct measurement cell of the odd data, decoded by Python's own parsers."""
    landing = spark.read.parquet(f"{odd_dir}/observation_landing.parquet")
    distinct = (landing.select(F.explode(F.array("elevation", "temperature", "windSpeed", "relativeHumidity"))
                               .alias("c")).distinct())
    got = distinct.select("c", cells.cell_value("c").alias("v")).collect()
    assert len(got) > 100
    for row in got:
        as_json = _literal_to_json(row.c)
        expected = None
        if as_json is not None:
            value = json.loads(as_json).get("value")
            if isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value):
                expected = float(value)
        assert (row.v is None and expected is None) or (row.v is not None and expected is not None
                                                        and math.isclose(row.v, expected)), row.c


def test_literal_rewrite_to_json(spark):
    # Made-up cells for the test.
    expected = {
        r"{'a': None, 'b': True, 'c': 'it\'s'}": {"a": None, "b": True, "c": "it's"},
        r"""{'a': 'both \' and "', 'b': {'c': [1, False]}}""": {"a": "both ' and \"", "b": {"c": [1, False]}},
        '{"x": 1}': {"x": 1}, "{'s': 'None'}": {"s": "None"}, '{"s": "it\'s None"}': {"s": "it's None"}, "{}": {},
        r"{'path': 'end\\'}": {"path": "end\\"},
        "junk": None, "[1, 2]": None, "": None, "5": None, '{"value": NaN}': None, '{"value": 1': None, '{"a": 1} x': None,
    }
    got = repair_literal_cells(_one_column(spark, [*expected, None, "junk"]), "c").collect()
    assert {r.cell: r.json and json.loads(r.json) for r in got} == expected and len(got) == len(expected)


def test_rewritten_cells_agree_with_python_parsing(spark, odd_dir):
    for column in ("temperature", "elevation"):
        got = repair_literal_cells(spark.read.parquet(f"{odd_dir}/observation_landing.parquet"), column).collect()
        assert len(got) > 50
        for row in got:
            known = _literal_to_json(row.cell)
            assert (row.json and json.loads(row.json)) == (known and json.loads(known)), row.cell


def test_office_address_with_apostrophe_comma_and_none(spark):
    # Made-up office rows for the test.
    rows = [("AAA", "Name\nWith Break", "{'@type': 'PostalAddress', 'streetAddress': \"1 O'Hare Rd, Unit 2\", "
             "'addressLocality': 'Town', 'addressRegion': 'CA', 'postalCode': None}", "2026-02-01 00:30:00"),
            ("BBB", "Plain", "", "2026-02-01 00:30:00"),
            ("CCC", "Junk", "not an address", "2026-02-01 00:30:00")]
    df = spark.createDataFrame(rows, "id string, name string, address string, ingestionDatetime string")
    out = {r.id: r for r in project_office(df).collect()}
    assert out["AAA"].streetAddress == "1 O'Hare Rd, Unit 2" and out["AAA"].postalCode is None
    assert out["AAA"].addressRegion == "CA" and out["AAA"].name == "Name\nWith Break"
    for k in ("BBB", "CCC"):
        assert (out[k].streetAddress, out[k].addressLocality, out[k].addressRegion, out[k].postalCode) == (
            None, None, None, None)


def test_station_ids_segment_and_legacy_suffix(spark):
    df = _one_column(spark, ["https://h/stations/ABCD", "https://h/stations/ABCDE", "https://h/stations/ABCDEFG",
                             "https://h/stations/"])
    seg = [r[0] for r in df.select(urls.url_id("c")).collect()]
    suf = [r[0] for r in df.select(urls.url_id("c", 5, "suffix")).collect()]
    assert seg == ["ABCD", "ABCDE", "ABCDEFG", None]
    assert suf == ["/ABCD", "ABCDE", "CDEFG", "ions/"]


def test_iso_parsing_keeps_micros_and_rejects_other_text(spark):
    df = _one_column(spark, ["2026-02-13T15:53:00+00:00", "2026-02-13T15:53:00.123456+00:00",
                             "2026-02-13T23:59:59.5-02:00", "2026-02-13 15:53:00", "2026-02-13", "junk"])
    got = [r[0] for r in df.select(F.date_format(times.parse_iso_utc("c"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == ["2026-02-13 15:53:00.000000", "2026-02-13 15:53:00.123456", "2026-02-14 01:59:59.500000",
                   None, None, None]


def test_projection_keeps_every_row_and_uses_segment_ids(spark):
    # Made-up landed observation rows, including a repeat and junk cells.
    base = ("20260201_observations.csv", "2026-02-01T10:53:00+00:00", "https://h/stations/ABCD",
            "{'unitCode': 'wmoUnit:m', 'value': 12.5}", '{"value": 3.5, "qualityControl": "V"}', "junk",
            "{'value': None, 'qualityControl': 'Z'}", "2026-02-02 00:30:00")
    cols = ("source_file string, timestamp string, station string, elevation string, temperature string, "
            "windSpeed string, relativeHumidity string, ingestionDatetime string")
    df = spark.createDataFrame([base, base], cols)
    out = project_observation(df).collect()
    assert len(out) == 2
    r = out[0]
    assert (r.stationId, r.elevationInMeter, r.tempInDegC, r.windSpeedInKmpH, r.relHumidityInPct) == (
        "ABCD", 12.5, 3.5, None, None)
    legacy = project_observation(df, id_mode="suffix").first()
    assert legacy.stationId == "/ABCD"
