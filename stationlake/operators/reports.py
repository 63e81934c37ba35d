"""Values from the coded text of weather reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import parse_iso_utc
from stationlake.functions.urls import last_segment

# The groups that hold for the whole report: after its time, before its remarks.
BODY = r"(?s)(?<!\S)\d{6}Z(?!\S)(.*?)(?=\sRMK(?!\S)|\z)"
WIND = r"(?<!\S)(\d{3}|VRB)(\d{2,3})(?:G\d{2,3})?KT(?!\S)"
TEMPERATURES = r"(?<!\S)(?!/(?!\S))(M?\d{1,2}|M|)/(M?\d{1,2}|M|)(?!\S)"
PRESSURE = r"(?<!\S)A(\d{4})(?!\S)"


def _number(text: Column) -> Column:
    """Whole number with M for minus; null for anything else."""
    return F.regexp_replace(text, "^M", "-").try_cast("int")


def decode_reports(landing: DataFrame) -> DataFrame:
    """Wind, temperature, dew point and pressure of each landed row that has a coded report.

    The first group of each kind counts. A value that is missing or marked as missing is null;
    so is the direction of a variable wind. Repeated rows are kept.
    """
    body = (landing.where(F.col("rawMessage").rlike(r"\S"))
            .select(last_segment("station").alias("stationId"),
                    parse_iso_utc("timestamp").alias("observationTime"),
                    F.regexp_extract("rawMessage", BODY, 1).alias("_body")))
    return body.select(
        "stationId", "observationTime",
        _number(F.regexp_extract("_body", WIND, 1)).alias("wind_direction"),
        _number(F.regexp_extract("_body", WIND, 2)).alias("wind_knots"),
        _number(F.regexp_extract("_body", TEMPERATURES, 1)).alias("temp_c"),
        _number(F.regexp_extract("_body", TEMPERATURES, 2)).alias("dewpoint_c"),
        (_number(F.regexp_extract("_body", PRESSURE, 1)) / 100).alias("pressure_inhg"))
