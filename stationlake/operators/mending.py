"""Repairs of the curated observation table: rows of faulty loads, and archived files in other units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cells import MEASUREMENT, decode_cell, finite
from stationlake.functions.times import parse_iso_utc, parse_stamp
from stationlake.functions.urls import last_segment, url_suffix
from stationlake.operators.entities import OBSERVATION_COLUMNS, READING_KEY

VALUES = READING_KEY[2:]


def full_station_ids(landing: DataFrame) -> DataFrame:
    """(cut_id, full_id): ids cut to five characters of the station URL that only one landed id can stand for."""
    ids = landing.select(url_suffix("station", 5).alias("cut_id"), last_segment("station").alias("full_id")).dropna().distinct()
    return (ids.groupBy("cut_id").agg(F.min("full_id").alias("full_id"), F.count("*").alias("n"))
            .where("n = 1 AND full_id != cut_id").drop("n"))


def lost_values(curated: DataFrame, readings: DataFrame) -> DataFrame:
    """For curated rows that lack values, the values of the landed readings that fit them, where these agree.

    A reading fits if it has the row's station and second and every value that the row has. Returns
    (gap, found): the row's columns but the ingestion time, and its four values after the repair.
    """
    second = F.date_trunc("second", "observationTime")
    gaps = (curated.where(F.greatest(*(F.col(c).isNull().cast("int") for c in VALUES)) == 1)
            .select(F.struct(*READING_KEY).alias("gap"), "stationId", second.alias("second")).distinct())
    landed = readings.select("stationId", second.alias("second"), F.struct(*VALUES).alias("found")).distinct()
    fits = F.lit(True)
    for c in VALUES:
        fits &= F.col("gap")[c].isNull() | F.coalesce(F.col("gap")[c] == F.col("found")[c], F.lit(False))
    return (gaps.join(landed, ["stationId", "second"]).where(fits)
            .groupBy("gap").agg(F.min("found").alias("found"), F.max("found").alias("last"))
            .where(F.col("found") == F.col("last")).drop("last"))


def mend_observations(curated: DataFrame, landing: DataFrame, readings: DataFrame) -> DataFrame:
    """The curated table with full station ids, lost values restored, and each reading once.

    ``readings`` are the projected rows of ``landing``. A cut id that fits several stations stays, and
    so do values for which the landing has different answers. Of rows that then differ in the ingestion
    time alone, the earliest stays. Mending the result again changes nothing.
    """
    named = (curated.join(full_station_ids(landing), F.col("stationId") == F.col("cut_id"), "left")
             .withColumn("stationId", F.coalesce("full_id", "stationId")).select(*OBSERVATION_COLUMNS))
    # Structures are equal where both hold null, so rows with gaps find their repair by equality.
    repaired = (named.withColumn("gap", F.struct(*READING_KEY)).join(lost_values(named, readings), "gap", "left")
                .select("observationTime", "stationId", "ingestionDatetime",
                        *(F.coalesce(c, F.col("found")[c]).alias(c) for c in VALUES)))
    return repaired.groupBy(*READING_KEY).agg(F.min("ingestionDatetime").alias("ingestionDatetime")).select(*OBSERVATION_COLUMNS)


#: Landed cell of each curated value, and how a number in each unit becomes one in the unit of the column's name.
CONVERSIONS = {
    "elevationInMeter": ("elevation", {"wmoUnit:m": lambda v: v, "wmoUnit:ft": lambda v: v * 0.3048}),
    "tempInDegC": ("temperature", {"wmoUnit:degC": lambda v: v, "wmoUnit:degF": lambda v: (v - 32) / 1.8}),
    "windSpeedInKmpH": ("windSpeed", {"wmoUnit:km_h-1": lambda v: v, "wmoUnit:m_s-1": lambda v: v * 3.6}),
    "relHumidityInPct": ("relativeHumidity", {"wmoUnit:percent": lambda v: v}),
}


def _parsed(archive: DataFrame) -> DataFrame:
    return archive.select("source_file", "timestamp", "station", "ingestionDatetime",
                          *(decode_cell(cell, MEASUREMENT).alias(name) for name, (cell, _) in CONVERSIONS.items()))


def _converted(name: str) -> Column:
    """The cell's number in the column's unit; null if its unit is another one or missing."""
    value, result = finite(F.col(name)["value"]), F.lit(None).cast("double")
    for unit, convert in CONVERSIONS[name][1].items():
        result = F.when(F.col(name)["unitCode"] == unit, convert(value)).otherwise(result)
    return result


def convert_archive(archive: DataFrame) -> DataFrame:
    """Archived observation rows as curated ones, each number converted by its own cell's unit."""
    return _parsed(archive).select(parse_iso_utc("timestamp").alias("observationTime"), last_segment("station").alias("stationId"),
                                   *(_converted(name).alias(name) for name in CONVERSIONS),
                                   parse_stamp("ingestionDatetime").alias("ingestionDatetime"))


def dropped_numbers(archive: DataFrame) -> DataFrame:
    """Numbers that no conversion knows: source_file, column, unit (null if missing) and how many."""
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("column"), F.col(name)["unitCode"].alias("unit"),
                                         (finite(F.col(name)["value"]).isNotNull() & _converted(name).isNull()).alias("dropped"))
                                for name in CONVERSIONS))).alias("cell")
    return (_parsed(archive).select("source_file", cells).where("cell.dropped")
            .groupBy("source_file", "cell.column", "cell.unit").agg(F.count("*").alias("numbers")))
