"""The four curated entities and the shared "readings" view of observations.

Projections keep every landed row (repeats included) and never filter; they
only rename, cut ids out of URLs and decode nested cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cells import ADDRESS, MEASUREMENT, QUANTITY, decode_cell, finite
from stationlake.functions.times import parse_iso_utc, parse_stamp
from stationlake.functions.urls import url_id, url_suffix

# Columns of the curated tables, in order.
STATION_COLUMNS = ["id", "name", "ingestionDatetime"]
COUNTY_COLUMNS = ["id", "name", "state", "forecastOfficeId", "ingestionDatetime"]
OFFICE_COLUMNS = ["id", "name", "streetAddress", "addressLocality", "addressRegion", "postalCode",
                  "ingestionDatetime"]
OBSERVATION_COLUMNS = ["observationTime", "stationId", "elevationInMeter", "tempInDegC",
                       "windSpeedInKmpH", "relHumidityInPct", "ingestionDatetime"]
# The columns that identify a reading: everything but the ingestion time.
READING_KEY = OBSERVATION_COLUMNS[:-1]

# Landing columns each projection needs.
REQUIRED_LANDING = {
    "station": ["stationIdentifier", "name", "ingestionDatetime"],
    "county": ["id", "name", "state", "forecastOffice", "ingestionDatetime"],
    "office": ["id", "name", "address", "ingestionDatetime"],
    "observation": ["timestamp", "station", "elevation", "temperature", "windSpeed",
                    "relativeHumidity", "ingestionDatetime"],
}


def require_columns(df: DataFrame, entity: str) -> None:
    """Fail early when a landing lacks a column the entity's projection needs."""
    missing = [c for c in REQUIRED_LANDING[entity] if c not in df.columns]
    if missing:
        raise ValueError(f"{entity} landing lacks column(s) {missing}")


def project_station(landing: DataFrame) -> DataFrame:
    return landing.select(F.col("stationIdentifier").alias("id"), "name",
                          parse_stamp("ingestionDatetime").alias("ingestionDatetime"))


def project_county(landing: DataFrame) -> DataFrame:
    return landing.select("id", "name", "state",
                          url_suffix("forecastOffice", 3).alias("forecastOfficeId"),
                          parse_stamp("ingestionDatetime").alias("ingestionDatetime"))


def project_office(landing: DataFrame, repair: bool = True) -> DataFrame:
    """Office rows with the address cell split into four columns (one parse per cell)."""
    return (landing
            .select("id", "name", decode_cell("address", ADDRESS, repair).alias("_a"), "ingestionDatetime")
            .select("id", "name", "_a.streetAddress", "_a.addressLocality", "_a.addressRegion",
                    "_a.postalCode", parse_stamp("ingestionDatetime").alias("ingestionDatetime")))


def project_observation(landing: DataFrame, id_mode: str = "segment", repair: bool = True,
                        keep: list[str] | None = None) -> DataFrame:
    """Curated observation rows. ``id_mode='suffix'`` keeps the legacy five-character station id.

    Each nested cell is parsed once, in its own projection; the checks on the
    parsed value (finite numbers only) run in the next one.
    """
    keep = keep or []
    cells = {"elevationInMeter": ("elevation", QUANTITY), "tempInDegC": ("temperature", MEASUREMENT),
             "windSpeedInKmpH": ("windSpeed", MEASUREMENT), "relHumidityInPct": ("relativeHumidity", MEASUREMENT)}
    parsed = landing.select(
        *keep,
        parse_iso_utc("timestamp").alias("observationTime"),
        url_id("station", 5, id_mode).alias("stationId"),
        *[decode_cell(src, schema, repair)["value"].alias(name) for name, (src, schema) in cells.items()],
        parse_stamp("ingestionDatetime").alias("ingestionDatetime"),
    )
    return parsed.select(*keep, "observationTime", "stationId",
                         *[finite(F.col(name)).alias(name) for name in cells], "ingestionDatetime")


def readings(landing: DataFrame) -> DataFrame:
    """Distinct readings: projected observations collapsed where equal apart from ingestion
    time, without rows lacking a station or a time. The earliest ingestion time is kept.

    The collapse is an aggregation on the reading key, so it combines map-side
    before the shuffle; a hot station spreads across partitions because the key
    includes the time.
    """
    projected = project_observation(landing).where(
        F.col("stationId").isNotNull() & F.col("observationTime").isNotNull())
    return projected.groupBy(*READING_KEY).agg(F.min("ingestionDatetime").alias("ingestionDatetime"))
