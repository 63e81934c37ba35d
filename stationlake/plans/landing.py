"""Landing-zone and table-load jobs: write, replace, append and read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import iso_text_near_day
from stationlake.operators import entities
from stationlake.operators.selection import in_utc_day
from stationlake.operators.sinks import land_append, land_days, land_snapshot, load
from stationlake.plans.common import table, tables
from stationlake.plans.curation import (
    PROJECT_COUNTY_SQL,
    PROJECT_OBSERVATION_SQL,
    PROJECT_STATION_SQL,
    seed_table,
)
from stationlake.session import new_path
from stationlake.sources.catalog import scan_table
from stationlake.sources.landing import read_landing


def land_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first station snapshot, replace it with all snapshots, and read the folder back."""
    landing = table(spark, data_dir, "station_landing")
    path = new_path(spark, "stations")
    first_stamp = landing.agg(F.min("ingestionDatetime")).first()[0]
    land_snapshot(landing.where(F.col("ingestionDatetime") == first_stamp), path)
    land_snapshot(landing, path)
    return read_landing(spark, path, landing.columns)


def land_observation_days(spark: SparkSession, data_dir: str, day: str = "20260315") -> DataFrame:
    """Land observations one partition per file day, then re-land one day (distinct rows) alone."""
    landing = table(spark, data_dir, "observation_landing")
    path = new_path(spark, "observations")
    by_day = landing.withColumn("day", F.substring("source_file", 1, 8))
    land_days(by_day, path)
    land_days(by_day.where(F.col("day") == day).distinct(), path)
    return read_landing(spark, path, landing.columns, partition_columns=["day"]).drop("day")


def append_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land county rows to an empty folder, append them again, and read the folder back."""
    landing = table(spark, data_dir, "county_landing")
    path = new_path(spark, "counties")
    land_snapshot(landing, path)
    land_append(landing, path)
    return read_landing(spark, path, landing.columns)


def load_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table holding curated observations with the county projection (rows and schema)."""
    county, curated = tables(spark, data_dir, "county_landing", "observation_curated")
    name = seed_table(spark, curated, "overwritten")
    load(entities.project_county(county), name, "overwrite")
    return scan_table(spark, name)


def load_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert projected observations by position into a table holding the curated observations."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    name = seed_table(spark, curated, "appended")
    load(entities.project_observation(landing), name, "append")
    return scan_table(spark, name)


def load_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append station rows twice to a table that does not exist before the first append."""
    landing = table(spark, data_dir, "station_landing")
    path = new_path(spark, "station_table")
    name = "station_" + path.rsplit("-", 1)[-1]
    rows = entities.project_station(landing)
    load(rows, name, "append", path=path)
    load(rows, name, "append", path=path)
    return scan_table(spark, name)


def load_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a table holding curated observations and refill it, keeping its schema."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    name = seed_table(spark, curated, "reloaded")
    load(entities.project_observation(landing), name, "append", truncate=True)
    return scan_table(spark, name)


def skip_empty_load(spark: SparkSession, data_dir: str, day: str = "2030-01-01") -> DataFrame:
    """Overwrite-load one day's observations; a day without rows leaves the table untouched."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    name = seed_table(spark, curated, "guarded")
    near = landing.where(iso_text_near_day("timestamp", day))
    rows = in_utc_day(entities.project_observation(near), "observationTime", dt.date.fromisoformat(day))
    load(rows, name, "overwrite")
    return scan_table(spark, name)


# Reference SQL (DuckDB) stating what the landing and load jobs read back.
def _as_landed(table_name: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in columns) + f" FROM {table_name}"


_STATION_LANDING = ["stationIdentifier", "name", "elevation", "timeZone", "forecast", "county", "fireWeatherZone",
                    "ingestionDatetime"]
_COUNTY_LANDING = ["id", "name", "state", "forecastOffice", "type", "timeZone", "cwa", "geometry", "ingestionDatetime"]
_OBSERVATION_LANDING = ["source_file", "timestamp", "station", "elevation", "temperature", "dewpoint", "windSpeed",
                        "windDirection", "relativeHumidity", "textDescription", "rawMessage", "ingestionDatetime"]

LAND_STATION_SNAPSHOT_SQL = _as_landed("station_landing", _STATION_LANDING)

LAND_OBSERVATION_DAYS_SQL = (
    _as_landed("observation_landing", _OBSERVATION_LANDING) + " WHERE left(source_file, 8) <> '20260315'"
    + "\nUNION ALL\n"
    + _as_landed("(SELECT DISTINCT * FROM observation_landing WHERE left(source_file, 8) = '20260315')",
                 _OBSERVATION_LANDING))

APPEND_LANDING_ROWS_SQL = (_as_landed("county_landing", _COUNTY_LANDING) + "\nUNION ALL\n"
                           + _as_landed("county_landing", _COUNTY_LANDING))

LOAD_TABLE_OVERWRITE_SQL = PROJECT_COUNTY_SQL

LOAD_TABLE_APPEND_SQL = f"SELECT * FROM observation_curated UNION ALL {PROJECT_OBSERVATION_SQL}"

LOAD_CREATE_IF_ABSENT_SQL = f"{PROJECT_STATION_SQL} UNION ALL {PROJECT_STATION_SQL}"

LOAD_TRUNCATE_RELOAD_SQL = PROJECT_OBSERVATION_SQL

SKIP_EMPTY_LOAD_SQL = "SELECT * FROM observation_curated"
