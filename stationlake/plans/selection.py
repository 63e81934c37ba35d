"""Key sets, filters and limits: what a crawl would request, and lookups across entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import iso_text_near_day
from stationlake.operators import selection
from stationlake.operators.entities import project_observation
from stationlake.plans.common import PROJECTED_OBSERVATION_SQL, sql_segment, table, tables


def stations_in_states(spark: SparkSession, data_dir: str, states: str = "CA,AZ") -> DataFrame:
    """Distinct (station, state) pairs for stations in any of a comma list of states."""
    return selection.stations_in_states(table(spark, data_dir, "station_landing"), states)


def observations_in_day(spark: SparkSession, data_dir: str, day: str = "2026-03-15") -> DataFrame:
    """Landed observations whose own timestamp falls in the UTC day, whatever file they landed in."""
    obs = table(spark, data_dir, "observation_landing").where(iso_text_near_day("timestamp", day))
    rows = selection.in_utc_day(project_observation(obs, keep=["source_file"]), "observationTime", day)
    return rows.select("source_file", "observationTime", "stationId", "tempInDegC", "ingestionDatetime")


def first_n_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct station ids by code point, ranked."""
    return selection.first_n_ids(table(spark, data_dir, "station_landing"), "stationIdentifier", n)


def latest_n_per_station(spark: SparkSession, data_dir: str, day: str = "2026-03-15", n: int = 2) -> DataFrame:
    """At most ``n`` newest readings per station on one UTC day."""
    landing = table(spark, data_dir, "observation_landing").where(iso_text_near_day("timestamp", day))
    obs = selection.in_utc_day(project_observation(landing), "observationTime", day)
    return selection.latest_n_per_key(obs, n)


def distinct_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station ids to fetch observations for."""
    return selection.distinct_ids(table(spark, data_dir, "station_landing"), "stationIdentifier")


def county_ids_of_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county ids to fetch: last 6 characters of station county URLs."""
    return selection.suffix_ids(table(spark, data_dir, "station_landing"), "county", 6, "county_id")


def office_ids_of_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office ids to fetch: last 3 characters of county office URLs."""
    return selection.suffix_ids(table(spark, data_dir, "county_landing"), "forecastOffice", 3, "office_id")


def observations_of_listed_stations(spark: SparkSession, data_dir: str, states: str = "CA,AZ",
                                    n: int = 50) -> DataFrame:
    """Observations of the first ``n`` stations (by id) of the chosen states."""
    st, obs = tables(spark, data_dir, "station_landing", "observation_landing")
    listed = selection.first_n_ids(selection.stations_in_states(st, states), "stationIdentifier", n)
    projected = project_observation(obs)
    # ``listed`` holds at most n rows, a bound fixed by the caller: safe to broadcast.
    keys = F.broadcast(listed.select(F.col("stationIdentifier").alias("stationId")))
    return projected.join(keys, "stationId", "left_semi").select(
        "observationTime", "stationId", "tempInDegC", "windSpeedInKmpH", "relHumidityInPct", "ingestionDatetime")


def stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed stations that have no landed observation at all."""
    st, obs = tables(spark, data_dir, "station_landing", "observation_landing")
    return selection.stations_without_readings(st, obs)


def observations_of_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids with observations that never appear in the station landing."""
    st, obs = tables(spark, data_dir, "station_landing", "observation_landing")
    return selection.unknown_station_rows(st, obs)


def counties_with_unlanded_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose forecast office is missing or was never landed."""
    co, of = tables(spark, data_dir, "county_landing", "office_landing")
    return selection.counties_with_unlanded_office(co, of)


# Reference SQL (DuckDB) stating what the selection jobs return (default parameters).
_STATE_OF_COUNTY = f"upper(left({sql_segment('county')}, 2))"

STATIONS_IN_STATES_SQL = f"""
SELECT DISTINCT stationIdentifier, {_STATE_OF_COUNTY} AS state FROM station_landing
WHERE stationIdentifier IS NOT NULL AND {_STATE_OF_COUNTY} IN ('CA', 'AZ')"""

OBSERVATIONS_IN_DAY_SQL = f"""
SELECT source_file, observationTime, stationId, tempInDegC, ingestionDatetime
FROM ({PROJECTED_OBSERVATION_SQL})
WHERE observationTime >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND observationTime < TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

FIRST_N_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stationIdentifier) AS INT) AS rank, stationIdentifier
FROM (SELECT DISTINCT stationIdentifier FROM station_landing WHERE stationIdentifier IS NOT NULL
      ORDER BY stationIdentifier LIMIT 10)"""

LATEST_N_PER_STATION_SQL = f"""
SELECT stationId, rank, observationTime, tempInDegC FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY stationId
                                    ORDER BY observationTime DESC, tempInDegC DESC NULLS LAST) AS INT) AS rank
  FROM (SELECT DISTINCT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct
        FROM ({PROJECTED_OBSERVATION_SQL})
        WHERE observationTime >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
          AND observationTime < TIMESTAMPTZ '2026-03-16 00:00:00+00'))
WHERE rank <= 2"""

DISTINCT_STATION_IDS_SQL = """
SELECT DISTINCT stationIdentifier FROM station_landing WHERE stationIdentifier IS NOT NULL"""

COUNTY_IDS_OF_STATIONS_SQL = """
SELECT DISTINCT right(county, 6) AS county_id FROM station_landing WHERE county IS NOT NULL"""

OFFICE_IDS_OF_COUNTIES_SQL = """
SELECT DISTINCT right(forecastOffice, 3) AS office_id FROM county_landing WHERE forecastOffice IS NOT NULL"""

OBSERVATIONS_OF_LISTED_STATIONS_SQL = f"""
SELECT observationTime, stationId, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime
FROM ({PROJECTED_OBSERVATION_SQL})
WHERE stationId IN (SELECT stationIdentifier FROM (SELECT DISTINCT stationIdentifier FROM ({STATIONS_IN_STATES_SQL}))
                    ORDER BY stationIdentifier LIMIT 50)"""

STATIONS_WITHOUT_READINGS_SQL = f"""
SELECT DISTINCT stationIdentifier FROM station_landing
WHERE stationIdentifier IS NOT NULL
  AND stationIdentifier NOT IN (SELECT {sql_segment('station')} FROM observation_landing
                                WHERE {sql_segment('station')} IS NOT NULL)"""

OBSERVATIONS_OF_UNKNOWN_STATIONS_SQL = f"""
SELECT {sql_segment('station')} AS stationId, count(*) AS rows FROM observation_landing
WHERE {sql_segment('station')} IS NOT NULL
  AND {sql_segment('station')} NOT IN (SELECT stationIdentifier FROM station_landing
                                       WHERE stationIdentifier IS NOT NULL)
GROUP BY 1"""

COUNTIES_WITH_UNLANDED_OFFICE_SQL = """
SELECT DISTINCT id, right(forecastOffice, 3) AS office_id FROM county_landing
WHERE right(forecastOffice, 3) IS NULL
   OR right(forecastOffice, 3) NOT IN (SELECT id FROM office_landing WHERE id IS NOT NULL)"""
