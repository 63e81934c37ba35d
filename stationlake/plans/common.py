"""Shared input handling for the jobs: UTC session and the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.entities import project_observation, readings
from stationlake.session import materialize, read_table, spread, use_utc


# Inputs whose rows carry nested text to decode (CPU-bound per row).
DECODED_INPUTS = {"observation_landing", "api_responses"}


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [spread(read_table(spark, data_dir, n)) if n in DECODED_INPUTS else read_table(spark, data_dir, n)
            for n in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables(spark, data_dir, name)[0]


def projected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_observation(table(spark, data_dir, "observation_landing"))


def observation_readings(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Distinct readings of the observation landing (see ``operators.entities.readings``).

    ``reused``: the job reads the readings more than once, so they are written
    once to the shared checkpoint folder first.
    """
    rows = readings(table(spark, data_dir, "observation_landing"))
    return materialize(rows) if reused else rows


# Reference SQL (DuckDB dialect) building blocks, used to state what the jobs return.
# Tables are views named after the input tables. A cell's numeric value is read with a
# pattern instead of a JSON parser, an independent route to the same values.

def sql_iso_ts(c: str) -> str:
    """ISO-8601 text with an offset -> TIMESTAMPTZ, else NULL."""
    return (f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}"
            f"(\\.\\d{{1,9}})?([+-]\\d{{2}}:\\d{{2}}|Z)$') THEN TRY_CAST({c} AS TIMESTAMPTZ) END")


def sql_segment(c: str) -> str:
    """Text after the last '/', NULL when empty."""
    return f"nullif(regexp_extract({c}, '[^/]*$'), '')"


def sql_stamp(c: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return f"(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC')"


def sql_is_object(c: str) -> str:
    """The cell is an object (JSON or Python literal): braces at both ends."""
    return f"(regexp_matches({c}, '(?s)^\\s*\\{{.*\\}}\\s*$'))"


def sql_value(c: str) -> str:
    """Numeric ``value`` of an object cell (bare number after the key), else NULL."""
    return (f"CASE WHEN {sql_is_object(c)} THEN TRY_CAST(regexp_extract({c}, "
            f"'[''\"]value[''\"]\\s*:\\s*(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\\s*[,}}]', 1) AS DOUBLE) END")


def sql_text_field(c: str, field: str) -> str:
    """A quoted text field of an object cell (double or single quotes), else NULL."""
    double = f"regexp_extract({c}, '[''\"]{field}[''\"]\\s*:\\s*\"([^\"]*)\"', 1)"
    single = f"regexp_extract({c}, '[''\"]{field}[''\"]\\s*:\\s*''([^'']*)''', 1)"
    return f"CASE WHEN {sql_is_object(c)} THEN coalesce(nullif({double}, ''), nullif({single}, '')) END"


def sql_utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


PROJECTED_OBSERVATION_SQL = f"""
SELECT source_file,
       {sql_iso_ts('timestamp')} AS observationTime,
       {sql_segment('station')} AS stationId,
       {sql_value('elevation')} AS elevationInMeter,
       {sql_value('temperature')} AS tempInDegC,
       {sql_value('windSpeed')} AS windSpeedInKmpH,
       {sql_value('relativeHumidity')} AS relHumidityInPct,
       {sql_stamp('ingestionDatetime')} AS ingestionDatetime
FROM observation_landing"""

READINGS_SQL = f"""
SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct,
       min(ingestionDatetime) AS ingestionDatetime
FROM ({PROJECTED_OBSERVATION_SQL})
WHERE stationId IS NOT NULL AND observationTime IS NOT NULL
GROUP BY ALL"""

LATEST_STATION_SQL = f"""
SELECT stationIdentifier, name, {sql_segment('county')} AS county_id, {sql_value('elevation')} AS elevation,
       {sql_stamp('ingestionDatetime')} AS ingestionDatetime
FROM (SELECT *, row_number() OVER (PARTITION BY stationIdentifier
                                   ORDER BY {sql_stamp('ingestionDatetime')} DESC NULLS LAST,
                                            name ASC NULLS LAST, county ASC NULLS LAST) AS rn
      FROM station_landing WHERE stationIdentifier IS NOT NULL)
WHERE rn = 1"""

GEOGRAPHY_SQL = f"""
SELECT s.stationIdentifier AS stationId, s.county_id, upper(c.state) AS state,
       right(c.forecastOffice, 3) AS office_id, o.name AS office_name
FROM ({LATEST_STATION_SQL}) s
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {sql_stamp('ingestionDatetime')}
                          DESC NULLS LAST, name ASC NULLS LAST, forecastOffice ASC NULLS LAST) AS rn
           FROM county_landing) WHERE rn = 1) c ON c.id = s.county_id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {sql_stamp('ingestionDatetime')}
                          DESC NULLS LAST, name ASC NULLS LAST) AS rn
           FROM office_landing) WHERE rn = 1) o ON o.id = right(c.forecastOffice, 3)"""

STATION_STATE_SQL = f"""
SELECT stationIdentifier AS stationId, upper(left(county_id, 2)) AS state FROM ({LATEST_STATION_SQL})"""
