"""Analytical jobs over distinct readings of the landed observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import analytics, dimensions
from stationlake.operators.entities import readings
from stationlake.session import materialize
from stationlake.plans.common import (
    projected_observations,
    GEOGRAPHY_SQL,
    READINGS_SQL,
    STATION_STATE_SQL,
    observation_readings,
    sql_utc_day,
    tables,
)

# Origin of the time axis of temperature trends.
TREND_ORIGIN = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _readings_with_state(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    obs, st = tables(spark, data_dir, "observation_landing", "station_landing")
    rows = analytics.with_state(readings(obs), dimensions.station_states(st))
    return materialize(rows) if reused else rows


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: reading count and temperature, wind and humidity statistics."""
    return analytics.station_daily_summary(observation_readings(spark, data_dir))


def state_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and UTC day: stations reporting, readings and temperature range."""
    return analytics.state_daily_summary(_readings_with_state(spark, data_dir))


def office_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast office and UTC day: stations reporting, readings and mean temperature."""
    obs, st, co, of = tables(spark, data_dir, "observation_landing", "station_landing", "county_landing",
                             "office_landing")
    geo = dimensions.station_geography(st, co, of).select("stationId", "office_id", "office_name")
    return analytics.office_daily_summary(readings(obs).join(geo, "stationId", "left"))


def hourly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and clock hour: mean temperature, wind and humidity."""
    return analytics.hourly_station_means(observation_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str, hours: float = 3) -> DataFrame:
    """Outages: gaps longer than ``hours`` between consecutive readings of a station."""
    # Only station and time are read, so no measurement cell is decoded.
    times = (projected_observations(spark, data_dir).select("stationId", "observationTime")
             .dropna().distinct())
    return analytics.reading_gaps(materialize(times), hours)


def largest_temperature_jumps(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest temperature changes between consecutive readings of one station."""
    return analytics.largest_jumps(observation_readings(spark, data_dir, reused=True), k)


def top_stations_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most readings."""
    return analytics.top_stations(observation_readings(spark, data_dir), k)


def hottest_station_per_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state and day, the station or stations with the highest temperature."""
    return analytics.hottest_stations(_readings_with_state(spark, data_dir, reused=True))


def rolling_24h_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its station's trailing 24-hour mean temperature."""
    return analytics.rolling_mean(observation_readings(spark, data_dir), 24)


def station_reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last reporting day and the days missed in between."""
    return analytics.reporting_days(observation_readings(spark, data_dir))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: least-squares temperature trend per day."""
    return analytics.temperature_trend(observation_readings(spark, data_dir), TREND_ORIGIN)


def fill_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures filled by linear interpolation in time within a station."""
    return analytics.interpolate_missing(observation_readings(spark, data_dir, reused=True))


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per UTC day."""
    return analytics.approx_distinct_stations(observation_readings(spark, data_dir))


def approx_temperature_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile temperature per state and day."""
    return analytics.approx_quantiles(_readings_with_state(spark, data_dir))


# Reference SQL (DuckDB) stating what the analytical jobs return (default parameters).
STATION_DAILY_SUMMARY_SQL = f"""
SELECT stationId, {sql_utc_day('observationTime')} AS day, count(*) AS readings, count(tempInDegC) AS temp_readings,
       min(tempInDegC) AS min_temp, max(tempInDegC) AS max_temp, avg(tempInDegC) AS avg_temp,
       max(windSpeedInKmpH) AS max_wind, avg(relHumidityInPct) AS avg_rh
FROM ({READINGS_SQL}) GROUP BY 1, 2"""

STATE_DAILY_SUMMARY_SQL = f"""
SELECT s.state, {sql_utc_day('r.observationTime')} AS day, count(DISTINCT r.stationId) AS stations,
       count(*) AS readings, min(r.tempInDegC) AS min_temp, max(r.tempInDegC) AS max_temp, avg(r.tempInDegC) AS avg_temp
FROM ({READINGS_SQL}) r LEFT JOIN ({STATION_STATE_SQL}) s ON r.stationId = s.stationId GROUP BY 1, 2"""

OFFICE_DAILY_SUMMARY_SQL = f"""
SELECT g.office_id, {sql_utc_day('r.observationTime')} AS day, max(g.office_name) AS office_name,
       count(DISTINCT r.stationId) AS stations, count(*) AS readings, avg(r.tempInDegC) AS avg_temp
FROM ({READINGS_SQL}) r LEFT JOIN ({GEOGRAPHY_SQL}) g ON r.stationId = g.stationId GROUP BY 1, 2"""

HOURLY_STATION_MEANS_SQL = f"""
SELECT stationId, timezone('UTC', date_trunc('hour', timezone('UTC', observationTime))) AS hour, count(*) AS readings,
       avg(tempInDegC) AS avg_temp, avg(windSpeedInKmpH) AS avg_wind, avg(relHumidityInPct) AS avg_rh
FROM ({READINGS_SQL}) GROUP BY 1, 2"""

READING_GAPS_SQL = f"""
SELECT stationId, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (SELECT stationId, lag(observationTime) OVER (PARTITION BY stationId ORDER BY observationTime) AS gap_start,
             observationTime AS gap_end
      FROM (SELECT DISTINCT stationId, observationTime FROM ({READINGS_SQL})))
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 > 3"""

LARGEST_TEMPERATURE_JUMPS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(temp - prev_temp) DESC, stationId, time, prev_time) AS INT) AS rank,
         stationId, prev_time, time, prev_temp, temp, abs(temp - prev_temp) AS jump
  FROM (SELECT stationId, lag(observationTime) OVER w AS prev_time, observationTime AS time,
               lag(tempInDegC) OVER w AS prev_temp, tempInDegC AS temp
        FROM ({READINGS_SQL}) WHERE tempInDegC IS NOT NULL
        WINDOW w AS (PARTITION BY stationId ORDER BY observationTime, tempInDegC))
  WHERE prev_temp IS NOT NULL)
WHERE rank <= 100"""

TOP_STATIONS_BY_READINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY readings DESC, stationId) AS INT) AS rank, stationId, readings
  FROM (SELECT stationId, count(*) AS readings FROM ({READINGS_SQL}) GROUP BY 1))
WHERE rank <= 10"""

HOTTEST_STATION_PER_STATE_DAY_SQL = f"""
WITH r AS (SELECT s.state, {sql_utc_day('observationTime')} AS day, r.stationId, observationTime, tempInDegC
           FROM ({READINGS_SQL}) r JOIN ({STATION_STATE_SQL}) s ON r.stationId = s.stationId
           WHERE s.state IS NOT NULL AND tempInDegC IS NOT NULL),
m AS (SELECT state, day, max(tempInDegC) AS max_temp FROM r GROUP BY 1, 2)
SELECT r.state, r.day, r.stationId, m.max_temp, min(r.observationTime) AS first_time
FROM r JOIN m ON r.state = m.state AND r.day = m.day AND r.tempInDegC = m.max_temp GROUP BY 1, 2, 3, 4"""

ROLLING_24H_TEMPERATURE_SQL = f"""
SELECT stationId, observationTime, tempInDegC, count(tempInDegC) OVER w AS n_24h, avg(tempInDegC) OVER w AS mean_24h
FROM (SELECT *, epoch_us(observationTime) AS us FROM ({READINGS_SQL}) WHERE tempInDegC IS NOT NULL)
WINDOW w AS (PARTITION BY stationId ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

STATION_REPORTING_DAYS_SQL = f"""
SELECT stationId, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_reporting,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) AS BIGINT) AS days_missing
FROM (SELECT stationId, {sql_utc_day('observationTime')} AS day FROM ({READINGS_SQL})) GROUP BY 1"""

STATION_TEMPERATURE_TREND_SQL = f"""
SELECT stationId, count(*) AS n, CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope_per_day,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT stationId, tempInDegC AS y,
             (epoch_us(observationTime) - epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00')) / 86400000000.0 AS x
      FROM ({READINGS_SQL}) WHERE tempInDegC IS NOT NULL)
GROUP BY 1"""

FILL_MISSING_TEMPERATURE_SQL = f"""
WITH r AS (SELECT stationId, observationTime, tempInDegC FROM ({READINGS_SQL})),
a AS (SELECT stationId, observationTime, avg(tempInDegC) AS v FROM r WHERE tempInDegC IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT stationId, observationTime FROM r WHERE tempInDegC IS NULL),
p AS (SELECT g.stationId, g.observationTime, a.observationTime AS t0, a.v AS v0
      FROM g ASOF LEFT JOIN a ON g.stationId = a.stationId AND g.observationTime > a.observationTime),
n AS (SELECT g.stationId, g.observationTime, a.observationTime AS t1, a.v AS v1
      FROM g ASOF LEFT JOIN a ON g.stationId = a.stationId AND g.observationTime < a.observationTime),
f AS (SELECT p.stationId, p.observationTime,
             v0 + (v1 - v0) * (epoch_us(p.observationTime) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) AS fill
      FROM p JOIN n ON p.stationId = n.stationId AND p.observationTime = n.observationTime)
SELECT r.stationId, r.observationTime, coalesce(r.tempInDegC, f.fill) AS filled_temp,
       (r.tempInDegC IS NULL AND f.fill IS NOT NULL) AS was_filled
FROM r LEFT JOIN f ON r.stationId = f.stationId AND r.observationTime = f.observationTime"""
