"""Modelling jobs: imputing, flagging, forecasting and clustering station temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import models
from stationlake.operators.records import align_to_first
from stationlake.operators.crawl import items_of_kind
from stationlake.plans.common import observation_readings, table
from stationlake.session import materialize


def impute_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures predicted for readings without one, from dew point, humidity, station and hour.

    The model is fitted on readings that have a temperature.
    """
    rows = materialize(models.readings_with_dewpoint(table(spark, data_dir, "observation_landing")))
    imputer = models.fit_imputer(rows.where(F.col("tempInDegC").isNotNull()))
    missing = rows.where(F.col("tempInDegC").isNull())
    return models.impute(missing, imputer).select(
        "stationId", "observationTime", "dewpointInDegC", "relHumidityInPct", "predicted_temp", "method")


def detect_anomalous_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings implausible for their station and hour of day, or against the previous reading."""
    return models.anomalies(observation_readings(spark, data_dir, reused=True))


def forecast_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's hourly temperature forecast for the day after its last reporting day."""
    return models.next_day_forecast(observation_readings(spark, data_dir, reused=True))


def cluster_stations_by_climate(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by similar daily temperature and humidity profiles."""
    profiles = materialize(models.climate_profiles(observation_readings(spark, data_dir)))
    return models.cluster_profiles(profiles, k)


def align_records_to_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records of the station-list responses with the columns of the first record."""
    items = items_of_kind(table(spark, data_dir, "api_responses"), "stations").withColumnRenamed("item", "record")
    return align_to_first(items, ["response_id", "pos"], keep=["response_id", "pos"])
