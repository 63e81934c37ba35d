"""Models over readings: imputation, anomaly flags, next-day forecasts and climate clusters.

All training runs as Spark jobs (MLlib or grouped aggregates); no station's
history is gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cells import MEASUREMENT, cell_value
from stationlake.functions.times import utc_day
from stationlake.operators.entities import READING_KEY, project_observation
from stationlake.operators.sequences import carry_last, day_bucket

# Magnus-formula constants for saturation vapour pressure over water (degC).
MAGNUS_A = 17.625
MAGNUS_B = 243.04
USUAL_WEIGHT = 5


def readings_with_dewpoint(landing: DataFrame) -> DataFrame:
    """Distinct readings with the dew point added (station and time present)."""
    rows = project_observation(landing, keep=["dewpoint"]).withColumn(
        "dewpointInDegC", cell_value("dewpoint", MEASUREMENT)).drop("dewpoint")
    rows = rows.where(F.col("stationId").isNotNull() & F.col("observationTime").isNotNull())
    return rows.groupBy(*READING_KEY, "dewpointInDegC").agg(F.min("ingestionDatetime").alias("ingestionDatetime"))


def magnus_temperature(dewpoint: Column, rh: Column) -> Column:
    """Air temperature implied by dew point and relative humidity (Magnus formula); null if RH <= 0."""
    gamma = MAGNUS_A * dewpoint / (MAGNUS_B + dewpoint) - F.log(rh / 100.0)
    return F.when(rh > 0, MAGNUS_B * gamma / (MAGNUS_A - gamma))


def _features(df: DataFrame) -> DataFrame:
    hour = F.hour("observationTime") + F.minute("observationTime") / 60.0
    days = (F.unix_micros("observationTime") / 86_400_000_000.0)
    return (df.withColumn("magnus", magnus_temperature(F.col("dewpointInDegC"), F.col("relHumidityInPct")))
            .withColumn("hod", F.hour("observationTime"))
            .withColumn("hour_sin", F.sin(hour * (2 * math.pi / 24)))
            .withColumn("hour_cos", F.cos(hour * (2 * math.pi / 24)))
            .withColumn("rh_known", F.col("relHumidityInPct").isNotNull().cast("double"))
            .withColumn("rh", F.coalesce(F.col("relHumidityInPct"), F.lit(0.0)))
            .withColumn("days", days))


_MAGNUS_FEATURES = ["magnus", "dewpointInDegC", "relHumidityInPct", "hour_sin", "hour_cos", "station_offset"]
_PROFILE_FEATURES = ["profile", "rh", "rh_known", "hour_sin", "hour_cos", "days"]


class Imputer:
    """Two linear models of temperature, fitted on readings that have one.

    * ``magnus``: from the temperature the dew point and humidity imply, plus hour
      and a per-station offset; used where both are known.
    * ``profile``: from the station's mean at that hour of day (falling back to the
      station mean, then the overall mean), humidity, hour and time; used otherwise,
      since a sensor that loses temperature usually loses the dew point with it.
    """

    def __init__(self, magnus, profile, offsets, station_hour, station_mean, overall):
        self.magnus, self.profile_model = magnus, profile
        self.offsets, self.station_hour, self.station_mean, self.overall = offsets, station_hour, station_mean, overall

    def _with_profile(self, rows: DataFrame) -> DataFrame:
        return (rows.join(self.station_hour, ["stationId", "hod"], "left")
                .join(self.station_mean, "stationId", "left")
                .withColumn("profile", F.coalesce("station_hour_mean", "station_mean", F.lit(self.overall))))

    def transform(self, readings: DataFrame) -> DataFrame:
        rows = self._with_profile(_features(readings))
        rows = rows.join(self.offsets, "stationId", "left").fillna({"station_offset": 0.0})
        with_magnus = rows.where(F.col("magnus").isNotNull())
        without = rows.where(F.col("magnus").isNull())
        a = (self.magnus.transform(with_magnus).withColumn("method", F.lit("magnus")) if self.magnus is not None
             else None)
        b = self.profile_model.transform(without).withColumn("method", F.lit("profile"))
        out = b if a is None else a.drop("features").unionByName(b.drop("features"))
        return out.withColumnRenamed("prediction", "predicted_temp")


def fit_imputer(train: DataFrame) -> Imputer:
    rows = _features(train).where(F.col("tempInDegC").isNotNull())
    station_hour = rows.groupBy("stationId", "hod").agg(F.avg("tempInDegC").alias("station_hour_mean"))
    station_mean = rows.groupBy("stationId").agg(F.avg("tempInDegC").alias("station_mean"))
    overall = rows.agg(F.avg("tempInDegC")).first()[0] or 0.0
    magnus_rows = rows.where(F.col("magnus").isNotNull())
    offsets = magnus_rows.groupBy("stationId").agg(
        F.avg(F.col("tempInDegC") - F.col("magnus")).alias("station_offset"))
    magnus = None
    if not magnus_rows.isEmpty():
        magnus = Pipeline(stages=[VectorAssembler(inputCols=_MAGNUS_FEATURES, outputCol="features"),
                                  LinearRegression(featuresCol="features", labelCol="tempInDegC", regParam=1e-6)]
                          ).fit(magnus_rows.join(offsets, "stationId"))
    imputer = Imputer(magnus, None, offsets, station_hour, station_mean, overall)
    profile_rows = imputer._with_profile(rows)
    imputer.profile_model = Pipeline(stages=[
        VectorAssembler(inputCols=_PROFILE_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="tempInDegC", regParam=1e-3)]).fit(profile_rows)
    return imputer


def impute(readings: DataFrame, imputer: Imputer) -> DataFrame:
    """Predicted temperature for each reading, with the model that made it."""
    return imputer.transform(readings)


def anomalies(readings: DataFrame, z_limit: float = 5.0, jump_limit: float = 15.0,
              jump_hours: float = 3.0) -> DataFrame:
    """Readings implausible for their station and hour of day, or against their previous reading.

    * ``robust_z``: distance to the station's median at that hour of day, in MADs. The MAD of few
      readings says little, so it is averaged with the usual one, which weighs as much as
      ``USUAL_WEIGHT`` readings.
    * ``jump``: change from the station's previous reading within ``jump_hours``.
    """
    temps = readings.where(F.col("tempInDegC").isNotNull()).withColumn("hod", F.hour("observationTime"))
    stats = (temps.groupBy("stationId", "hod")
             .agg(F.percentile_approx("tempInDegC", 0.5, 1000).alias("median"), F.count("*").alias("n")))
    dev = temps.join(stats, ["stationId", "hod"]).withColumn("_ad", F.abs(F.col("tempInDegC") - F.col("median")))
    mad = dev.groupBy("stationId", "hod").agg(F.percentile_approx("_ad", 0.5, 1000).alias("mad"))
    known = mad.join(stats, ["stationId", "hod"])
    usual = known.agg(F.sum(F.col("mad") * (F.col("n") - 1)) / F.nullif(F.sum(F.col("n") - 1), F.lit(0))).first()[0] or 0.0
    spread = (F.col("mad") * F.col("n") + usual * USUAL_WEIGHT) / (F.col("n") + USUAL_WEIGHT)
    scored = dev.join(mad, ["stationId", "hod"]).withColumn("robust_z", F.col("_ad") / (1.4826 * spread + 0.1))
    seq = scored.withColumn("_b", day_bucket("observationTime"))
    seq = carry_last(seq, "stationId", "_b", [F.col("observationTime"), F.col("tempInDegC")],
                     F.struct("observationTime", "tempInDegC"), "_prev")
    gap_h = (F.unix_micros("observationTime") - F.unix_micros("_prev.observationTime")) / 3.6e9
    jump = F.when(gap_h <= jump_hours, F.abs(F.col("tempInDegC") - F.col("_prev.tempInDegC")))
    out = seq.select("stationId", "observationTime", "tempInDegC", F.col("median").alias("expected"),
                     "robust_z", jump.alias("jump"))
    return (out.withColumn("station_hour_outlier", F.col("robust_z") > z_limit)
            .withColumn("neighbour_jump", F.coalesce(F.col("jump") > jump_limit, F.lit(False)))
            .where(F.col("station_hour_outlier") | F.col("neighbour_jump")))


def next_day_forecast(readings: DataFrame, recent_days: int = 7) -> DataFrame:
    """Temperature at each of the 24 hours of the day after each station's last reporting day.

    Forecast(h) = the station's level over its last ``recent_days`` days, plus how far hour h
    usually lies from the day's mean. That daily course comes from the station's whole history;
    an hour it never reported takes the mean course of all stations, or none if no station has it.
    """
    temps = (readings.where(F.col("tempInDegC").isNotNull())
             .select("stationId", utc_day("observationTime").alias("day"), F.hour("observationTime").alias("hod"),
                     "tempInDegC"))
    daily = temps.groupBy("stationId", "day").agg(F.avg("tempInDegC").alias("day_mean"))
    last = daily.groupBy("stationId").agg(F.max("day").alias("last_day"), F.count("*").alias("basis_days"))
    level = (daily.join(last, "stationId").where(F.col("day") > F.date_sub("last_day", recent_days))
             .groupBy("stationId", "last_day", "basis_days").agg(F.avg("day_mean").alias("level")))
    course = (temps.join(daily, ["stationId", "day"]).groupBy("stationId", "hod")
              .agg(F.avg(F.col("tempInDegC") - F.col("day_mean")).alias("course")))
    usual = course.groupBy("hod").agg(F.avg("course").alias("usual"))
    hours = level.withColumn("hod", F.explode(F.sequence(F.lit(0), F.lit(23))))
    start = F.to_timestamp(F.date_add("last_day", 1))
    return (hours.join(course, ["stationId", "hod"], "left").join(usual, "hod", "left")
            .select("stationId", (start + F.make_interval(hours=F.col("hod"))).alias("forecast_time"),
                    (F.col("level") + F.coalesce("course", "usual", F.lit(0.0))).alias("forecast_temp"), "basis_days"))


def climate_profiles(readings: DataFrame) -> DataFrame:
    """Per station: mean daily temperature, daily range, humidity and day-to-day variability."""
    daily = (readings.groupBy("stationId", utc_day("observationTime").alias("day"))
             .agg(F.avg("tempInDegC").alias("t"), (F.max("tempInDegC") - F.min("tempInDegC")).alias("r"),
                  F.avg("relHumidityInPct").alias("h")))
    return (daily.groupBy("stationId")
            .agg(F.avg("t").alias("mean_temp"), F.avg("r").alias("mean_range"), F.avg("h").alias("mean_rh"),
                 F.stddev_pop("t").alias("temp_variability"), F.count("t").alias("days")))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means on standardised climate profiles; a value that a station lacks counts as the mean of the others."""
    cols = ["mean_temp", "mean_range", "mean_rh", "temp_variability"]
    means = profiles.agg(*[F.avg(c).alias(c) for c in cols]).first()
    profiles = profiles.select("*", *[F.coalesce(c, F.lit(means[c] or 0.0)).alias(f"_{c}") for c in cols])
    pipe = Pipeline(stages=[VectorAssembler(inputCols=[f"_{c}" for c in cols], outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
                            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)])
    model = pipe.fit(profiles)
    return model.transform(profiles).select("stationId", F.col("cluster").cast("int").alias("cluster"), *cols,
                                            "days")
