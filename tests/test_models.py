"""Models: held-out accuracy of the imputer, detected spikes, forecasts and clusters."""

import math

from pyspark.sql import functions as F

from stationlake.operators import models
from stationlake.operators.entities import readings


def test_imputer_held_out_accuracy(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/observation_landing.parquet")
    rows = models.readings_with_dewpoint(landing).where(F.col("tempInDegC").isNotNull())
    held = F.abs(F.xxhash64("stationId", "observationTime")) % 5 == 0
    imputer = models.fit_imputer(rows.where(~held))
    test = rows.where(held)
    # Score both tiers: as observed, and with the dew point hidden as it is for real gaps.
    for frame, method in ((test, "magnus"), (test.withColumn("dewpointInDegC", F.lit(None).cast("double")),
                                              "profile")):
        scored = models.impute(frame, imputer).where(F.col("method") == method)
        err = scored.select(F.sqrt(F.avg((F.col("predicted_temp") - F.col("tempInDegC")) ** 2)).alias("rmse"),
                            F.stddev_pop("tempInDegC").alias("spread"), F.count("*").alias("n")).first()
        assert err.n > 100 and err.rmse < 0.8 * err.spread, (method, err)


def test_magnus_inverts_humidity(spark):
    a, b = models.MAGNUS_A, models.MAGNUS_B
    rh = 100 * math.exp(a * 10 / (b + 10) - a * 20 / (b + 20))  # air at 20 degC, dew point 10 degC
    t = spark.range(1).select(models.magnus_temperature(F.lit(10.0), F.lit(rh)).alias("t")).first().t
    assert math.isclose(t, 20.0, abs_tol=0.01)


def test_anomaly_flags_an_injected_spike(spark):
    import datetime as dt
    base = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up readings: a steady station with one spike.
    rows = [(base + dt.timedelta(days=d), "S1", 1.0, 10.0 + (d % 3) * 0.5, 1.0, 50.0, base) for d in range(20)]
    rows.append((base + dt.timedelta(days=20), "S1", 1.0, 45.0, 1.0, 50.0, base))
    df = spark.createDataFrame(rows, "observationTime timestamp, stationId string, elevationInMeter double, "
                                     "tempInDegC double, windSpeedInKmpH double, relHumidityInPct double, "
                                     "ingestionDatetime timestamp")
    flagged = models.anomalies(df).collect()
    assert [r.tempInDegC for r in flagged] == [45.0]


def test_forecast_and_clusters_cover_stations(spark, sf001):
    r = readings(spark.read.parquet(f"{sf001}/observation_landing.parquet"))
    fc = models.next_day_forecast(r)
    stations = r.where("tempInDegC IS NOT NULL").select("stationId").distinct().count()
    assert fc.select("stationId").distinct().count() == stations
    assert fc.groupBy("stationId").agg(F.countDistinct("forecast_time").alias("n")).where("n <> 24").count() == 0
    assert fc.count() == 24 * stations and fc.where("forecast_temp IS NULL").count() == 0
    clusters = models.cluster_profiles(models.climate_profiles(r), k=3)
    assert clusters.select("cluster").distinct().count() == 3


def test_forecast_beats_the_station_mean_on_a_held_out_day(spark, sf001):
    r = readings(spark.read.parquet(f"{sf001}/observation_landing.parquet")).where("tempInDegC IS NOT NULL")
    r = r.withColumn("day", F.to_date("observationTime"))
    last = r.groupBy("stationId").agg(F.max("day").alias("last"))
    rows = r.join(last, "stationId")
    past = rows.where("day < last")
    mean = past.groupBy("stationId").agg(F.avg("tempInDegC").alias("mean"))
    truth = rows.where("day = last").withColumn("forecast_time", F.date_trunc("hour", "observationTime"))
    err = (truth.join(models.next_day_forecast(past), ["stationId", "forecast_time"]).join(mean, "stationId")
           .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("forecast_temp") - F.col("tempInDegC"))).alias("model"),
                F.avg(F.abs(F.col("mean") - F.col("tempInDegC"))).alias("mean")).first())
    assert err.n > 50 and err.model < err.mean, err


def test_forecast_fills_hours_a_station_never_reported(spark):
    # Made-up readings: A reports at 0 and 12 h on two days, B only at 0 and 6 h.
    rows = [("A", f"2026-02-0{d} {h}:00:00", t) for d in (1, 2) for h, t in (("00", 10.0), ("12", 14.0))]
    rows += [("B", "2026-02-02 00:00:00", 1.0), ("B", "2026-02-02 06:00:00", 3.0)]
    df = spark.createDataFrame(rows, "stationId string, t string, tempInDegC double").withColumn(
        "observationTime", F.to_timestamp("t"))
    got = {(r.stationId, r.forecast_time.hour): r.forecast_temp for r in models.next_day_forecast(df).collect()}
    assert len(got) == 48
    assert (got["A", 0], got["A", 12], got["A", 6], got["A", 5]) == (10.0, 14.0, 13.0, 12.0)
    assert (got["B", 0], got["B", 6], got["B", 12]) == (1.0, 3.0, 4.0)


def test_stations_without_humidity_are_clustered_too(spark):
    # Made-up profiles: C reports no humidity.
    rows = [("A", 10.0, 5.0, 50.0, 1.0, 9), ("B", 30.0, 9.0, 20.0, 3.0, 9), ("C", 11.0, 5.0, None, 1.0, 9)]
    profiles = spark.createDataFrame(rows, "stationId string, mean_temp double, mean_range double, mean_rh double, "
                                           "temp_variability double, days long")
    got = {r.stationId: r for r in models.cluster_profiles(profiles, k=2).collect()}
    assert len(got) == 3 and got["C"].cluster == got["A"].cluster != got["B"].cluster and got["C"].mean_rh is None
