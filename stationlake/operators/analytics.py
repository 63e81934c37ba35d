"""Summaries and time-series analytics over distinct readings.

Inputs are readings as produced by ``entities.readings``: one row per distinct
(observationTime, stationId, values) with a station and a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.times import utc_day
from stationlake.operators.sequences import carry_first, carry_last, day_bucket, trailing_window
from stationlake.session import materialize

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def station_daily_summary(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("stationId", utc_day("observationTime").alias("day"))
            .agg(F.count("*").alias("readings"), F.count("tempInDegC").alias("temp_readings"),
                 F.min("tempInDegC").alias("min_temp"), F.max("tempInDegC").alias("max_temp"),
                 F.avg("tempInDegC").alias("avg_temp"), F.max("windSpeedInKmpH").alias("max_wind"),
                 F.avg("relHumidityInPct").alias("avg_rh")))


def with_state(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Attach each reading's station state (null when the station is unknown)."""
    return readings.join(states, "stationId", "left")


def state_daily_summary(readings_with_state: DataFrame) -> DataFrame:
    return (readings_with_state.groupBy("state", utc_day("observationTime").alias("day"))
            .agg(F.countDistinct("stationId").alias("stations"), F.count("*").alias("readings"),
                 F.min("tempInDegC").alias("min_temp"), F.max("tempInDegC").alias("max_temp"),
                 F.avg("tempInDegC").alias("avg_temp")))


def office_daily_summary(readings_with_office: DataFrame) -> DataFrame:
    return (readings_with_office.groupBy("office_id", utc_day("observationTime").alias("day"))
            .agg(F.max("office_name").alias("office_name"), F.countDistinct("stationId").alias("stations"),
                 F.count("*").alias("readings"), F.avg("tempInDegC").alias("avg_temp")))


def hourly_station_means(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("stationId", F.date_trunc("hour", "observationTime").alias("hour"))
            .agg(F.count("*").alias("readings"), F.avg("tempInDegC").alias("avg_temp"),
                 F.avg("windSpeedInKmpH").alias("avg_wind"), F.avg("relHumidityInPct").alias("avg_rh")))


def reading_gaps(readings: DataFrame, hours: float) -> DataFrame:
    """Intervals longer than ``hours`` between consecutive distinct reading times of a station."""
    times = readings.select("stationId", "observationTime").distinct().withColumn(
        "_b", day_bucket("observationTime"))
    prev = carry_last(times, "stationId", "_b", [F.col("observationTime")], F.col("observationTime"), "gap_start")
    gap_h = (F.unix_micros("observationTime") - F.unix_micros("gap_start")) / HOUR_US
    return (prev.where(F.col("gap_start").isNotNull())
            .select("stationId", "gap_start", F.col("observationTime").alias("gap_end"), gap_h.alias("gap_hours"))
            .where(F.col("gap_hours") > hours))


def temperature_jumps(readings: DataFrame) -> DataFrame:
    """Consecutive pairs of a station's readings (by time, then temperature) and their jump."""
    temps = (readings.where(F.col("tempInDegC").isNotNull())
             .select("stationId", "observationTime", "tempInDegC")
             .withColumn("_b", day_bucket("observationTime")))
    order = [F.col("observationTime"), F.col("tempInDegC")]
    prev = carry_last(temps, "stationId", "_b", order, F.struct("observationTime", "tempInDegC"), "_prev")
    return (prev.where(F.col("_prev").isNotNull())
            .select("stationId", F.col("_prev.observationTime").alias("prev_time"),
                    F.col("observationTime").alias("time"), F.col("_prev.tempInDegC").alias("prev_temp"),
                    F.col("tempInDegC").alias("temp"))
            .withColumn("jump", F.abs(F.col("temp") - F.col("prev_temp"))))


def largest_jumps(readings: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest jumps, ranked; ties by station, then time. A top-k, not a full sort."""
    top = temperature_jumps(readings).orderBy(F.col("jump").desc(), "stationId", "time", "prev_time").limit(k)
    w = Window.orderBy(F.col("jump").desc(), "stationId", "time", "prev_time")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stationId", "prev_time", "time",
                      "prev_temp", "temp", "jump")


def top_stations(readings: DataFrame, k: int) -> DataFrame:
    counts = readings.groupBy("stationId").agg(F.count("*").alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), "stationId").limit(k)
    w = Window.orderBy(F.col("readings").desc(), "stationId")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stationId", "readings")


def hottest_stations(readings_with_state: DataFrame) -> DataFrame:
    """Per (state, day), every station reaching the day's maximum temperature and when it first did."""
    rows = (readings_with_state.where(F.col("state").isNotNull() & F.col("tempInDegC").isNotNull())
            .select("state", utc_day("observationTime").alias("day"), "stationId", "observationTime",
                    "tempInDegC"))
    # Per (state, day, station): the station's maximum and when it first reached it; one mergeable min.
    per_station = (rows.groupBy("state", "day", "stationId")
                   .agg(F.min(F.struct((-F.col("tempInDegC")).alias("neg"), F.col("observationTime"))).alias("m"))
                   .select("state", "day", "stationId", (-F.col("m.neg")).alias("max_temp"),
                           F.col("m.observationTime").alias("first_time")))
    best = per_station.groupBy("state", "day").agg(F.max("max_temp").alias("_best"))
    return (per_station.join(best, ["state", "day"])
            .where(F.col("max_temp") == F.col("_best"))
            .select("state", "day", "stationId", "max_temp", "first_time"))


def rolling_mean(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Each reading with its station's trailing mean temperature over ``(t - hours, t]``."""
    temps = readings.where(F.col("tempInDegC").isNotNull()).select("stationId", "observationTime", "tempInDegC")
    return trailing_window(temps, "stationId", "observationTime", hours * HOUR_US,
                           {"n_24h": F.count("tempInDegC"), "mean_24h": F.avg("tempInDegC")})


def reporting_days(readings: DataFrame) -> DataFrame:
    days = readings.select("stationId", utc_day("observationTime").alias("day")).distinct()
    return (days.groupBy("stationId")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").alias("days_reporting"))
            .withColumn("days_missing",
                        (F.date_diff("last_day", "first_day") + 1 - F.col("days_reporting")).cast("bigint")))


def temperature_trend(readings: DataFrame, origin: dt.datetime) -> DataFrame:
    """Per station, the least-squares line of temperature over days since ``origin``.

    Uses mergeable moment aggregates (covariance and variance), so a station's
    readings never gather in one task.
    """
    x = (F.unix_micros("observationTime") - F.unix_micros(F.lit(origin))) / DAY_US
    rows = readings.where(F.col("tempInDegC").isNotNull()).select("stationId", x.alias("x"),
                                                                   F.col("tempInDegC").alias("y"))
    stats = rows.groupBy("stationId").agg(F.count("*").alias("n"), F.covar_pop("x", "y").alias("cxy"),
                                          F.var_pop("x").alias("vx"), F.avg("x").alias("mx"),
                                          F.avg("y").alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return stats.select("stationId", "n", slope.alias("slope_per_day"),
                        (F.col("my") - slope * F.col("mx")).alias("intercept"))


def interpolate_missing(readings: DataFrame) -> DataFrame:
    """Fill null temperatures by linear interpolation between the nearest anchors before and after.

    Anchors are a station's non-null temperatures at distinct times (the mean at
    equal times). Both neighbours must lie strictly before and after the gap.
    """
    base = readings.select("stationId", "observationTime", "tempInDegC")
    anchors = (base.where(F.col("tempInDegC").isNotNull()).groupBy("stationId", "observationTime")
               .agg(F.avg("tempInDegC").alias("_t")).withColumn("_anchor", F.lit(1)))
    gaps = (base.where(F.col("tempInDegC").isNull()).select("stationId", "observationTime").distinct()
            .withColumn("_t", F.lit(None).cast("double")).withColumn("_anchor", F.lit(0)))
    line = anchors.unionByName(gaps).withColumn("_b", day_bucket("observationTime"))
    point = F.when(F.col("_anchor") == 1, F.struct(F.col("observationTime").alias("ts"), F.col("_t").alias("v")))
    # At equal times a gap sorts before anchors when looking back and after them when looking ahead,
    # so an anchor at the gap's own time is never its neighbour.
    line = materialize(carry_last(line, "stationId", "_b", [F.col("observationTime"), F.col("_anchor")], point,
                                  "_prev"))
    line = carry_first(line, "stationId", "_b", [F.col("observationTime"), -F.col("_anchor")], point, "_next")
    t = F.unix_micros("observationTime")
    t0, t1 = F.unix_micros("_prev.ts"), F.unix_micros("_next.ts")
    value = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (t - t0) / (t1 - t0)
    filled = (line.where(F.col("_anchor") == 0)
              .select("stationId", "observationTime",
                      F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), value).alias("_fill")))
    out = base.join(filled, ["stationId", "observationTime"], "left")
    return out.select("stationId", "observationTime",
                      F.coalesce("tempInDegC", "_fill").alias("filled_temp"),
                      (F.col("tempInDegC").isNull() & F.col("_fill").isNotNull()).alias("was_filled"))


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per day (mergeable sketch)."""
    return (readings.groupBy(utc_day("observationTime").alias("day"))
            .agg(F.approx_count_distinct("stationId", rsd).cast("double").alias("est_stations")))


def approx_quantiles(readings_with_state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile per (state, day) from mergeable quantile sketches.

    The rank error is at most n / ``accuracy``.
    """
    rows = readings_with_state.where(F.col("tempInDegC").isNotNull())
    q = F.percentile_approx("tempInDegC", [0.5, 0.95], accuracy)
    return (rows.groupBy("state", utc_day("observationTime").alias("day"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("state", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
