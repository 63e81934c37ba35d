"""Day-bucketed sequence helpers against brute force over small multi-day series."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from stationlake.operators import analytics

UTC = dt.timezone.utc
COLS = ("observationTime timestamp, stationId string, elevationInMeter double, tempInDegC double, "
        "windSpeedInKmpH double, relHumidityInPct double, ingestionDatetime timestamp")


def _series(seed=3):
    """Made-up readings: several stations over five days, irregular gaps, same-time pairs and nulls."""
    rnd = random.Random(seed)
    rows = []
    for station in ("S1", "S2", "S3"):
        t = dt.datetime(2026, 2, 1, tzinfo=UTC)
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([7, 53, 60, 180, 300, 600, 1500]))
            temp = None if rnd.random() < 0.25 else round(rnd.uniform(-10, 30), 1)
            rows.append((t, station, 1.0, temp, 2.0, 50.0, t))
            if rnd.random() < 0.1:
                rows.append((t, station, 1.0, None if temp is not None else 5.0, 2.0, 50.0, t))
    return rows


def _frame(spark):
    return spark.createDataFrame(_series(), COLS)


def _pdf(spark):
    return _frame(spark).toPandas()


def test_reading_gaps_brute_force(spark):
    got = {(r.stationId, r.gap_start, r.gap_end) for r in analytics.reading_gaps(_frame(spark), 3).collect()}
    pdf = _pdf(spark)
    want = set()
    for s, g in pdf.groupby("stationId"):
        times = sorted(set(g.observationTime))
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() / 3600 > 3:
                want.add((s, a.to_pydatetime(), b.to_pydatetime()))
    assert {(s, a.replace(tzinfo=None), b.replace(tzinfo=None)) for s, a, b in want} == {
        (s, a.replace(tzinfo=None), b.replace(tzinfo=None)) for s, a, b in got}


def test_jumps_brute_force(spark):
    got = sorted((r.stationId, r.time.replace(tzinfo=None), r.jump) for r in
                 analytics.temperature_jumps(_frame(spark)).collect())
    pdf = _pdf(spark).dropna(subset=["tempInDegC"]).sort_values(["stationId", "observationTime", "tempInDegC"])
    want = []
    for s, g in pdf.groupby("stationId"):
        vals = list(zip(g.observationTime, g.tempInDegC))
        for (t0, a), (t1, b) in zip(vals, vals[1:]):
            want.append((s, t1.to_pydatetime().replace(tzinfo=None), abs(b - a)))
    assert len(got) == len(want)
    for x, y in zip(got, sorted(want)):
        assert x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-9


def test_rolling_mean_brute_force(spark):
    got = {(r.stationId, r.observationTime.replace(tzinfo=None), r.tempInDegC): (r.n_24h, r.mean_24h)
           for r in analytics.rolling_mean(_frame(spark), 24).collect()}
    pdf = _pdf(spark).dropna(subset=["tempInDegC"])
    for row in pdf.itertuples():
        g = pdf[(pdf.stationId == row.stationId) & (pdf.observationTime <= row.observationTime)
                & (pdf.observationTime > row.observationTime - pd.Timedelta(hours=24))]
        n, mean = got[(row.stationId, row.observationTime.to_pydatetime().replace(tzinfo=None), row.tempInDegC)]
        assert n == len(g) and abs(mean - g.tempInDegC.mean()) < 1e-9


def test_interpolation_brute_force(spark):
    got = {(r.stationId, r.observationTime.replace(tzinfo=None)): r
           for r in analytics.interpolate_missing(_frame(spark)).where(F.col("was_filled") | F.col(
               "filled_temp").isNull()).collect()}
    pdf = _pdf(spark)
    anchors = pdf.dropna(subset=["tempInDegC"]).groupby(["stationId", "observationTime"]).tempInDegC.mean()
    for (s, t), row in got.items():
        a = anchors[s]
        before, after = a[a.index < pd.Timestamp(t)], a[a.index > pd.Timestamp(t)]
        if len(before) and len(after):
            t0, v0, t1, v1 = before.index[-1], before.iloc[-1], after.index[0], after.iloc[0]
            want = v0 + (v1 - v0) * (pd.Timestamp(t) - t0) / (t1 - t0)
            assert row.was_filled and abs(row.filled_temp - want) < 1e-9
        else:
            assert row.filled_temp is None and not row.was_filled
