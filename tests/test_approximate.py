"""Approximate aggregates stay within their stated bounds of the exact answers."""

import math

from compare import duck, sql_frame
from stationlake.plans import analytics
from stationlake.plans.analytics import READINGS_SQL, STATION_STATE_SQL
from stationlake.plans.common import sql_utc_day


def test_distinct_stations_within_five_percent(spark, sf001):
    exact = sql_frame(duck(sf001), f"""SELECT {sql_utc_day('observationTime')} AS day,
                                      count(DISTINCT stationId) AS n FROM ({READINGS_SQL}) GROUP BY 1""")
    exact = dict(zip(exact["day"], exact["n"]))
    got = {r.day: r.est_stations for r in analytics.approx_distinct_stations_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    values = sql_frame(duck(sf001), f"""
        SELECT s.state, {sql_utc_day('r.observationTime')} AS day, r.tempInDegC AS t
        FROM ({READINGS_SQL}) r LEFT JOIN ({STATION_STATE_SQL}) s ON r.stationId = s.stationId
        WHERE r.tempInDegC IS NOT NULL""")
    groups = {k: sorted(g["t"]) for k, g in values.groupby(["state", "day"], dropna=False)}
    got = analytics.approx_temperature_quantiles_by_state(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        key = (r.state if r.state is not None else float("nan"), r.day)
        vals = next(v for k, v in groups.items() if (k[0] == key[0] or (k[0] != k[0] and key[0] != key[0]))
                    and k[1] == r.day)
        n = len(vals)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r, q)
