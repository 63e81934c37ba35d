"""The dependent crawl: which requests follow from which answers, and what is landed.

All API answers here are made up for the test.
"""

import datetime as dt
import json

import pytest

from stationlake.plans.crawl import crawl_day, crawl_recorded_day, run_dependent_crawl
from stationlake.sources.http import fetch
from stationlake.sources.landing import read_landing

HOST = "https://wxapi.example.test/"
RUN_TS = dt.datetime(2026, 3, 25, 0, 30, 41, tzinfo=dt.timezone.utc)
DAY = "start=2026-03-24T00%3A00%3A00Z&end=2026-03-24T23%3A59%3A59Z&limit=100"


def _station(name, county):
    return {"properties": {"stationIdentifier": name, "name": name, "county": county and f"{HOST}zones/county/{county}"}}


ANSWERS = {
    "stations?state=CA&state=AZ&limit=5": {"features": [_station("S0001", "CAC001"), _station("S0002", "CAC002"),
                                                        _station("LONG0003", "CAC001"), _station("S0004", None)]},
    "zones/county/CAC001": {"properties": {"id": "CAC001", "name": "Coral", "forecastOffice": f"{HOST}offices/AHO"}},
    "offices/AHO": {"id": "AHO", "name": "Harbour", "address": {"addressLocality": "Bay"}},
    f"stations/S0001/observations?{DAY}": {"features": [{"properties": {"station": "S0001", "timestamp": "t"}}]},
    f"stations/S0002/observations?{DAY}": {"features": []},
    f"stations/LONG0003/observations?{DAY}": {"features": [{"properties": {"station": "L", "timestamp": "t"}}]},
    f"stations/S0004/observations?{DAY}": {"features": []},
}


def _send(sent, answers):
    bodies = {HOST + k: json.dumps(v) for k, v in answers.items()}

    class MadeUpApi:  # defined here so that it travels to the workers by value
        def get(self, url, row, attempt=1):
            return (200, "OK", bodies[url]) if url in bodies else (404, "Not Found", "{}")

    def send(requests):
        sent.extend(r.url[len(HOST):] for r in requests.collect())
        return fetch(requests, MadeUpApi())

    return send


def test_requests_follow_the_answers(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    sent = []
    counts = crawl_day(spark, 1, RUN_TS, "CA,AZ", 5, 100, _send(sent, ANSWERS), scratch).collect()
    # The second county fails: it is asked for once, and no office follows from it.
    assert sorted(sent) == sorted([*ANSWERS, "zones/county/CAC002"])
    assert {r.entity: (r.records, r.rejected) for r in counts} == {
        "station": (4, 0), "county": (1, 1), "office": (1, 0), "observation": (2, 0)}
    office = read_landing(spark, f"{scratch}/offices", ["id", "name", "address", "ingestionDatetime"]).first()
    assert (office.id, office.ingestionDatetime) == ("AHO", "2026-03-25 00:30:41")
    assert spark.read.option("header", True).csv(f"{scratch}/observations").where("day = 20260324").count() == 2
    assert [r.request_key for r in spark.read.option("header", True).csv(f"{scratch}/rejects").collect()] == ["CAC002"]


def test_crawl_fails_without_stations(spark, scratch):
    with pytest.raises(ValueError, match="no station ids"):
        crawl_day(spark, 1, RUN_TS, "CA,AZ", 5, 100, _send([], {}), scratch)


def test_recorded_day_asks_for_what_its_stations_link_to(spark, sf001):
    run = spark.read.parquet(f"{sf001}/api_responses.parquet").where("run_id = 2026032501")
    rows = [(r.kind, r.request_key, json.loads(r.body)) for r in run.where("status = 200").collect()]
    stations = {f["properties"]["stationIdentifier"] for kind, _, body in rows if kind == "stations"
                for f in body["features"]}
    answered = {key: body.get("features") or [] for kind, key, body in rows if kind == "observations" and key in stations}
    got = {r.entity: (r.records, r.rejected) for r in crawl_recorded_day(spark, sf001).collect()}
    assert got["station"] == (len(stations), 0)
    # A station that the past run never asked for has no answer to replay: a failed request.
    assert got["observation"] == (sum(map(len, answered.values())), len(stations - set(answered)))


def test_report_of_a_crawl_that_replays_a_run(spark, scratch):
    def at(minute):
        return dt.datetime(2026, 3, 25, 1, minute, tzinfo=dt.timezone.utc)

    recorded = [  # (url, status, minute, body)
        ("stations?state=CA&limit=5", 200, 0, {"features": [_station("S0001", "CAC001"), _station("S0002", "CAC002"),
                                                             _station("S0001", "CAC001"), _station("", None)]}),
        ("zones/county/CAC001", 500, 1, {}),
        ("zones/county/CAC001", 200, 2, ANSWERS["zones/county/CAC001"]),
        ("zones/county/CAC001", 200, 3, {"properties": {"id": "CAC001", "forecastOffice": f"{HOST}offices/LATE"}}),
        ("zones/county/CAC002", 503, 1, {}),
        ("zones/county/CAC002", 404, 2, {}),
        ("offices/AHO", 200, 4, ANSWERS["offices/AHO"]),
        ("offices/XXX", 200, 4, ANSWERS["offices/AHO"]),  # no county leads here
        (f"stations/S0001/observations?{DAY}", 200, 5, {"features": [{"properties": {"station": "S0001"}}] * 2}),
    ]
    rows = [(i, 1, "any", url, HOST + url, status, "", at(minute), json.dumps(body))
            for i, (url, status, minute, body) in enumerate(recorded)]
    spark.createDataFrame(rows, "response_id long, run_id long, kind string, request_key string, url string, status int, "
                                "reason string, fetched_at timestamp, body string").write.parquet(f"{scratch}/api_responses.parquet")
    spark.createDataFrame([(1, RUN_TS, "CA", 5, 100)], "run_id long, run_ts timestamp, states string, station_limit int, "
                                                       "obs_limit int").write.parquet(f"{scratch}/crawl_runs.parquet")
    got = run_dependent_crawl(spark, scratch, 1)
    assert sorted((r.kind, r.url[len(HOST):], r.status, r.records) for r in got.collect()) == [
        ("county", "zones/county/CAC001", 200, 1), ("county", "zones/county/CAC002", 404, 0), ("observations", "stations/S0001/observations", 200, 2),
        ("observations", "stations/S0002/observations", None, 0), ("office", "offices/AHO", 200, 1), ("stations", "stations", 200, 4)]
    with pytest.raises(ValueError, match="unknown crawl run"):
        run_dependent_crawl(spark, scratch, 2)


def test_recorded_day_whose_station_list_was_asked_for_other_states(spark, scratch):
    rows = [(i, 1, "any", str(i), HOST + url, 200, "", RUN_TS, json.dumps(body)) for i, (url, body) in enumerate(ANSWERS.items())]
    spark.createDataFrame(rows, "response_id long, run_id long, kind string, request_key string, url string, status int, "
                                "reason string, fetched_at timestamp, body string").write.parquet(f"{scratch}/api_responses.parquet")
    spark.createDataFrame([(1, RUN_TS, "ca, nv", 200, 500)], "run_id long, run_ts timestamp, states string, station_limit int, "
                                                            "obs_limit int").write.parquet(f"{scratch}/crawl_runs.parquet")
    got = {r.entity: (r.records, r.rejected) for r in crawl_recorded_day(spark, scratch, 1).collect()}
    assert got == {"station": (4, 0), "county": (1, 1), "office": (1, 0), "observation": (2, 0)}
