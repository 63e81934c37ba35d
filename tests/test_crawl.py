"""Unwrapping responses, aligning records, landing a crawl run and fetching with retries.

All responses here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F
from stationlake.operators.ingest import entity_counts, stage_items
from stationlake.plans.crawl import ingest_run
from stationlake.sources.http import RecordedTransport, fetch
from stationlake.sources.landing import read_landing

RESP = "response_id bigint, run_id bigint, kind string, request_key string, status int, reason string, body string"


def _feature(props, **extra):
    f = {"id": "x", "type": "Feature", "geometry": None}
    if props is not None:
        f["properties"] = props
    f.update(extra)
    return f


def _bodies(spark, rows):
    return spark.createDataFrame(rows, RESP)


def _run_rows():
    station_list = {"features": [_feature({"stationIdentifier": "S0001", "name": "One",
                                           "county": "https://h/zones/county/CAC001",
                                           "elevation": {"unitCode": "wmoUnit:m", "value": 1.0}})]}
    missing = {"unitCode": "wmoUnit:degC", "value": None, "qualityControl": "Z"}
    obs = {"features": [_feature({"station": "https://h/stations/S0001", "timestamp": "2026-03-24T01:53:00+00:00",
                                  "elevation": {"unitCode": "wmoUnit:m", "value": 1.0}, "temperature": missing,
                                  "windSpeed": missing, "relativeHumidity": missing}),
                        _feature(None)]}
    return [
        (1, 2026032401, "stations", "state=CA", 200, "OK", json.dumps(station_list)),
        (2, 2026032401, "county", "CAC001", 200, "OK", json.dumps(_feature({
            "id": "CAC001", "name": "Coral", "state": "CA", "forecastOffice": "https://h/offices/AHO"}))),
        (3, 2026032401, "office", "AHO", 503, "Service Unavailable", json.dumps({"title": "down"})),
        (4, 2026032401, "observations", "S0001", 200, "OK", json.dumps(obs)),
        (5, 2026032401, "observations", "S0001", 200, "OK", json.dumps(obs)),  # replayed request
    ]


def _runs(spark):
    return spark.createDataFrame([(2026032401, "2026-03-25 00:30:41", "20260324")],
                                 "run_id bigint, run_ts string, target_day string").withColumn(
        "run_ts", F.to_timestamp("run_ts"))


def test_ingest_run_lands_entities_and_counts(spark, scratch):
    responses = _bodies(spark, _run_rows())
    counts = {r.entity: (r.records, r.rejected) for r in ingest_run(spark, responses, _runs(spark), 2026032401,
                                                                     scratch).collect()}
    assert counts == {"station": (1, 0), "county": (1, 0), "office": (0, 1), "observation": (2, 2)}
    stations = read_landing(spark, f"{scratch}/stations", ["stationIdentifier", "name", "county", "elevation",
                                                           "ingestionDatetime"]).collect()
    assert stations[0].stationIdentifier == "S0001" and stations[0].ingestionDatetime == "2026-03-25 00:30:41"
    assert json.loads(stations[0].elevation) == {"unitCode": "wmoUnit:m", "value": 1.0}
    obs = spark.read.option("header", True).csv(f"{scratch}/observations")
    assert obs.where("day = 20260324").count() == 2
    rejects = spark.read.option("header", True).csv(f"{scratch}/rejects").collect()
    # a rejected item keeps its response's status and its position; a rejected request has no position
    assert sorted((r.kind, r.status, r.pos) for r in rejects) == [("observations", "200", "1"),
                                                                  ("observations", "200", "1"),
                                                                  ("office", "503", None)]


def test_ingest_run_keeps_old_landing_when_entity_is_empty(spark, scratch):
    responses = _bodies(spark, _run_rows())
    ingest_run(spark, responses, _runs(spark), 2026032401, scratch)
    before = spark.read.option("header", True).csv(f"{scratch}/counties").count()
    no_counties = responses.where("kind <> 'county'")
    ingest_run(spark, no_counties, _runs(spark), 2026032401, scratch)
    assert spark.read.option("header", True).csv(f"{scratch}/counties").count() == before == 1


def test_repeated_run_without_rejects_leaves_none_of_the_first(spark, scratch):
    responses = _bodies(spark, _run_rows())
    ingest_run(spark, responses, _runs(spark), 2026032401, scratch)
    ingest_run(spark, responses.where("kind IN ('stations', 'county')"), _runs(spark), 2026032401, scratch)
    assert spark.read.option("header", True).csv(f"{scratch}/rejects").count() == 0


def test_ingest_run_fails_without_station_ids(spark, scratch):
    responses = _bodies(spark, [r for r in _run_rows() if r[2] != "stations"])
    with pytest.raises(ValueError, match="no station ids"):
        ingest_run(spark, responses, _runs(spark), 2026032401, scratch)


def test_entity_counts_cover_all_entities(spark, scratch):
    staged = stage_items(_bodies(spark, _run_rows()[:1]), f"{scratch}/staged")
    assert {r.entity for r in entity_counts(staged).collect()} == {"station", "county", "office", "observation"}


def test_fetch_retries_server_errors_then_succeeds(spark):
    answers = "array<struct<status:int,reason:string,body:string>>"
    rows = [("https://h/a", [(500, "Error", "{}"), (200, "OK", '{"ok": 1}')]),
            ("https://h/b", [(404, "Not Found", "{}")]),
            ("https://h/c", [(503, "Busy", "{}"), (503, "Busy", "{}"), (503, "Busy", "{}"), (200, "OK", "{}")]),
            ("https://h/d", [])]
    reqs = spark.createDataFrame(rows, f"url string, recorded {answers}")
    out = {r.url: r for r in fetch(reqs, RecordedTransport(), parallelism=2, retries=2).collect()}
    assert (out["https://h/a"].status, out["https://h/a"].attempts) == (200, 2)
    assert (out["https://h/b"].status, out["https://h/b"].attempts) == (404, 1)
    assert (out["https://h/c"].status, out["https://h/c"].attempts) == (503, 3)
    assert out["https://h/d"].status is None and "ConnectionError" in out["https://h/d"].error


def test_observation_requests_accept_string_list_or_frame(spark):
    import datetime as dt

    from stationlake.operators.crawl import observation_requests

    run_ts = dt.datetime(2026, 3, 25, 0, 30, tzinfo=dt.timezone.utc)
    one = observation_requests(spark, "S0001", run_ts, 100).collect()
    assert len(one) == 1 and one[0].url == ("https://wxapi.example.test/stations/S0001/observations?"
                                            "start=2026-03-24T00%3A00%3A00Z&end=2026-03-24T23%3A59%3A59Z&limit=100")
    assert observation_requests(spark, ["S1", "S2", "S1", None], run_ts, 5).count() == 2
    frame = spark.createDataFrame([("S9",)], "id string")
    assert observation_requests(spark, frame, run_ts, 5).first().request_key == "S9"
    with pytest.raises(ValueError):
        observation_requests(spark, [], run_ts, 5)


def test_processing_twice_adds_nothing(spark, sf001):
    from stationlake.plans.curation import seed_table, process_landing
    from stationlake.session import new_path

    def t(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    landings = {"station": t("station_landing"), "county": t("county_landing"), "office": t("office_landing"),
                "observation": t("observation_landing")}
    names = {"observation": seed_table(spark, t("observation_curated"), "observation")}
    for entity in ("station", "county", "office"):
        names[entity] = f"{entity}_{new_path(spark, entity).rsplit('-', 1)[-1]}"
    paths = {e: new_path(spark, e) for e in ("station", "county", "office")}
    first = process_landing(spark, landings, names, paths)
    second = process_landing(spark, landings, names, paths)
    assert first == second and first["observation"] > t("observation_curated").count()
    with pytest.raises(ValueError, match="lacks column"):
        process_landing(spark, dict(landings, county=t("county_landing").drop("forecastOffice")), names, paths)


def test_daily_flow_from_responses_to_tables(spark, scratch):
    from stationlake.plans.curation import process_landing_folders

    responses = _bodies(spark, _run_rows())
    ingest_run(spark, responses, _runs(spark), 2026032401, f"{scratch}/landing")
    names = {e: f"{e}_{scratch.rsplit('-', 1)[-1]}" for e in ("station", "county", "office", "observation")}
    paths = {e: f"{scratch}/tables/{e}" for e in names}
    counts = process_landing_folders(spark, f"{scratch}/landing", names, paths)
    # no office landed (503), so no office table; both observation records are one reading
    assert counts == {"station": 1, "county": 1, "office": 0, "observation": 1}
    again = process_landing_folders(spark, f"{scratch}/landing", names, paths)
    assert again == counts
    obs = spark.table(names["observation"]).first()
    assert obs.stationId == "S0001" and obs.tempInDegC is None


def test_processing_fails_on_a_header_lacking_a_needed_column(spark, scratch):
    from stationlake.operators.sinks import land_snapshot
    from stationlake.plans.curation import process_landing_folders

    # Made-up county landing without its forecastOffice column.
    land_snapshot(spark.createDataFrame([("CAC001", "Coral", "CA", "2026-02-01 00:30:00")],
                                        "id string, name string, state string, ingestionDatetime string"),
                  f"{scratch}/landing/counties")
    names = {e: f"{e}_{scratch.rsplit('-', 1)[-1]}" for e in ("station", "county", "office", "observation")}
    with pytest.raises(Exception, match="landed header does not match"):
        process_landing_folders(spark, f"{scratch}/landing", names)


def test_replayed_fetch_uses_at_most_the_attempts_it_can_make(spark, scratch):
    import datetime as dt

    from stationlake.plans.crawl import fetch_api_responses

    t0 = dt.datetime(2026, 3, 25, 1, 0, tzinfo=dt.timezone.utc)
    # Made-up recorded responses: key A failed four times before succeeding; key B succeeded at once.
    rows = [(i, 2026032401, "county", "A", "https://h/zones/county/A", 503, "Busy", "{}", t0 + dt.timedelta(minutes=i))
            for i in range(4)]
    rows += [(4, 2026032401, "county", "A", "https://h/zones/county/A", 200, "OK", "{}", t0 + dt.timedelta(minutes=9)),
             (5, 2026032401, "county", "B", "https://h/zones/county/B", 200, "OK", "{}", t0)]
    cols = ("response_id bigint, run_id bigint, kind string, request_key string, url string, status int, "
            "reason string, body string, fetched_at timestamp")
    spark.createDataFrame(rows, cols).write.parquet(f"{scratch}/api_responses.parquet")
    out = {r.request_key: (r.status, r.attempts) for r in fetch_api_responses(spark, scratch, retries=2).collect()}
    assert out == {"A": (503, 3), "B": (200, 1)}
    out = {r.request_key: (r.status, r.attempts) for r in fetch_api_responses(spark, scratch, retries=4).collect()}
    assert out == {"A": (200, 5), "B": (200, 1)}
