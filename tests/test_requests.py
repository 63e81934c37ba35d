"""Request URLs and day windows built from crawl run rows."""

import datetime as dt

from stationlake.operators.crawl import day_windows, station_list_urls

UTC = dt.timezone.utc


def test_station_list_url_keeps_pieces_as_written(spark):
    # Made-up crawl runs with untidy state lists.
    runs = spark.createDataFrame([(1, " ca,AZ ", 5), (2, "N&V", 10), (3, "CA", 50)],
                                 "run_id bigint, states string, station_limit int")
    got = {r.run_id: r.url for r in station_list_urls(runs).collect()}
    assert got[1] == "https://wxapi.example.test/stations?state=%20ca&state=AZ%20&limit=5"
    assert got[2] == "https://wxapi.example.test/stations?state=N%26V&limit=10"
    assert got[3] == "https://wxapi.example.test/stations?state=CA&limit=50"


def test_previous_day_window_edges(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2026, 3, 1, 0, 30, 41, 500000, tzinfo=UTC)),
                                  (2, dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=UTC)),
                                  (3, dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=UTC))],
                                 "run_id bigint, run_ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.run_id: r for r in day_windows(runs).collect()}
    assert (got[1].start_text, got[1].end_text, got[1].day_label, got[1].stamp) == (
        "2026-02-28T00:00:00Z", "2026-02-28T23:59:59Z", "20260228", "2026-03-01 00:30:41")
    assert got[2].day_label == "20260228"
    assert (got[3].start_text, got[3].day_label) == ("2025-12-31T00:00:00Z", "20251231")
    assert (got[1].end - got[1].start) == dt.timedelta(hours=23, minutes=59, seconds=59)
