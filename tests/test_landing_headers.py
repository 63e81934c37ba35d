"""Headers of landed files: extra, blank and very many columns, and days with different ones. All rows are made up."""

import os

import pytest

from stationlake.sources.http import RecordedTransport, fetch
from stationlake.sources.landing import read_landing


def _land(folder, text):
    path = os.path.join(folder, "rows")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write(text)
    return path


def test_extra_column_fails_unless_allowed(spark, scratch):
    path = _land(scratch, "id,name,extra\n1,Ann,x\n")
    with pytest.raises(Exception, match="header does not match"):
        read_landing(spark, path, ["id", "name"]).collect()
    assert [tuple(r) for r in read_landing(spark, path, ["id", "name"], allow_extra=True).collect()] == [("1", "Ann")]


def test_blank_header_name_keeps_its_place(spark, scratch):
    path = _land(scratch, "id,,name\n1,x,Ann\n")
    assert [tuple(r) for r in read_landing(spark, path, ["id", "name"], allow_extra=True).collect()] == [("1", "Ann")]


def test_wide_file_is_read_to_its_last_column(spark, scratch):
    names = [f"c{i}" for i in range(71)]
    path = _land(scratch, ",".join(names) + "\n" + ",".join(map(str, range(71))) + "\n")
    assert read_landing(spark, path, ["c70", "c0"], allow_extra=True).first() == ("70", "0")


def test_requests_with_one_url_get_their_own_answers(spark):
    rows = [(1, "u", [(500, "no", "a"), (200, "ok", "b")]), (2, "u", [(200, "ok", "c")])]
    requests = spark.createDataFrame(rows, "key int, url string, recorded array<struct<status int, reason string, body string>>")
    found = fetch(requests.coalesce(1), RecordedTransport(), retries=2).collect()
    assert {r.key: (r.body, r.attempts) for r in found} == {1: ("b", 2), 2: ("c", 1)}


def test_rows_are_read_once(spark, scratch):
    path = _land(scratch, "id,name\n1,Ann\n")
    plan = read_landing(spark, path, ["name", "id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "FileScan text" not in plan and "Join" not in plan
