"""Coded report text, decoded from lines made up for the test."""

import pytest

from stationlake.operators.reports import decode_reports

CASES = [
    ("KABC 011253Z 21015G25KT 10SM 05/M02 A2992 RMK 33005KT 11/11 A3000", (210, 15, 5, -2, 29.92)),
    ("KABC 011253Z VRB03KT M/\n12/10 A3010", (None, 3, None, None, 30.10)),
    ("KABC 11/11 011253Z / /M01 a2992", (None, None, None, -1, None)),
    ("KABC 011253Z RMK 05/05", (None,) * 5),
    ("RMK 011253Z 000100KT 5/5", (0, 100, 5, 5, None)),
    ("no time 21015KT", (None,) * 5),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_groups_between_time_and_remarks(spark, text, expected):
    rows = spark.createDataFrame([("2026-03-01T12:53:00+00:00", "https://x.test/stations/KABC", t)
                                  for t in (text, None, " \n")], "timestamp string, station string, rawMessage string")
    (row,) = decode_reports(rows).collect()
    assert row.stationId == "KABC" and tuple(row)[2:] == expected
