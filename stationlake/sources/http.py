"""Fetching JSON over HTTP as a Spark job: one GET per request row, spread over executors.

Requests are rows; ``fetch`` repartitions them so that the number of partitions
caps the concurrent requests, and each task sends its rows' GETs with a timeout
and a bounded number of retries (on connection errors and 5xx answers). The
transport is pluggable so crawls can be replayed from recorded responses.

Fetching has side effects: write the result to storage once (``persist_responses``)
and derive everything else from that copy, so retries of later stages never
repeat requests.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from stationlake.session import ship_package

RESPONSE_SCHEMA = "status int, reason string, body string, attempts int, error string"
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


class UrlTransport:
    """Live transport: a GET with a timeout through the standard library."""

    def __init__(self, timeout: float = 30.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = headers or {"Accept": "application/geo+json"}

    def get(self, url: str, row: dict, attempt: int = 1) -> tuple[int, str, str]:
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.reason, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, str(err.reason), err.read().decode("utf-8", "replace")


class RecordedTransport:
    """Replays answers recorded for each request, one per attempt.

    The request row carries ``recorded``: a list of (status, reason, body) in the
    order they were answered. Attempt i gets answer i; attempts beyond the list
    repeat the last answer. Used to replay a crawl and to test retries offline.
    """

    def __init__(self, column: str = "recorded"):
        self.column = column

    def get(self, url: str, row: dict, attempt: int = 1) -> tuple[int, str, str]:
        answers = row.get(self.column)
        if answers is None or len(answers) == 0:
            raise ConnectionError(f"no recorded answer for {url}")
        answer = answers[min(attempt, len(answers)) - 1]
        if isinstance(answer, dict):
            return answer["status"], answer["reason"], answer["body"]
        return tuple(answer)


def _send(transport, url: str, row: dict, retries: int, backoff: float):
    error = None
    for attempt in range(1, retries + 2):
        try:
            status, reason, body = transport.get(url, row, attempt)
        except Exception as exc:  # network error: retry, then report
            error = f"{type(exc).__name__}: {exc}"
            status, reason, body = None, None, None
        else:
            error = None
            if status not in RETRY_STATUSES:
                return status, reason, body, attempt, None
        if attempt <= retries and backoff:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return status, reason, body, retries + 1, error


def fetch(requests: DataFrame, transport, parallelism: int | None = None, retries: int = 2,
          backoff: float = 0.0, url: str = "url") -> DataFrame:
    """Send one GET per row of ``requests``; returns its plain columns plus status, reason,
    body, attempts and error. Nested request columns (such as recorded answers) reach the
    transport but are not returned.

    ``parallelism`` is the number of partitions, i.e. the cap on concurrent requests.
    """
    fields = [f for f in requests.schema.fields
              if f.dataType.typeName() not in ("array", "struct", "map")]
    keep = [f.name for f in fields]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", " + RESPONSE_SCHEMA
    ship_package(requests.sparkSession)
    source = requests.repartition(parallelism) if parallelism else requests

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [_send(transport, rec[url], rec, retries, backoff) for rec in batch.to_dict("records")]
            answer = pd.DataFrame(results, columns=["status", "reason", "body", "attempts", "error"])
            answer["status"] = answer["status"].astype("Int32")
            answer["attempts"] = answer["attempts"].astype("int32")
            yield pd.concat([batch[keep].reset_index(drop=True), answer], axis=1)

    return source.mapInPandas(run, out_schema)


def persist_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and read them back, so requests are never repeated."""
    responses.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.schema(responses.schema).parquet(path)
