"""Crawl jobs: replaying and landing API responses, and crawl bookkeeping."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.urls import API_HOST
from stationlake.operators import crawl, ingest
from stationlake.operators.fields import response_fields
from stationlake.operators.records import align, ok_responses, stamp, unwrap
from stationlake.operators.sinks import land_days
from stationlake.plans.common import table, tables
from stationlake.session import new_path
from stationlake.sources.http import RecordedTransport, fetch, persist_responses

LANDING_FOLDERS = {"stations": "stations", "county": "counties", "office": "offices", "observations": "observations"}


def unwrap_response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each successful response, with the properties rule applied."""
    items = unwrap(ok_responses(table(spark, data_dir, "api_responses")))
    return items.select("response_id", F.col("pos").cast("int").alias("pos"), "item", "unwrapped")


def track_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that each kind of record carries, with their JSON types and the runs that had them."""
    items = unwrap(ok_responses(table(spark, data_dir, "api_responses")))
    return response_fields(items.select("kind", "run_id", "item"))


def reject_non_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request whose response was not status 200, with its reason."""
    return crawl.rejects(table(spark, data_dir, "api_responses"))


def source_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records of the station-list responses."""
    return crawl.station_records(table(spark, data_dir, "api_responses"))


def source_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """County records of the county responses."""
    return crawl.county_records(table(spark, data_dir, "api_responses"))


def source_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office records of the office responses, address kept as JSON text."""
    return crawl.office_records(table(spark, data_dir, "api_responses"))


def source_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation readings stamped with the fetching run's time.

    Fails when no station ids were requested, as a crawl with no stations has
    nothing to fetch observations for.
    """
    responses, runs = tables(spark, data_dir, "api_responses", "crawl_runs")
    station_ids = responses.where(F.col("kind") == "observations").select("request_key")
    if station_ids.isEmpty():
        raise ValueError("no station ids to fetch observations for")
    return crawl.observation_records(responses, runs)


def encode_nested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation records flattened for landing, nested values as JSON text."""
    return crawl.encoded_observation_cells(table(spark, data_dir, "api_responses"))


def crawl_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: requests, failures, records fetched, empty collections and run time."""
    runs, responses = tables(spark, data_dir, "crawl_runs", "api_responses")
    return crawl.run_health(runs, responses)


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-list request URL of each crawl run."""
    return crawl.station_list_urls(table(spark, data_dir, "crawl_runs"))


def previous_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, the previous UTC day's request bounds, file label and ingestion stamp."""
    return crawl.day_windows(table(spark, data_dir, "crawl_runs"))


def retry_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of each target day that never succeeded, for a restart to fetch again."""
    return crawl.never_succeeded(table(spark, data_dir, "api_responses"))


def union_station_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records of the API responses and of the station landing combined by column name."""
    responses, landing = tables(spark, data_dir, "api_responses", "station_landing")
    landed = landing.select(F.lit("landing").alias("source"), "stationIdentifier", "name", "county",
                            F.col("elevation").alias("elevation_cell"))
    api = crawl.station_records(responses).select(F.lit("api").alias("source"), "stationIdentifier", "name",
                                                  "county", "response_id")
    return landed.unionByName(api, allowMissingColumns=True).select(
        "source", "stationIdentifier", "name", "county", "elevation_cell", "response_id")


def ingest_run(spark: SparkSession, responses: DataFrame, runs: DataFrame, run_id: int, root: str) -> DataFrame:
    """Land one crawl run's responses under ``root`` and return per-entity record and reject counts.

    Station, county and office snapshots replace their folders; observations
    replace only the run's target day partition. Rejected requests and items are
    written with status and reason. An entity with no records keeps its old
    landing. Fails when the run yields no station ids.
    """
    run = runs.where(F.col("run_id") == run_id).select("run_ts", "target_day").first()
    if run is None:
        raise ValueError(f"unknown crawl run {run_id}")
    staged = ingest.stage_items(responses.where(F.col("run_id") == run_id), new_path(spark, "staged-items"))
    headers = ingest.first_keys_by_kind(staged)
    if "stations" not in headers:
        raise ValueError(f"crawl run {run_id} has no station ids")
    for kind, folder in LANDING_FOLDERS.items():
        day = run["target_day"] if kind == "observations" else None
        ingest.land_entity(staged, kind, f"{root}/{folder}", run["run_ts"], day, headers.get(kind, []))
    ingest.write_rejects(staged, f"{root}/rejects", run_id)
    return ingest.entity_counts(staged)


def ingest_daily_crawl(spark: SparkSession, data_dir: str, run_id: int = 2026032501) -> DataFrame:
    """Replay one crawl run's responses into a fresh landing zone; counts per entity."""
    responses, runs = tables(spark, data_dir, "api_responses", "crawl_runs")
    return ingest_run(spark, responses, runs, run_id, new_path(spark, "landing"))


def backfill_days(spark: SparkSession, responses: DataFrame, runs: DataFrame, root: str,
                  first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Re-land observation days from the latest successful run of each day, one partition per day.

    Each backfilled day's partition is replaced, stamped with its run's own time;
    days without a successful run are reported with no run and no records.
    """
    in_range = runs
    if first_day:
        in_range = in_range.where(F.col("target_day") >= first_day)
    if last_day:
        in_range = in_range.where(F.col("target_day") <= last_day)
    chosen = (in_range.where(F.col("status") == "success").groupBy("target_day")
              .agg(F.max(F.struct("run_ts", "run_id")).alias("_c"))
              .select("target_day", F.col("_c.run_id").alias("run_id"), F.col("_c.run_ts").alias("run_ts")))
    picked = responses.join(chosen.select("run_id"), "run_id", "left_semi").where(F.col("kind") == "observations")
    staged = ingest.stage_items(picked, new_path(spark, "staged-backfill"))
    records = (ingest.entity_records(staged, "observations")
               .join(chosen.select("run_id", "run_ts", "target_day"), "run_id"))
    # Each day has the columns of its own run's first record; days with the same header land together.
    days: dict[tuple, list[str]] = {}
    firsts = (records.where(F.col("record").isNotNull()).groupBy("target_day")
              .agg(F.min_by(F.json_object_keys("record"), F.struct("response_id", "pos")).alias("keys")))
    for row in firsts.collect():  # one short row per day
        days.setdefault(tuple(row["keys"] or ()), []).append(row["target_day"])
    for cols, same in days.items():
        if cols:
            part = records.where(F.col("target_day").isin(same))
            rows = stamp(align(part, list(cols), keep=["run_ts", "target_day"]), F.col("run_ts"))
            land_days(rows.drop("run_ts").withColumnRenamed("target_day", "day"), f"{root}/observations")
    counts = records.groupBy("target_day").agg(F.count("*").alias("records"))
    return (in_range.select("target_day").distinct()
            .join(chosen.select("target_day", "run_id"), "target_day", "left")
            .join(counts, "target_day", "left")
            .select("target_day", "run_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def backfill_observation_days(spark: SparkSession, data_dir: str, first_day: str | None = None,
                              last_day: str | None = None) -> DataFrame:
    """Re-land a range of past observation days (default: every day the runs cover)."""
    responses, runs = tables(spark, data_dir, "api_responses", "crawl_runs")
    return backfill_days(spark, responses, runs, new_path(spark, "backfill"), first_day, last_day)


def recorded_answers(responses: DataFrame, key: list, retries: int) -> DataFrame:
    """Per request (``key`` columns), its recorded answers in fetch order as ``recorded``.

    A request is sent at most retries + 1 times, so only its first retries + 1 answers can be
    replayed; keeping those bounds what each request carries, however often it was fetched.
    """
    keyed = responses.select(*key, "fetched_at", "response_id", "status", "reason", "body")
    names = keyed.columns[:len(key)]
    order = Window.partitionBy(*names).orderBy("fetched_at", "response_id")
    first_answers = keyed.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= retries + 1)
    answer = F.struct(F.col("status"), F.col("reason"), F.col("body"))
    return (first_answers.groupBy(*names)
            .agg(F.sort_array(F.collect_list(F.struct("_n", answer.alias("a")))).alias("_answers"))
            .select(*names, F.transform("_answers", lambda x: x["a"]).alias("recorded")))


def fetch_api_responses(spark: SparkSession, data_dir: str, retries: int = 2, parallelism: int | None = None) -> DataFrame:
    """Replay every recorded request through the executor-side fetcher with bounded retries.

    Requests are the distinct (target day, kind, key, url) of the recorded
    responses; each carries its recorded answers in fetch order, so a key that
    failed with a 5xx and later succeeded is retried and ends with its success.
    """
    key = [(F.col("run_id") / 100).cast("bigint").alias("target_day"), "kind", "request_key", "url"]
    requests = recorded_answers(table(spark, data_dir, "api_responses"), key, retries)
    fetched = fetch(requests, RecordedTransport("recorded"), parallelism=parallelism, retries=retries)
    return fetched.select("target_day", "kind", "request_key", "url", "status", "reason", "body", "attempts", "error")


def request_day(spark: SparkSession, run: Row, send: Callable[[DataFrame], DataFrame], host: str = API_HOST,
                id_mode: str = "segment") -> DataFrame:
    """The answers to all requests of one run (run_id, run_ts, states, station_limit, obs_limit), stored step by step.

    Each step asks for what the answers before it link to. Fails when no station is found.
    """
    steps = []

    def answers(requests: DataFrame) -> DataFrame:
        # Ids follow the stored order within a step, and steps take separate ranges.
        response_id = F.monotonically_increasing_id() + F.lit(len(steps) << 60)
        sent = send(requests).select(response_id.alias("response_id"), F.lit(run.run_id).cast("long").alias("run_id"),
                                     "kind", "request_key", "url", "status", "reason", "body")
        steps.append(persist_responses(sent, new_path(spark, "responses")))
        return steps[-1]

    stations = crawl.station_records(answers(crawl.station_list_requests(_run_frame(spark, run), host)))
    observations = crawl.observation_requests(spark, stations.select("stationIdentifier"), run.run_ts, run.obs_limit, host)
    counties = crawl.county_records(answers(crawl.county_requests(stations, host, id_mode)))
    answers(crawl.office_requests(counties, host, id_mode))
    answers(observations)
    return reduce(DataFrame.unionByName, steps)


def _run_frame(spark: SparkSession, run: Row) -> DataFrame:
    return spark.createDataFrame([(run.run_id, run.run_ts, run.states, run.station_limit)],
                                 "run_id long, run_ts timestamp, states string, station_limit int")


def land_day(spark: SparkSession, run: Row, responses: DataFrame, root: str) -> DataFrame:
    """Land the answers of ``request_day``, observations as the UTC day before ``run_ts``; counts as in ``ingest_run``."""
    runs = _run_frame(spark, run)
    runs = runs.join(crawl.day_windows(runs).select("run_id", F.col("day_label").alias("target_day")), "run_id")
    return ingest_run(spark, responses, runs, run.run_id, root)


def crawl_day(spark: SparkSession, run_id: int, run_ts: datetime, states: str, station_limit: int,
              observation_limit: int, send: Callable[[DataFrame], DataFrame], root: str,
              host: str = API_HOST) -> DataFrame:
    """Crawl the API for one run and land all four entities under ``root``; counts as in ``ingest_run``.

    Fetches the station list of ``states`` (comma-separated), then the counties that the
    stations link to, the offices that those counties link to, and each station's observations
    of the UTC day before ``run_ts``. A failed request is recorded as a reject and does not stop
    the others; nothing is asked of links that its answer would have held. Fails when no
    station is found.

    ``send`` turns requests (kind, request_key, url) into responses, for example
    ``lambda requests: fetch(requests, UrlTransport(), parallelism=16)``. Each answer is stored
    before anything is derived from it, so no later failure repeats a request.
    """
    run = Row(run_id=run_id, run_ts=run_ts, states=states, station_limit=station_limit, obs_limit=observation_limit)
    return land_day(spark, run, request_day(spark, run, send, host), root)


def find_run(runs: DataFrame, run_id: int) -> Row:
    run = runs.where(F.col("run_id") == run_id).first()
    if run is None:
        raise ValueError(f"unknown crawl run {run_id}")
    return run


def run_dependent_crawl(spark: SparkSession, data_dir: str, run_id: int = 2026032501) -> DataFrame:
    """Crawl a past run again from its station list, land all four entities, and report every request.

    The run's recorded responses stand in for the API. A request is answered by the response with
    the same URL up to its query: the first successful one, else the last. A request without an
    answer has no status. Responses that no request leads to play no part.
    """
    responses, runs = tables(spark, data_dir, "api_responses", "crawl_runs")
    run = find_run(runs, run_id)
    answer, order = F.struct("status", "reason", "body"), F.struct("fetched_at", "response_id")
    known = (responses.where(F.col("run_id") == run_id).groupBy(F.substring_index("url", "?", 1).alias("path"))
             .agg(F.coalesce(F.min_by(answer, F.when(F.col("status") == 200, order)), F.max_by(answer, order)).alias("answer")))

    def send(requests: DataFrame) -> DataFrame:
        path = F.substring_index("url", "?", 1)
        return requests.join(known, path == F.col("path"), "left").select("kind", "request_key", "url", "answer.*")

    answers = request_day(spark, run, send, id_mode="suffix")
    land_day(spark, run, answers, new_path(spark, "landing"))
    return crawl.request_report(answers)


def crawl_recorded_day(spark: SparkSession, data_dir: str, run_id: int = 2026032501, retries: int = 2) -> DataFrame:
    """Crawl one day anew with the answers that a past run received, request by request.

    A request is answered by those with the same URL up to its query, since a run may have been
    recorded with other states or limits than it is listed with. A request that the past run never
    sent has no answer and counts as failed.
    """
    responses, runs = tables(spark, data_dir, "api_responses", "crawl_runs")
    run = find_run(runs, run_id)
    path = F.substring_index("url", "?", 1).alias("path")
    known = recorded_answers(responses.where(F.col("run_id") == run_id), [path], retries)

    def send(requests: DataFrame) -> DataFrame:
        return fetch(requests.select("*", path).join(known, "path", "left"), RecordedTransport(), retries=retries)

    return crawl_day(spark, run_id, run["run_ts"], run["states"], run["station_limit"], run["obs_limit"], send,
                     new_path(spark, "landing"))


# Reference SQL (DuckDB) stating what the crawl bookkeeping jobs return.
REJECT_NON_OK_RESPONSES_SQL = """
SELECT response_id, run_id, kind, request_key, status, reason FROM api_responses WHERE status IS DISTINCT FROM 200"""

BUILD_REQUEST_URLS_SQL = """
SELECT run_id, 'https://wxapi.example.test/stations?state='
       || replace(replace(states, ' ', '%20'), ',', '&state=') || '&limit=' || station_limit AS url
FROM crawl_runs"""

PREVIOUS_DAY_WINDOW_SQL = """
SELECT run_id, s AS start, s + INTERVAL 86399 SECOND AS "end",
       strftime(timezone('UTC', s), '%Y-%m-%dT%H:%M:%SZ') AS start_text,
       strftime(timezone('UTC', s + INTERVAL 86399 SECOND), '%Y-%m-%dT%H:%M:%SZ') AS end_text,
       strftime(timezone('UTC', s), '%Y%m%d') AS day_label,
       strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S') AS stamp
FROM (SELECT *, timezone('UTC', date_trunc('day', timezone('UTC', run_ts)) - INTERVAL 1 DAY) AS s FROM crawl_runs)"""

RETRY_FAILED_REQUESTS_SQL = """
SELECT target_day, kind, request_key, attempts, last_status, last_run_id FROM (
  SELECT CAST(run_id // 100 AS VARCHAR) AS target_day, kind, request_key,
         count(*) OVER g AS attempts,
         count(*) FILTER (WHERE status = 200) OVER g AS ok,
         status AS last_status, run_id AS last_run_id,
         row_number() OVER (PARTITION BY run_id // 100, kind, request_key
                            ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM api_responses
  WINDOW g AS (PARTITION BY run_id // 100, kind, request_key))
WHERE rn = 1 AND ok = 0"""

SOURCE_COUNTIES_SQL = """
SELECT response_id,
       json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.name') AS name,
       json_extract_string(rec, '$.state') AS state, json_extract_string(rec, '$.forecastOffice') AS forecastOffice
FROM (SELECT response_id,
             CASE WHEN json_type(body, '$.properties') = 'OBJECT'
                       AND len(json_keys(json_extract(body, '$.properties'))) > 0
                  THEN json_extract(body, '$.properties') ELSE body::JSON END AS rec
      FROM api_responses WHERE status = 200 AND kind = 'county' AND json_valid(body)
        AND NOT json_exists(body, '$.features'))"""
