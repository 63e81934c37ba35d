"""Crawl operators: typed records out of API responses, request building and run bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cells import MEASUREMENT, QUANTITY, finite
from stationlake.functions.times import DAY_LABEL, REQUEST_BOUND, STAMP, parse_iso_utc, previous_day_bounds
from stationlake.functions.urls import API_HOST, last_segment, request_url, url_id
from stationlake.operators.records import ok_responses, rejected_responses, response_items, unwrap

# Response kind -> landed entity.
ENTITY_OF_KIND = {"stations": "station", "county": "county", "office": "office", "observations": "observation"}

# Nested fields of an observation record and their schemas.
OBSERVATION_NESTED = {"elevation": QUANTITY, "temperature": MEASUREMENT, "windSpeed": MEASUREMENT,
                      "relativeHumidity": MEASUREMENT}


def items_of_kind(responses: DataFrame, kind: str, unwrapped_only: bool = False) -> DataFrame:
    """Kept items of the status-200 responses of one kind."""
    items = unwrap(ok_responses(responses.where(F.col("kind") == kind)))
    if unwrapped_only:
        items = items.where("unwrapped")
    return items


def station_records(responses: DataFrame) -> DataFrame:
    items = items_of_kind(responses, "stations")
    rec = F.from_json("item", "stationIdentifier string, name string, county string, elevation struct<value: double>")
    return items.select("response_id", F.col("pos").cast("int").alias("pos"), rec.alias("r")).select(
        "response_id", "pos", "r.stationIdentifier", "r.name", "r.county",
        finite(F.col("r.elevation.value")).alias("elevation"))


def county_records(responses: DataFrame) -> DataFrame:
    items = items_of_kind(responses, "county")
    return items.select("response_id", F.json_tuple("item", "id", "name", "state", "forecastOffice")
                        .alias("id", "name", "state", "forecastOffice"))


def office_records(responses: DataFrame) -> DataFrame:
    items = items_of_kind(responses, "office")
    return items.select("response_id", F.json_tuple("item", "id", "name", "address").alias("id", "name", "address"))


def observation_records(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Typed readings of observation property records, stamped with the run's time (whole seconds)."""
    items = items_of_kind(responses, "observations", unwrapped_only=True)
    schema = "station string, timestamp string, " + ", ".join(
        f"{k} struct<{s.replace(' string', ': string').replace(' double', ': double')}>"
        for k, s in OBSERVATION_NESTED.items())
    rec = items.select("response_id", "run_id", F.col("pos").cast("int").alias("pos"),
                       F.from_json("item", schema).alias("r"))
    stamped = rec.join(runs.select("run_id", F.date_trunc("second", "run_ts").alias("ingestionDatetime")),
                       "run_id", "left")
    return stamped.select(
        "response_id", "pos", last_segment("r.station").alias("stationId"),
        parse_iso_utc("r.timestamp").alias("observationTime"),
        finite(F.col("r.elevation.value")).alias("elevationInMeter"),
        finite(F.col("r.temperature.value")).alias("tempInDegC"),
        finite(F.col("r.windSpeed.value")).alias("windSpeedInKmpH"),
        finite(F.col("r.relativeHumidity.value")).alias("relHumidityInPct"),
        "ingestionDatetime")


def encoded_observation_cells(responses: DataFrame) -> DataFrame:
    """Observation records flattened for landing: each nested value as its own JSON text,
    fields, null fields and key order as the record holds them (an absent object gives null)."""
    items = items_of_kind(responses, "observations", unwrapped_only=True)
    names = ["station", "timestamp", *OBSERVATION_NESTED]
    return items.select("response_id", F.col("pos").cast("int").alias("pos"),
                        F.json_tuple("item", *names).alias(*names))


def rejects(responses: DataFrame) -> DataFrame:
    return rejected_responses(responses).select("response_id", "run_id", "kind", "request_key", "status", "reason")


def kept_item_count(body: Column) -> Column:
    """Items a response yields after unwrapping, counted with array functions (no explode)."""
    items = response_items(body)
    first_props = F.get_json_object(F.get(items, 0), "$.properties")
    unwrapped = F.coalesce(F.size(F.json_object_keys(first_props)) > 0, F.lit(False))
    with_props = F.array_size(F.filter(items, lambda x: F.json_object_keys(
        F.get_json_object(x, "$.properties")).isNotNull()))
    return F.coalesce(F.when(unwrapped, with_props).otherwise(F.array_size(items)), F.lit(0))


def run_health(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per crawl run: requests, failures, records, empty observation collections and run time."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    n_items = F.coalesce(F.array_size(response_items(F.col("body"))), F.lit(0))
    per_response = responses.select(
        "run_id", ok.alias("_ok"), F.when(ok, kept_item_count(F.col("body"))).otherwise(0).alias("_records"),
        (ok & (F.col("kind") == "observations") & (n_items == 0)).alias("_empty"))
    per_run = per_response.groupBy("run_id").agg(
        F.count("*").alias("requests"), F.count(F.when(~F.col("_ok"), 1)).alias("failed"),
        F.sum("_records").cast("bigint").alias("records"), F.count(F.when(F.col("_empty"), 1)).alias("empty"))
    duration = (F.unix_seconds("finished_at") - F.unix_seconds("started_at")).cast("bigint")
    return (runs.select("run_id", "status", duration.alias("duration_s"))
            .join(per_run, "run_id", "left")
            .select("run_id", "status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("requests", "failed", "records", "empty")], "duration_s"))


def station_list_urls(runs: DataFrame, host: str = API_HOST) -> DataFrame:
    """The station-list request of each run: one ``state`` per comma piece (as written), then ``limit``."""
    return runs.select("run_id", request_url(F.lit(host), F.lit("stations"),
                                             [("limit", F.col("station_limit"))],
                                             repeated=("state", F.split("states", ","))).alias("url"))


def observation_request_url(station_id, start, end, limit, host: str = API_HOST) -> Column:
    """``stations/{id}/observations?start=..&end=..&limit=..`` for one station and day window."""
    return request_url(F.lit(host), F.concat(F.lit("stations/"), station_id, F.lit("/observations")),
                       [("start", F.date_format(start, REQUEST_BOUND)), ("end", F.date_format(end, REQUEST_BOUND)),
                        ("limit", limit)])


def day_windows(runs: DataFrame) -> DataFrame:
    """Per run: the previous UTC day's request bounds, its file label and the ingestion stamp."""
    start, end = previous_day_bounds(F.col("run_ts"))
    return runs.select("run_id", start.alias("start"), end.alias("end"),
                       F.date_format(start, REQUEST_BOUND).alias("start_text"),
                       F.date_format(end, REQUEST_BOUND).alias("end_text"),
                       F.date_format(start, DAY_LABEL).alias("day_label"),
                       F.date_format("run_ts", STAMP).alias("stamp"))


def never_succeeded(responses: DataFrame) -> DataFrame:
    """Requests (per target day, kind and key) with no status-200 answer across all runs of the day.

    One mergeable aggregation: attempts, whether any answer was 200, and the
    latest answer by fetch time (ties: highest response id).
    """
    day = (F.col("run_id") / 100).cast("bigint").cast("string")
    latest = F.max(F.struct("fetched_at", "response_id", "status", "run_id"))
    grouped = (responses.groupBy(day.alias("target_day"), "kind", "request_key")
               .agg(F.count("*").alias("attempts"), F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("_ok"),
                    latest.alias("_last")))
    return grouped.where(~F.col("_ok")).select(
        "target_day", "kind", "request_key", "attempts", F.col("_last.status").alias("last_status"),
        F.col("_last.run_id").alias("last_run_id"))


def station_id_frame(spark, station_ids) -> DataFrame:
    """Station ids as a one-column frame (``stationId``) from a string, a list or a DataFrame.

    A single string is one id, not a sequence of characters. Null and empty ids are dropped
    and repeats collapsed. Fails when no id is left: there is nothing to fetch.
    """
    if isinstance(station_ids, DataFrame):
        frame = station_ids.select(F.col(station_ids.columns[0]).cast("string").alias("stationId"))
    else:
        ids = [station_ids] if isinstance(station_ids, str) else list(station_ids)
        frame = spark.createDataFrame([(i,) for i in ids], "stationId string")
    frame = frame.where(F.col("stationId") != "").distinct()
    if frame.isEmpty():
        raise ValueError("no station ids to fetch observations for")
    return frame


def observation_requests(spark, station_ids, run_ts, limit: int, host: str = API_HOST) -> DataFrame:
    """One observation request per station for the UTC day before ``run_ts``."""
    start, end = previous_day_bounds(F.lit(run_ts))
    return station_id_frame(spark, station_ids).select(
        F.lit("observations").alias("kind"), F.col("stationId").alias("request_key"),
        observation_request_url(F.col("stationId"), start, end, F.lit(limit), host).alias("url"))


def station_list_requests(runs: DataFrame, host: str = API_HOST) -> DataFrame:
    """The station-list request of each run; its key is the query string."""
    return station_list_urls(runs, host).select(
        F.lit("stations").alias("kind"), F.substring_index("url", "?", -1).alias("request_key"), "url")


def linked_requests(links: DataFrame, column: str, kind: str, endpoint: str, width: int, host: str = API_HOST,
                    id_mode: str = "segment") -> DataFrame:
    """One ``endpoint/{id}`` request per distinct id that the links in ``column`` end with; null and empty links ask nothing.

    ``id_mode`` is that of ``url_id``: the last path segment or the last ``width`` characters.
    """
    ids = links.select(url_id(column, width, id_mode).alias("request_key")).where(F.col("request_key") != "").distinct()
    return ids.select(F.lit(kind).alias("kind"), "request_key",
                      request_url(F.lit(host), F.concat(F.lit(f"{endpoint}/"), "request_key")).alias("url"))


def county_requests(stations: DataFrame, host: str = API_HOST, id_mode: str = "segment") -> DataFrame:
    """One request per county that a station record links to."""
    return linked_requests(stations, "county", "county", "zones/county", 6, host, id_mode)


def office_requests(counties: DataFrame, host: str = API_HOST, id_mode: str = "segment") -> DataFrame:
    """One request per forecast office that a county record links to."""
    return linked_requests(counties, "forecastOffice", "office", "offices", 3, host, id_mode)


def request_report(responses: DataFrame) -> DataFrame:
    """Per request: its URL without the query, the answer's status and how many records it held (0 unless 200)."""
    records = F.when(F.col("status") == 200, kept_item_count(F.col("body"))).otherwise(0)
    return responses.select("kind", F.substring_index("url", "?", 1).alias("url"), F.col("status").cast("int").alias("status"),
                            records.cast("bigint").alias("records"))
