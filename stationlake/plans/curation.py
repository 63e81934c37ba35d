"""Curation jobs: landed snapshots -> curated rows, dimensions and the observation table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.urls import last_segment, url_suffix
from stationlake.operators import dimensions, entities, mending
from stationlake.operators.entities import OBSERVATION_COLUMNS, READING_KEY
from stationlake.operators.reports import decode_reports
from stationlake.operators.sinks import load, new_readings_only, replace_table_location
from stationlake.plans.common import (
    sql_iso_ts,
    GEOGRAPHY_SQL,
    LATEST_STATION_SQL,
    PROJECTED_OBSERVATION_SQL,
    projected_observations,
    sql_segment,
    sql_stamp,
    sql_text_field,
    sql_value,
    table,
    tables,
)
from stationlake.session import new_path
from stationlake.sources.catalog import scan_table

log = logging.getLogger("stationlake")


def project_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated station rows: id, name and ingestion time, every landed row kept."""
    return entities.project_station(table(spark, data_dir, "station_landing"))


def project_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated county rows with the forecast office id cut from its URL."""
    return entities.project_county(table(spark, data_dir, "county_landing"))


def project_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated office rows with the address cell split into four columns."""
    return entities.project_office(table(spark, data_dir, "office_landing"))


def project_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated observation rows: station id from the URL, values from nested cells."""
    return projected_observations(spark, data_dir)


def decode_coded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind, temperature, dew point and pressure from each observation's coded report text."""
    return decode_reports(table(spark, data_dir, "observation_landing"))


def station_id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct station URL: the id as last path segment and as the legacy 5-character suffix."""
    obs = table(spark, data_dir, "observation_landing")
    return (obs.select("station").distinct()
            .select("station", last_segment("station").alias("segment_id"),
                    url_suffix("station", 5).alias("suffix_id")))


def scan_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated observation table read back in full with its stored schema."""
    return table(spark, data_dir, "observation_curated")


def latest_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station dimension: one row per station from its most recent snapshot, upserted
    into a station dimension table."""
    path = new_path(spark, "station_dimension")
    name = "station_dimension_" + path.rsplit("-", 1)[-1]
    return dimensions.upsert_station_table(spark, name, table(spark, data_dir, "station_landing"), path)


def station_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing station history with validity intervals."""
    return dimensions.station_versions(table(spark, data_dir, "station_landing"))


def enrich_observations_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with their station's county, state and forecast office."""
    obs, st, co, of = tables(spark, data_dir, "observation_landing", "station_landing",
                             "county_landing", "office_landing")
    geo = dimensions.station_geography(st, co, of)
    projected = entities.project_observation(obs).select("observationTime", "stationId", "tempInDegC")
    return dimensions.enrich_with_geography(projected, geo).select(
        "observationTime", "stationId", "tempInDegC", "county_id", "state", "office_id", "office_name")


def append_new_observations(observations: DataFrame, table_name: str, path: str | None = None) -> bool:
    """Append observations not already in ``table_name`` (equal apart from ingestion time, null-safe).

    Among equal new rows the earliest ingestion is kept. A missing table is created.
    Returns whether rows were written.
    """
    spark = observations.sparkSession
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
        fresh = new_readings_only(observations, spark.table(table_name), READING_KEY,
                                  range_column="observationTime")
    else:
        fresh = new_readings_only(observations, observations.limit(0), READING_KEY)
    # Sorting each written file by time keeps its Parquet statistics narrow, so the time-range
    # filter of later loads skips the row groups they cannot collide with.
    return load(fresh.select(*OBSERVATION_COLUMNS).sortWithinPartitions("observationTime"), table_name,
                "append", path=path)


def seed_table(spark: SparkSession, df: DataFrame, label: str) -> str:
    """Create a fresh catalog table holding ``df`` under the shared folder; returns its name."""
    path = new_path(spark, label)
    name = f"{label}_{path.rsplit('-', 1)[-1]}"
    df.write.mode("errorifexists").option("path", path).saveAsTable(name)
    return name


def append_observations_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table after appending landed observations it does not hold yet."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    target = seed_table(spark, curated, "observation")
    append_new_observations(entities.project_observation(landing), target)
    return scan_table(spark, target)


def repair_curated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table after mending the rows of faulty loads: cut ids, lost values, files loaded twice."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    target = seed_table(spark, curated, "observation")
    mended = mending.mend_observations(spark.table(target), landing, entities.project_observation(landing))
    replace_table_location(spark, target, mended, new_path(spark, "observation"))
    return scan_table(spark, target)


def load_archived_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table after loading the archive, its values converted to the table's units."""
    archive, curated = tables(spark, data_dir, "observation_archive", "observation_curated")
    target = seed_table(spark, curated, "observation")
    for row in mending.dropped_numbers(archive).orderBy(F.desc("numbers")).limit(100).collect():
        log.warning("%s: %d numbers of %s dropped, unit %s", row["source_file"], row["numbers"], row["column"], row["unit"])
    append_new_observations(mending.convert_archive(archive), target)
    return scan_table(spark, target)


def process_landing(spark: SparkSession, landings: dict[str, DataFrame], tables_by_entity: dict[str, str],
                    paths: dict[str, str] | None = None) -> dict[str, int]:
    """Landing zone -> four curated tables.

    Station, county and office tables are replaced by their projections; new
    observation rows are appended without repeating rows already loaded. A
    landing with no rows leaves its table as it was. Rows read per snapshot
    landing are logged from the load itself (``observe``), observation rows from
    the pass that bounds the append, and each table's size after the load. Returns the row count of each table after the load.
    """
    paths = paths or {}
    projections = {"station": entities.project_station, "county": entities.project_county,
                   "office": entities.project_office}
    for entity, landing in landings.items():
        entities.require_columns(landing, entity)
    for entity in ("station", "county", "office"):
        landing = landings[entity]
        if landing.isEmpty():
            log.warning("%s landing is empty; table %s kept", entity, tables_by_entity[entity])
            continue
        seen = Observation(f"{entity}_landing")
        counted = landing.observe(seen, F.count(F.lit(1)).alias("rows"))
        load(projections[entity](counted), tables_by_entity[entity], "overwrite", path=paths.get(entity),
             skip_empty=False)
        log.info("read %s %s landing rows", seen.get.get("rows"), entity)
    append_new_observations(entities.project_observation(landings["observation"]), tables_by_entity["observation"],
                            paths.get("observation"))
    counts = {}
    for entity, name in tables_by_entity.items():
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
            counts[entity] = spark.table(name).count()
        else:
            counts[entity] = 0
        log.info("table %s holds %d rows", name, counts[entity])
    return counts


# Landing folders of each entity, as an ingest run writes them.
LANDING_FOLDERS = {"station": "stations", "county": "counties", "office": "offices", "observation": "observations"}


def process_landing_folders(spark: SparkSession, root: str, tables_by_entity: dict[str, str],
                            paths: dict[str, str] | None = None) -> dict[str, int]:
    """Process a landing zone of CSV folders under ``root`` into the curated tables.

    Each folder is read as text by header name, taking the columns its projection
    needs; a header lacking one of them fails the job, a missing folder reads as
    empty (and its table is kept).
    """
    from stationlake.sources.landing import read_landing

    landings = {}
    for entity, folder in LANDING_FOLDERS.items():
        parts = ["day"] if entity == "observation" else []
        landings[entity] = read_landing(spark, f"{root}/{folder}", entities.REQUIRED_LANDING[entity],
                                        partition_columns=parts, allow_extra=True)
        if parts:
            landings[entity] = landings[entity].drop(*parts)
    return process_landing(spark, landings, tables_by_entity, paths)


def process_landing_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each curated table after processing the landing zone once."""
    st, co, of, obs, curated = tables(spark, data_dir, "station_landing", "county_landing", "office_landing",
                                      "observation_landing", "observation_curated")
    names = {"observation": seed_table(spark, curated, "observation")}
    for entity in ("station", "county", "office"):
        names[entity] = f"{entity}_{new_path(spark, entity).rsplit('-', 1)[-1]}"
    paths = {e: new_path(spark, e) for e in ("station", "county", "office")}
    counts = process_landing(spark, {"station": st, "county": co, "office": of, "observation": obs},
                             names, paths)
    rows = [(e, int(counts[e])) for e in ("station", "county", "office", "observation")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Reference SQL (DuckDB) stating what the curation jobs return.
PROJECT_STATION_SQL = f"""
SELECT stationIdentifier AS id, name, {sql_stamp('ingestionDatetime')} AS ingestionDatetime FROM station_landing"""

PROJECT_COUNTY_SQL = f"""
SELECT id, name, state, right(forecastOffice, 3) AS forecastOfficeId,
       {sql_stamp('ingestionDatetime')} AS ingestionDatetime
FROM county_landing"""

PROJECT_OFFICE_SQL = f"""
SELECT id, name, {sql_text_field('address', 'streetAddress')} AS streetAddress,
       {sql_text_field('address', 'addressLocality')} AS addressLocality,
       {sql_text_field('address', 'addressRegion')} AS addressRegion,
       {sql_text_field('address', 'postalCode')} AS postalCode,
       {sql_stamp('ingestionDatetime')} AS ingestionDatetime
FROM office_landing"""

PROJECT_OBSERVATION_SQL = f"""
SELECT * EXCLUDE (source_file) FROM ({PROJECTED_OBSERVATION_SQL})"""

DECODE_CODED_REPORTS_SQL = f"""
WITH words AS (
  SELECT {sql_segment('station')} AS "stationId", {sql_iso_ts('timestamp')} AS "observationTime",
         regexp_split_to_array("rawMessage", '\\s+') AS w
  FROM observation_landing WHERE regexp_matches("rawMessage", '\\S')
), timed AS (
  SELECT *, list_position(list_transform(w, lambda x: regexp_full_match(x, '[0-9]{{6}}Z')), true) AS t FROM words
), tails AS (
  SELECT *, CASE WHEN t > 0 THEN list_slice(w, t + 1, len(w)) ELSE [] END AS tail FROM timed
), bodies AS (
  SELECT *, CASE WHEN list_contains(tail, 'RMK') THEN list_slice(tail, 1, list_position(tail, 'RMK') - 1)
                 ELSE tail END AS body FROM tails
), groups AS (
  SELECT *,
    list_filter(body, lambda x: regexp_full_match(x, '([0-9]{{3}}|VRB)[0-9]{{2,3}}(G[0-9]{{2,3}})?KT'))[1] AS wind,
    list_filter(body, lambda x: x <> '/' AND regexp_full_match(x, '(M?[0-9]{{1,2}}|M)?/(M?[0-9]{{1,2}}|M)?'))[1] AS temps,
    list_filter(body, lambda x: regexp_full_match(x, 'A[0-9]{{4}}'))[1] AS pressure
  FROM bodies
)
SELECT "stationId", "observationTime", TRY_CAST(left(wind, 3) AS INT) AS wind_direction,
       TRY_CAST(regexp_extract(substr(wind, 4), '^[0-9]+') AS INT) AS wind_knots,
       TRY_CAST(replace(split_part(temps, '/', 1), 'M', '-') AS INT) AS temp_c,
       TRY_CAST(replace(split_part(temps, '/', 2), 'M', '-') AS INT) AS dewpoint_c,
       TRY_CAST(substr(pressure, 2) AS INT) / 100.0::DOUBLE AS pressure_inhg
FROM groups"""

STATION_ID_FROM_URL_SQL = f"""
SELECT DISTINCT station, {sql_segment('station')} AS segment_id, right(station, 5) AS suffix_id
FROM observation_landing"""

SCAN_CURATED_TABLE_SQL = "SELECT * FROM observation_curated"

LATEST_STATION_SNAPSHOT_SQL = LATEST_STATION_SQL

STATION_VERSION_HISTORY_SQL = f"""
WITH snaps AS (
  SELECT DISTINCT stationIdentifier, name, {sql_segment('county')} AS county_id,
         {sql_stamp('ingestionDatetime')} AS ts
  FROM station_landing WHERE stationIdentifier IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS prev_name, lag(county_id) OVER w AS prev_county
  FROM snaps
  WINDOW w AS (PARTITION BY stationIdentifier ORDER BY ts ASC NULLS LAST, name ASC NULLS LAST,
                                                      county_id ASC NULLS LAST)),
starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR name IS DISTINCT FROM prev_name OR county_id IS DISTINCT FROM prev_county)
SELECT stationIdentifier, CAST(row_number() OVER w AS INT) AS version, name, county_id,
       ts AS valid_from, lead(ts) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY stationIdentifier) AS is_current
FROM starts
WINDOW w AS (PARTITION BY stationIdentifier ORDER BY ts ASC NULLS LAST, name ASC NULLS LAST,
                                                  county_id ASC NULLS LAST)"""

ENRICH_OBSERVATIONS_WITH_GEOGRAPHY_SQL = f"""
SELECT p.observationTime, p.stationId, p.tempInDegC, g.county_id, g.state, g.office_id, g.office_name
FROM ({PROJECTED_OBSERVATION_SQL}) p LEFT JOIN ({GEOGRAPHY_SQL}) g ON p.stationId = g.stationId"""

APPEND_OBSERVATIONS_WITHOUT_REPEATS_SQL = f"""
WITH fresh AS (
  SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct,
         min(ingestionDatetime) AS ingestionDatetime
  FROM ({PROJECTED_OBSERVATION_SQL}) GROUP BY ALL)
SELECT * FROM observation_curated
UNION ALL
SELECT * FROM fresh f
WHERE NOT EXISTS (
  SELECT 1 FROM observation_curated c
  WHERE c.observationTime IS NOT DISTINCT FROM f.observationTime AND c.stationId IS NOT DISTINCT FROM f.stationId
    AND c.elevationInMeter IS NOT DISTINCT FROM f.elevationInMeter AND c.tempInDegC IS NOT DISTINCT FROM f.tempInDegC
    AND c.windSpeedInKmpH IS NOT DISTINCT FROM f.windSpeedInKmpH
    AND c.relHumidityInPct IS NOT DISTINCT FROM f.relHumidityInPct)"""

REPAIR_CURATED_OBSERVATIONS_SQL = f"""
WITH ids AS (SELECT right(station, 5) AS cut, min({sql_segment('station')}) AS id FROM observation_landing
             GROUP BY 1 HAVING count(DISTINCT {sql_segment('station')}) = 1),
named AS (SELECT row_number() OVER () AS n, c.* REPLACE (coalesce(ids.id, c.stationId) AS stationId)
          FROM observation_curated c LEFT JOIN ids ON ids.cut = c.stationId),
landed AS (SELECT DISTINCT stationId, date_trunc('second', observationTime) AS sec, elevationInMeter AS e, tempInDegC AS t,
                  windSpeedInKmpH AS w, relHumidityInPct AS h FROM ({PROJECTED_OBSERVATION_SQL})),
fits AS (SELECT n, count(*) AS answers, min(e) AS e, min(t) AS t, min(w) AS w, min(h) AS h
         FROM named c JOIN landed l ON l.stationId = c.stationId AND l.sec = date_trunc('second', c.observationTime)
          AND (elevationInMeter IS NULL OR elevationInMeter = e) AND (tempInDegC IS NULL OR tempInDegC = t)
          AND (windSpeedInKmpH IS NULL OR windSpeedInKmpH = w) AND (relHumidityInPct IS NULL OR relHumidityInPct = h)
         GROUP BY n HAVING count(*) = 1)
SELECT observationTime, stationId, coalesce(elevationInMeter, e) AS elevationInMeter, coalesce(tempInDegC, t) AS tempInDegC,
       coalesce(windSpeedInKmpH, w) AS windSpeedInKmpH, coalesce(relHumidityInPct, h) AS relHumidityInPct,
       min(ingestionDatetime) AS ingestionDatetime
FROM named LEFT JOIN fits USING (n) GROUP BY 1, 2, 3, 4, 5, 6"""


def _sql_converted(cell: str, *units: tuple[str, str]) -> str:
    unit = sql_text_field(cell, "unitCode")
    cases = " ".join(f"WHEN {unit} = '{code}' THEN {sql_value(cell)}{change}" for code, change in units)
    return f"CASE {cases} END"


LOAD_ARCHIVED_OBSERVATIONS_SQL = f"""
WITH converted AS (
  SELECT {sql_iso_ts('timestamp')} AS observationTime, {sql_segment('station')} AS stationId,
         {_sql_converted('elevation', ('wmoUnit:m', ''), ('wmoUnit:ft', ' * 0.3048'))} AS elevationInMeter,
         ({_sql_converted('temperature', ('wmoUnit:degC', ''), ('wmoUnit:degF', ' / 1.8 - 32 / 1.8'))}) AS tempInDegC,
         {_sql_converted('"windSpeed"', ('wmoUnit:km_h-1', ''), ('wmoUnit:m_s-1', ' * 3.6'))} AS windSpeedInKmpH,
         {_sql_converted('"relativeHumidity"', ('wmoUnit:percent', ''))} AS relHumidityInPct,
         {sql_stamp('ingestionDatetime')} AS ingestionDatetime
  FROM observation_archive)
SELECT * FROM observation_curated
UNION ALL
SELECT * FROM (SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct,
                      min(ingestionDatetime) AS ingestionDatetime FROM converted GROUP BY ALL) f
WHERE NOT EXISTS (
  SELECT 1 FROM observation_curated c
  WHERE c.observationTime IS NOT DISTINCT FROM f.observationTime AND c.stationId IS NOT DISTINCT FROM f.stationId
    AND c.elevationInMeter IS NOT DISTINCT FROM f.elevationInMeter AND c.tempInDegC IS NOT DISTINCT FROM f.tempInDegC
    AND c.windSpeedInKmpH IS NOT DISTINCT FROM f.windSpeedInKmpH
    AND c.relHumidityInPct IS NOT DISTINCT FROM f.relHumidityInPct)"""

PROCESS_LANDING_TO_TABLES_SQL = f"""
SELECT 'station' AS table_name, count(*) AS row_count FROM station_landing
UNION ALL SELECT 'county', count(*) FROM county_landing
UNION ALL SELECT 'office', count(*) FROM office_landing
UNION ALL SELECT 'observation', count(*) FROM ({APPEND_OBSERVATIONS_WITHOUT_REPEATS_SQL})"""
