"""Data-quality jobs over the landing zone and the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import quality
from stationlake.operators.entities import OBSERVATION_COLUMNS, READING_KEY, project_observation
from stationlake.operators.sinks import load
from stationlake.plans.common import (
    PROJECTED_OBSERVATION_SQL,
    sql_is_object,
    sql_iso_ts,
    sql_segment,
    sql_text_field,
    sql_utc_day,
    sql_value,
    table,
    tables,
)
from stationlake.session import new_path


def landed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per landed observation file, as the load logs them."""
    return quality.landed_row_counts(table(spark, data_dir, "observation_landing"))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: exact repeats and rows re-landed with only a new ingestion time."""
    return quality.duplicate_rows(table(spark, data_dir, "observation_landing"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: readings from before the file's own day and the worst lateness."""
    return quality.late_rows(table(spark, data_dir, "observation_landing"))


def cell_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and measurement: empty, unparsable, null-valued and usable cells."""
    return quality.cell_parse_report(table(spark, data_dir, "observation_landing"))


def quality_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature quality-control codes per station."""
    return quality.quality_code_counts(table(spark, data_dir, "observation_landing"))


def quarantine_and_load(landing: DataFrame, quarantine_path: str, table_name: str,
                        table_path: str | None = None) -> DataFrame:
    """Split landed rows by the checks: failing rows (with their reason) go to a quarantine
    folder, passing rows are projected and appended to the observation table.

    Returns the quarantined rows read back from the quarantine folder.
    """
    checked = quality.failing_reason(landing)
    failing = checked.where(F.col("reason").isNotNull())
    failing.write.mode("errorifexists").parquet(quarantine_path)
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    load(project_observation(passing).select(*OBSERVATION_COLUMNS), table_name, "append", path=table_path)
    return landing.sparkSession.read.parquet(quarantine_path).select("source_file", "timestamp", "station",
                                                                      "reason")


def validate_observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows failing basic checks, with the first failing reason; passing rows are loaded."""
    landing = table(spark, data_dir, "observation_landing")
    path = new_path(spark, "quarantine")
    name = "validated_observation_" + path.rsplit("-", 1)[-1]
    return quarantine_and_load(landing, path, name, new_path(spark, "validated_observation"))


def curated_vs_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct readings in landing and curated table, and those on one side only."""
    landing, curated = tables(spark, data_dir, "observation_landing", "observation_curated")
    return quality.reconcile(project_observation(landing), curated, READING_KEY)


def observation_day_file_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings landed in a file of another day, for re-filing into the right day partition."""
    return quality.day_file_mismatch(table(spark, data_dir, "observation_landing"))


def repair_literal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct temperature cells with their JSON rewrite (Python-literal cells made JSON)."""
    return quality.repair_literal_cells(table(spark, data_dir, "observation_landing"))


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of reported weather conditions with case and spacing variants merged."""
    return quality.condition_counts(table(spark, data_dir, "observation_landing"))


# Reference SQL (DuckDB) stating what the quality jobs return.
def _cell_state_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'empty' WHEN NOT {sql_is_object(c)} THEN 'unparsable' "
            f"WHEN {sql_value(c)} IS NULL THEN 'null_value' ELSE 'usable' END")


_FILE_DAY = "(try_strptime(left(source_file, 8), '%Y%m%d') AT TIME ZONE 'UTC')"

LANDED_ROW_COUNTS_SQL = "SELECT source_file, count(*) AS rows FROM observation_landing GROUP BY 1"

DUPLICATE_ROWS_REPORT_SQL = """
WITH r AS (SELECT source_file, count(*) AS rows FROM observation_landing GROUP BY 1),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM observation_landing) GROUP BY 1),
c AS (SELECT source_file, count(*) AS content
      FROM (SELECT DISTINCT * EXCLUDE (ingestionDatetime) FROM observation_landing) GROUP BY 1)
SELECT source_file, rows, distinct_rows, rows - distinct_rows AS exact_repeats, distinct_rows - content AS reloaded
FROM r JOIN d USING (source_file) JOIN c USING (source_file)"""

LATE_ROWS_REPORT_SQL = f"""
SELECT source_file, count(*) AS late_rows, max(epoch_us(day_start) - epoch_us(ts)) / 3.6e9 AS max_lateness_hours
FROM (SELECT source_file, {sql_iso_ts('timestamp')} AS ts, {_FILE_DAY} AS day_start FROM observation_landing)
WHERE ts < day_start GROUP BY 1"""

CELL_PARSE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT source_file, '{m}' AS measurement,
       count(*) FILTER (WHERE s = 'empty') AS empty, count(*) FILTER (WHERE s = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE s = 'null_value') AS null_value, count(*) FILTER (WHERE s = 'usable') AS usable
FROM (SELECT source_file, {_cell_state_sql(m)} AS s FROM observation_landing) GROUP BY 1"""
                                             for m in quality.MEASUREMENTS)

QUALITY_CODE_COUNTS_SQL = f"""
SELECT {sql_segment('station')} AS stationId, {sql_text_field('temperature', 'qualityControl')} AS qc,
       count(*) AS rows, count(*) FILTER (WHERE {sql_value('temperature')} IS NULL) AS null_values
FROM observation_landing GROUP BY 1, 2"""

_BAD_CELL = " OR ".join(f"({m} IS NOT NULL AND {m} <> '' AND NOT {sql_is_object(m)})" for m in quality.MEASUREMENTS)

VALIDATE_OBSERVATION_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_file, timestamp, station,
         CASE WHEN {sql_iso_ts('timestamp')} IS NULL THEN 'bad_timestamp'
              WHEN {sql_segment('station')} IS NULL THEN 'no_station'
              WHEN {_BAD_CELL} THEN 'bad_cell' END AS reason
  FROM observation_landing)
WHERE reason IS NOT NULL"""

CURATED_VS_LANDING_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct
           FROM ({PROJECTED_OBSERVATION_SQL})),
c AS (SELECT DISTINCT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct
      FROM observation_curated),
g AS (SELECT observationTime, stationId, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct,
             max(il) AS il, max(ic) AS ic
      FROM (SELECT *, 1 AS il, 0 AS ic FROM l UNION ALL SELECT *, 0, 1 FROM c) GROUP BY ALL)
SELECT {sql_utc_day('observationTime')} AS day, sum(il) AS landed, sum(ic) AS curated,
       count(*) FILTER (WHERE il = 1 AND ic = 0) AS only_landed, count(*) FILTER (WHERE il = 0 AND ic = 1) AS only_curated
FROM g GROUP BY 1"""

OBSERVATION_DAY_FILE_MISMATCH_SQL = f"""
SELECT source_file, {sql_utc_day(sql_iso_ts('timestamp'))} AS obs_day, count(*) AS rows
FROM observation_landing
WHERE {sql_iso_ts('timestamp')} IS NOT NULL
  AND {sql_utc_day(sql_iso_ts('timestamp'))} <> CAST(try_strptime(left(source_file, 8), '%Y%m%d') AS DATE)
GROUP BY 1, 2"""

CONDITION_COUNTS_SQL = f"""
SELECT {sql_utc_day(sql_iso_ts('timestamp'))} AS day,
       nullif(lower(regexp_replace(textDescription, '^\\s+|\\s+$', '', 'g')), '') AS condition, count(*) AS rows
FROM (SELECT DISTINCT * FROM observation_landing)
WHERE {sql_iso_ts('timestamp')} IS NOT NULL GROUP BY 1, 2"""


def unit_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed measurement cells whose unit code is not the measurement's expected unit."""
    return quality.unit_code_report(table(spark, data_dir, "observation_landing"))


def station_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: latest reading, the file that carried it, and landing days of silence since."""
    return quality.station_last_seen(table(spark, data_dir, "observation_landing"))


UNIT_CODE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{m}' AS measurement, {sql_text_field(m, 'unitCode')} AS unit_code, '{u}' AS expected_unit, count(*) AS rows
FROM observation_landing
WHERE {sql_is_object(m)} AND {sql_text_field(m, 'unitCode')} IS DISTINCT FROM '{u}'
GROUP BY 1, 2, 3""" for m, u in quality.EXPECTED_UNITS.items())

STATION_LAST_SEEN_SQL = f"""
WITH r AS (SELECT {sql_segment('station')} AS stationId, {sql_iso_ts('timestamp')} AS ts, source_file
           FROM observation_landing),
d AS (SELECT max(CAST(try_strptime(left(source_file, 8), '%Y%m%d') AS DATE)) AS last_landing_day
      FROM observation_landing)
SELECT stationId, arg_max(ts, (ts, source_file)) AS last_reading,
       arg_max(source_file, (ts, source_file)) AS source_file,
       any_value(d.last_landing_day) AS last_landing_day,
       CAST(date_diff('day', {sql_utc_day('max(ts)')}, any_value(d.last_landing_day)) AS INT) AS silent_days
FROM r, d WHERE stationId IS NOT NULL AND ts IS NOT NULL GROUP BY stationId"""


def dewpoint_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: readings whose dew point exceeds the air temperature."""
    from stationlake.operators.models import readings_with_dewpoint

    return quality.dewpoint_consistency(readings_with_dewpoint(table(spark, data_dir, "observation_landing")))


DEWPOINT_CONSISTENCY_SQL = f"""
SELECT stationId, {sql_utc_day('observationTime')} AS day,
       count(*) FILTER (WHERE t IS NOT NULL AND d IS NOT NULL) AS checked,
       count(*) FILTER (WHERE d > t) AS dew_above_air
FROM (SELECT DISTINCT {sql_iso_ts('timestamp')} AS observationTime, {sql_segment('station')} AS stationId,
             {sql_value('elevation')} AS e, {sql_value('temperature')} AS t, {sql_value('windSpeed')} AS w,
             {sql_value('relativeHumidity')} AS h, {sql_value('dewpoint')} AS d
      FROM observation_landing)
WHERE stationId IS NOT NULL AND observationTime IS NOT NULL
GROUP BY 1, 2"""
