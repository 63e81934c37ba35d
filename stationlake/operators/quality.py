"""Data-quality reports over landed observation files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cells import MEASUREMENT, cell_field, cell_state, cell_value, is_object_cell, literal_to_json
from stationlake.functions.times import day_start_of_label, parse_iso_utc, utc_day
from stationlake.functions.urls import last_segment

# The nested measurement cells of an observation landing, in report order.
MEASUREMENTS = ["elevation", "temperature", "windSpeed", "relativeHumidity"]
CELL_STATES = ["empty", "unparsable", "null_value", "usable"]


def landed_row_counts(landing: DataFrame) -> DataFrame:
    return landing.groupBy("source_file").agg(F.count("*").alias("rows"))


def duplicate_rows(landing: DataFrame, file: str = "source_file", stamp: str = "ingestionDatetime") -> DataFrame:
    """Per file: rows, distinct rows, exact repeats, and rows re-landed with only a new stamp.

    Three stacked aggregations, each shrinking the data: full rows, rows without
    the stamp, then files.
    """
    cols = landing.columns
    without_stamp = [c for c in cols if c != stamp]
    full = landing.groupBy(*cols).agg(F.count("*").alias("_n"))
    by_content = full.groupBy(*without_stamp).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_full"))
    return (by_content.groupBy(file)
            .agg(F.sum("_rows").alias("rows"), F.sum("_full").alias("distinct_rows"),
                 F.count("*").alias("_content"))
            .select(file, "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                    (F.col("distinct_rows") - F.col("_content")).alias("reloaded")))


def late_rows(landing: DataFrame) -> DataFrame:
    """Per file, readings timestamped before the file's own day, and the worst lateness in hours."""
    ts = parse_iso_utc("timestamp")
    start = day_start_of_label("source_file")
    rows = landing.select("source_file", ts.alias("ts"), start.alias("day_start"))
    late = rows.where(F.col("ts") < F.col("day_start"))
    hours = (F.unix_micros("day_start") - F.unix_micros("ts")) / 3.6e9
    return late.groupBy("source_file").agg(F.count("*").alias("late_rows"),
                                            F.max(hours).alias("max_lateness_hours"))


def cell_parse_report(landing: DataFrame) -> DataFrame:
    """Per file and measurement: counts of empty, unparsable, null-valued and usable cells.

    One aggregation of conditional counts per file (no explode of the big side);
    the small result is then unpivoted to one row per measurement.
    """
    states = landing.select("source_file", *[cell_state(m).alias(m) for m in MEASUREMENTS])
    aggs = [F.count(F.when(F.col(m) == s, 1)).alias(f"{m}__{s}") for m in MEASUREMENTS for s in CELL_STATES]
    per_file = states.groupBy("source_file").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measurement"), *[F.col(f"{m}__{s}").alias(s) for s in CELL_STATES])
        for m in MEASUREMENTS]))
    return per_file.select("source_file", stacked.alias("r")).select("source_file", "r.*")


def quality_code_counts(landing: DataFrame) -> DataFrame:
    """How often each temperature quality-control code occurs per station."""
    rows = landing.select(last_segment("station").alias("stationId"),
                          cell_field("temperature", "qualityControl").alias("qc"),
                          cell_value("temperature", MEASUREMENT).alias("value"))
    return rows.groupBy("stationId", "qc").agg(F.count("*").alias("rows"),
                                               F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))


def failing_reason(landing: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check of a row, or null when all pass.

    Checks in order: ``bad_timestamp`` (not ISO-8601 with offset), ``no_station``
    (no id after the last '/'), ``bad_cell`` (a non-empty measurement cell that
    is not a JSON or Python-literal object). Null-valued cells pass.
    """
    bad_cell = None
    for m in MEASUREMENTS:
        c = F.col(m)
        term = c.isNotNull() & (c != "") & ~is_object_cell(c)
        bad_cell = term if bad_cell is None else bad_cell | term
    reason = (F.when(parse_iso_utc("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(last_segment("station").isNull(), F.lit("no_station"))
              .when(bad_cell, F.lit("bad_cell")))
    return landing.withColumn("reason", reason)


def day_file_mismatch(landing: DataFrame) -> DataFrame:
    """Rows whose own UTC day differs from the day of the file they landed in."""
    rows = landing.select("source_file", utc_day(parse_iso_utc("timestamp")).alias("obs_day"),
                          F.to_date(day_start_of_label("source_file")).alias("file_day"))
    return (rows.where(F.col("obs_day").isNotNull() & (F.col("obs_day") != F.col("file_day")))
            .groupBy("source_file", "obs_day").agg(F.count("*").alias("rows")))


def reconcile(landed: DataFrame, curated: DataFrame, key: list[str], ts: str = "observationTime") -> DataFrame:
    """Per UTC day: distinct readings on each side and those present on one side only.

    Both sides are tagged and aggregated once on the reading key (nulls equal),
    which avoids a null-safe full outer join.
    """
    tagged = (landed.select(*key, F.lit(1).alias("_l"), F.lit(0).alias("_c"))
              .unionByName(curated.select(*key, F.lit(0).alias("_l"), F.lit(1).alias("_c"))))
    per_reading = tagged.groupBy(*key).agg(F.max("_l").alias("_l"), F.max("_c").alias("_c"))
    return (per_reading.groupBy(utc_day(ts).alias("day"))
            .agg(F.sum("_l").cast("bigint").alias("landed"), F.sum("_c").cast("bigint").alias("curated"),
                 F.count(F.when((F.col("_l") == 1) & (F.col("_c") == 0), 1)).alias("only_landed"),
                 F.count(F.when((F.col("_l") == 0) & (F.col("_c") == 1), 1)).alias("only_curated")))


def condition(text) -> F.Column:
    """Weather condition text with case and surrounding white space removed; empty -> null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))


def condition_counts(landing: DataFrame) -> DataFrame:
    """Daily counts of reported conditions over distinct landed rows with a parsable time.

    Rows are told apart by a digest of all their columns, which takes far less memory than the rows.
    Few repeat, so they are dealt out by it first and not collapsed where they are read.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    rows = landing.select(utc_day(parse_iso_utc("timestamp")).alias("day"), condition("textDescription").alias("condition"),
                          digest.alias("digest")).where(F.col("day").isNotNull())
    return rows.repartition("digest").distinct().groupBy("day", "condition").agg(F.count("*").alias("rows"))


def repair_literal_cells(landing: DataFrame, column: str = "temperature") -> DataFrame:
    """Distinct non-null cells of ``column`` with their JSON rewrite (null when not an object).

    Distinct first, so each cell text is rewritten once however often it repeats.
    """
    cells = landing.select(F.col(column).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    return cells.select("cell", literal_to_json("cell").alias("json"))


# Unit each landed measurement is expected to carry (values are never converted).
EXPECTED_UNITS = {
    "elevation": "wmoUnit:m",
    "temperature": "wmoUnit:degC",
    "dewpoint": "wmoUnit:degC",
    "windSpeed": "wmoUnit:km_h-1",
    "windDirection": "wmoUnit:degree_(angle)",
    "relativeHumidity": "wmoUnit:percent",
}


def unit_code_report(landing: DataFrame) -> DataFrame:
    """Per measurement and unit code: parsed object cells whose unit is not the expected one.

    Each row contributes one small (measurement, unit) pair per measurement; the
    counts combine map-side before the shuffle.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measurement"),
                 F.when(is_object_cell(m), F.lit(True)).alias("parsed"),
                 cell_field(m, "unitCode").alias("unit_code"))
        for m in EXPECTED_UNITS]))
    expected = F.create_map(*[x for m, u in EXPECTED_UNITS.items() for x in (F.lit(m), F.lit(u))])
    cells = landing.select(pairs.alias("p")).select("p.*").where(F.col("parsed"))
    cells = cells.withColumn("expected_unit", expected[F.col("measurement")])
    return (cells.where(~F.col("unit_code").eqNullSafe(F.col("expected_unit")))
            .groupBy("measurement", "unit_code", "expected_unit").agg(F.count("*").alias("rows")))


def station_last_seen(landing: DataFrame) -> DataFrame:
    """Per station: its latest reading, the file that carried it, and the landing days since.

    ``silent_days`` counts from the reading's UTC day to the latest landing day of
    the whole landing. The latest reading per station is a mergeable max.
    """
    rows = landing.select(last_segment("station").alias("stationId"),
                          parse_iso_utc("timestamp").alias("ts"), "source_file",
                          F.to_date(day_start_of_label("source_file")).alias("file_day"))
    last_day = rows.agg(F.max("file_day")).first()[0]
    latest = (rows.where(F.col("stationId").isNotNull() & F.col("ts").isNotNull())
              .groupBy("stationId").agg(F.max(F.struct("ts", "source_file")).alias("m"))
              .select("stationId", F.col("m.ts").alias("last_reading"), F.col("m.source_file").alias("source_file")))
    return latest.select("stationId", "last_reading", "source_file",
                         F.lit(last_day).cast("date").alias("last_landing_day"),
                         F.date_diff(F.lit(last_day).cast("date"), utc_day("last_reading")).cast("int")
                         .alias("silent_days"))


def dewpoint_consistency(readings_with_dewpoint: DataFrame) -> DataFrame:
    """Per station and UTC day: readings with both temperature and dew point, and how many put the
    dew point above the air temperature (physically implausible; a sensor or transcription fault)."""
    both = F.col("tempInDegC").isNotNull() & F.col("dewpointInDegC").isNotNull()
    return (readings_with_dewpoint.groupBy("stationId", utc_day("observationTime").alias("day"))
            .agg(F.count(F.when(both, 1)).alias("checked"),
                 F.count(F.when(both & (F.col("dewpointInDegC") > F.col("tempInDegC")), 1)).alias("dew_above_air")))
