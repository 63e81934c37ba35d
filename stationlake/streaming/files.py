"""Structured Streaming over landed observation files.

The landing folder is read as a file stream, one file (or all parts of one) per micro-batch, and each
batch is handled in ``foreachBatch``. Progress (which files were committed) lives
in the stream's checkpoint; every batch writes its output keyed by batch id with
partition overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.

Event-time state is kept as data: each batch records its latest event time, and
the watermark of batch b is the latest event time of batches before b minus the
allowed delay. Rows older than their batch's watermark are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationlake.functions.times import parse_iso_utc
from stationlake.operators.entities import OBSERVATION_COLUMNS, project_observation
from stationlake.sources.landing import CSV_READ_OPTIONS

# Columns of a landed observation file, in the order the landing writes them.
OBSERVATION_LANDING_COLUMNS = ["source_file", "timestamp", "station", "elevation", "temperature", "dewpoint",
                               "windSpeed", "windDirection", "relativeHumidity", "textDescription", "rawMessage",
                               "ingestionDatetime"]


def landed_file_stream(spark: SparkSession, path: str, columns: list[str] = OBSERVATION_LANDING_COLUMNS,
                       files_per_batch: int = 1) -> DataFrame:
    """A stream of landed CSV files (oldest first), ``files_per_batch`` files per micro-batch.

    The stream lists many files ahead; a multiple of the batch keeps each batch whole there.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    opts = dict(CSV_READ_OPTIONS, header="true")
    return (spark.readStream.options(**opts).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .option("maxCachedFiles", 100 * files_per_batch).csv(path))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


class EventClock:
    """The latest event time of the batches written to ``path``, kept up to date from batch to batch.

    Batch outputs carry the event times they were built from as ``max_event``. Rows a batch dropped
    as late lie below the running maximum, and a suppressed repeat has the event time of its emitted
    copy, so the maximum over the outputs is the maximum over everything earlier batches read. It is
    read from the committed outputs once, on the first batch a run handles (so a batch replayed
    after a restart sees only earlier batches); later it comes with each write.
    """

    def __init__(self, path: str, delay_hours: float):
        self.path, self.delay = path, dt.timedelta(hours=delay_hours)
        self.latest, self.started = None, False

    def watermark(self, spark: SparkSession, batch_id: int):
        """Latest event time of batches before ``batch_id`` minus the delay; None before any event."""
        if not self.started:
            state = _read_or_none(spark, self.path)
            if state is not None:
                self.latest = state.where(F.col("batch_id") < batch_id).agg(F.max("max_event")).first()[0]
            self.started = True
        return None if self.latest is None else self.latest - self.delay

    def write(self, df: DataFrame, batch_id: int) -> None:
        seen = Observation(f"batch_{batch_id}")
        _write_batch(df.observe(seen, F.max("max_event").alias("m")), self.path, batch_id)
        self.latest = max((t for t in (self.latest, seen.get.get("m")) if t is not None), default=None)


def with_event_time(batch: DataFrame) -> DataFrame:
    return batch.withColumn("_event", parse_iso_utc("timestamp")).where(F.col("_event").isNotNull())


def hourly_temperature_handler(state_dir: str, delay_hours: float = 6) -> Callable[[DataFrame, int], None]:
    """Batch handler keeping per-batch partial hourly sums of the rows within the watermark.

    Each batch runs a single job: its write, which also reports the batch's latest event time.
    """
    clock = EventClock(f"{state_dir}/partials", delay_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = clock.watermark(batch.sparkSession, batch_id)
        events = with_event_time(batch)
        kept = events if mark is None else events.where(F.col("_event") >= F.lit(mark))
        projected = project_observation(kept, keep=["_event"])
        clock.write(projected.groupBy("stationId", F.date_trunc("hour", "_event").alias("window_start"))
                    .agg(F.count("*").alias("readings"), F.sum("tempInDegC").alias("temp_sum"),
                         F.count("tempInDegC").alias("temp_n"), F.max("_event").alias("max_event")), batch_id)

    return handle


def hourly_temperature_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final hourly means per station over every committed batch."""
    parts = spark.read.parquet(f"{state_dir}/partials")
    return (parts.groupBy("stationId", "window_start")
            .agg(F.sum("readings").alias("readings"), F.sum("temp_sum").alias("_s"), F.sum("temp_n").alias("_n"))
            .select("stationId", "window_start", "readings",
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_temp")))


def dedupe_handler(state_dir: str, delay_hours: float = 48,
                   columns: list[str] = OBSERVATION_LANDING_COLUMNS) -> Callable[[DataFrame, int], None]:
    """Batch handler emitting rows not seen before within the watermark.

    Rows are equal when they match on every column except ``ingestionDatetime`` and
    ``source_file``; in a batch the earliest ingestion wins. Earlier emitted rows
    are only consulted back to the watermark, which bounds the state read.
    """
    key = [c for c in columns if c not in ("ingestionDatetime", "source_file")]
    clock = EventClock(f"{state_dir}/emitted", delay_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emitted = _read_or_none(spark, clock.path)
        mark = clock.watermark(spark, batch_id)
        events = with_event_time(batch)
        kept = events if mark is None else events.where(F.col("_event") >= F.lit(mark))
        order = F.struct(F.col("ingestionDatetime").isNull(), "ingestionDatetime", "source_file", "_event")
        first = (kept.groupBy(*key).agg(F.min(order).alias("_o"))
                 .select(*key, "_o.ingestionDatetime", "_o.source_file", "_o._event"))
        if emitted is not None:
            earlier = emitted.where(F.col("batch_id") < batch_id)
            if mark is not None:
                earlier = earlier.where(F.col("max_event") >= F.lit(mark))
            cond = None
            for k in key:
                term = F.col(f"n.`{k}`").eqNullSafe(F.col(f"e.`{k}`"))
                cond = term if cond is None else cond & term
            first = (first.alias("n").join(earlier.select(*key).alias("e"), cond, "left_anti")
                     .select(*[F.col(f"n.`{c}`").alias(c) for c in first.columns]))
        clock.write(first.select(*columns, F.col("_event").alias("max_event")), batch_id)

    return handle


def dedupe_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every emitted row, projected as curated observations."""
    return project_observation(spark.read.parquet(f"{state_dir}/emitted")).select(*OBSERVATION_COLUMNS)


def incremental_load_handler(table: str, table_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Batch handler appending a file's new observations to the curated table.

    The append skips rows already in the table (apart from ingestion time), so a
    replayed batch adds nothing twice. A file is decoded once and kept while it is compared and loaded.
    """
    from stationlake.plans.curation import append_new_observations

    def handle(batch: DataFrame, batch_id: int) -> None:
        observations = project_observation(batch).persist()
        try:
            append_new_observations(observations, table, table_path)
        finally:
            observations.unpersist()

    return handle


#: Measurements whose latest value is kept per station, and the column for its time.
CONDITIONS = {"tempInDegC": "temp_time", "windSpeedInKmpH": "wind_time", "relHumidityInPct": "humidity_time"}


def latest_conditions(observations: DataFrame) -> DataFrame:
    """Per station, each measurement's latest value with its time, as one structure per measurement.

    Of several values at that time the one ingested last counts (nulls last), then the largest.
    Results merge: the latest of two results is that of all their observations.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("observationTime", "ingestionDatetime", F.col(c).alias("value")))).alias(c)
              for c in CONDITIONS]
    return observations.dropna(subset=["stationId", "observationTime"]).groupBy("stationId").agg(*latest)


def current_conditions_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    """Batch handler that merges a batch into the stored table of latest conditions.

    The table has two places, for even and odd batches. A batch reads the one that the batch before
    wrote and replaces the other, so a batch replayed after a failure starts from the same table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = latest_conditions(project_observation(batch))
        if batch_id:
            before = batch.sparkSession.read.parquet(f"{state_dir}/place={(batch_id - 1) % 2}")
            merged = (merged.unionByName(before.drop("batch_id")).groupBy("stationId").agg(*(F.max(c).alias(c) for c in CONDITIONS)))
        merged.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state_dir}/place={batch_id % 2}")

    return handle


def current_conditions_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The table of latest conditions after the last committed batch."""
    places = [p for p in (_read_or_none(spark, f"{state_dir}/place={i}") for i in (0, 1)) if p is not None]
    newest = max(places, key=lambda p: p.agg(F.max("batch_id")).first()[0] or -1)
    columns = [F.col(f"{c}.{field}").alias(name) for c, time in CONDITIONS.items() for field, name in (("value", c), ("observationTime", time))]
    return newest.select("stationId", *columns)
