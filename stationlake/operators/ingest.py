"""Landing a crawl: responses -> staged items -> one CSV landing per entity.

Responses are unwrapped once and the items written to a staging folder; keys,
landings, reject files and counts are all derived from that copy, so a retried
stage never re-reads or re-fetches the API.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.crawl import ENTITY_OF_KIND
from stationlake.operators.records import align, first_record_keys, ok_responses, rejected_responses, stamp, unwrap
from stationlake.operators.sinks import CSV_WRITE_OPTIONS, land_days, land_snapshot

log = logging.getLogger("stationlake")

STAGED_COLUMNS = ["response_id", "run_id", "kind", "request_key", "status", "reason", "pos", "item", "rejected"]


def stage_items(responses: DataFrame, path: str) -> DataFrame:
    """Write every item of the 200 responses, plus one row per rejected request, once; read it back.

    A rejected item (no ``properties`` where the first item had them) and a
    non-200 request both carry ``rejected`` = true.
    """
    items = unwrap(ok_responses(responses), keep_rejected=True).select(
        "response_id", "run_id", "kind", "request_key", "status", "reason",
        F.col("pos").cast("int").alias("pos"), "item", "rejected")
    failed = rejected_responses(responses).select(
        "response_id", "run_id", "kind", "request_key", "status", "reason",
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("item"),
        F.lit(True).alias("rejected"))
    items.unionByName(failed).write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)


def entity_records(staged: DataFrame, kind: str) -> DataFrame:
    return (staged.where((F.col("kind") == kind) & ~F.col("rejected"))
            .select("response_id", "run_id", "pos", F.col("item").alias("record")))


def landing_rows(records: DataFrame, stamp_col, columns: list[str] | None = None) -> DataFrame:
    """Records aligned to the first record's keys (or ``columns``), with ``ingestionDatetime`` last."""
    cols = columns if columns is not None else first_record_keys(records, ["response_id", "pos"])
    return stamp(align(records, cols, keep=["run_id"]), stamp_col)


def first_keys_by_kind(staged: DataFrame) -> dict[str, list[str]]:
    """Per kind, the keys of its first kept record by (response_id, pos), in one small aggregation.

    Only one key list per kind reaches the driver; kinds without records are absent.
    """
    kept = staged.where(~F.col("rejected") & F.col("item").isNotNull())
    firsts = kept.groupBy("kind").agg(
        F.min_by(F.json_object_keys("item"), F.struct("response_id", "pos")).alias("keys")).collect()
    return {r["kind"]: list(r["keys"]) for r in firsts if r["keys"]}


def land_entity(staged: DataFrame, kind: str, path: str, run_ts, day_label: str | None = None,
                columns: list[str] | None = None) -> bool:
    """Land one entity of a run: a replaced snapshot, or the day's partition for observations.

    ``columns`` is the landing header (the first record's keys); without it, it is
    looked up. No columns means no records, and the previous landing is kept.
    """
    records = entity_records(staged, kind)
    cols = columns if columns is not None else first_record_keys(records, ["response_id", "pos"])
    if not cols:
        log.warning("no %s records; previous landing kept", kind)
        return False
    rows = landing_rows(records, F.lit(run_ts), cols).drop("run_id")
    if day_label is None:
        return land_snapshot(rows, path, skip_empty=False)
    return land_days(rows.withColumn("day", F.lit(day_label)), path, skip_empty=False)


def write_rejects(staged: DataFrame, path: str, run_id: int) -> None:
    """Rejected requests and items of one run, with status and reason, in the run's partition.

    A run without rejects leaves only a header, so that repeating a run never keeps rejects of its earlier attempt.
    """
    rej = staged.where("rejected").select("response_id", "kind", "request_key", "status", "reason", "pos")
    rej.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{path}/run_id={run_id}")


def entity_counts(staged: DataFrame) -> DataFrame:
    """Per entity: records landed (repeats kept) and rejected requests plus items; all four entities."""
    spark = staged.sparkSession
    kinds = spark.createDataFrame(list(ENTITY_OF_KIND.items()), "kind string, entity string")
    counts = staged.groupBy("kind").agg(F.count(F.when(~F.col("rejected"), 1)).alias("records"),
                                        F.count(F.when(F.col("rejected"), 1)).alias("rejected"))
    return (kinds.join(counts, "kind", "left")
            .select("entity", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
