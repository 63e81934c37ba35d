"""Streaming jobs over a folder of landed observation files.

Each takes ``files_per_batch`` files at a time. Where every landing comes in the same number of
part files, that number makes each landing one batch, whose parts are read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.catalog import scan_table
from stationlake.streaming import files


def stream_hourly_temperature(spark: SparkSession, landing_path: str, work_dir: str,
                              delay_hours: float = 6, files_per_batch: int = 1) -> DataFrame:
    """Hourly mean temperature per station over the landed files, dropping too-late readings.

    ``work_dir`` holds the stream checkpoint and the per-batch state; rerunning
    with the same ``work_dir`` resumes after the last committed file.
    """
    files.run_stream(files.landed_file_stream(spark, landing_path, files_per_batch=files_per_batch),
                     files.hourly_temperature_handler(f"{work_dir}/state", delay_hours),
                     f"{work_dir}/checkpoint")
    return files.hourly_temperature_result(spark, f"{work_dir}/state")


def stream_dedupe(spark: SparkSession, landing_path: str, work_dir: str, delay_hours: float = 48,
                  files_per_batch: int = 1) -> DataFrame:
    """Landed readings with repeats across files removed within the allowed lateness."""
    files.run_stream(files.landed_file_stream(spark, landing_path, files_per_batch=files_per_batch),
                     files.dedupe_handler(f"{work_dir}/state", delay_hours), f"{work_dir}/checkpoint")
    return files.dedupe_result(spark, f"{work_dir}/state")


def incremental_load(spark: SparkSession, landing_path: str, table: str, checkpoint: str,
                     table_path: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Load landed files into the curated table as they arrive, each file once."""
    files.run_stream(files.landed_file_stream(spark, landing_path, files_per_batch=files_per_batch),
                     files.incremental_load_handler(table, table_path), checkpoint)
    return scan_table(spark, table)


def stream_conditions(spark: SparkSession, landing_path: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Last known temperature, wind and humidity of each station, kept up to date as files land.

    Late readings never replace newer ones. Rerunning with the same ``work_dir`` goes on after the last
    committed file.
    """
    files.run_stream(files.landed_file_stream(spark, landing_path, files_per_batch=files_per_batch),
                     files.current_conditions_handler(f"{work_dir}/state"), f"{work_dir}/checkpoint")
    return files.current_conditions_result(spark, f"{work_dir}/state")
