"""Reading curated tables back from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A curated table in full, with its stored schema.

    The table is refreshed first: writers in another session (such as a stream's
    batch handler) leave this session's cached file listing out of date.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)
