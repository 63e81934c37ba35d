"""Landing CSV snapshots and day partitions, and loading curated tables.

Writes go straight from executors to storage; nothing passes through the driver.
Every writer skips empty input so earlier output survives a run with no records.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import new_path

log = logging.getLogger("stationlake")

# The CSV dialect of the landing zone: header line, RFC 4180 quote doubling, no trimming.
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Day partitions that one task writes side by side.
OPEN_DAYS = 100

LOAD_MODES = ("overwrite", "append")


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row (reads only as far as the first row)."""
    return not df.isEmpty()


def land_snapshot(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Replace the CSV snapshot at ``path`` with ``df`` (header line). Returns whether it wrote."""
    if skip_empty and not has_rows(df):
        log.warning("no records to land at %s; previous snapshot kept", path)
        return False
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return True


def land_append(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Add ``df`` as new part files of an existing landing; each part has its own header."""
    if skip_empty and not has_rows(df):
        return False
    df.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(path)
    return True


@contextmanager
def open_partitions(spark: SparkSession, most: int):
    """Within it, a task writes up to ``most`` partitions side by side, and need not sort its rows by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def land_days(df: DataFrame, path: str, day: str = "day", skip_empty: bool = True) -> bool:
    """Land rows as one CSV partition per ``yyyyMMdd`` day, replacing only the days written."""
    if skip_empty and not has_rows(df):
        return False
    with open_partitions(df.sparkSession, OPEN_DAYS):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**CSV_WRITE_OPTIONS).partitionBy(day).csv(path))
    return True


def _check_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be one of {LOAD_MODES}, not {mode!r}")


def cast_to_table(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Columns of ``df`` taken by position, renamed and cast to the existing table's columns."""
    target = spark.table(table).schema.fields
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns; the frame has {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, target)])


def load(df: DataFrame, table: str, mode: str, truncate: bool = False, path: str | None = None,
         skip_empty: bool = True) -> bool:
    """Load ``df`` into catalog table ``table``.

    * ``overwrite``: replace rows and schema.
    * ``append``: insert by position, cast to the table's types, keeping repeats;
      a missing table is created from the frame.
    * ``append`` with ``truncate``: replace the rows but keep the table's schema.

    ``path`` places a new table's files (the catalog may forget managed tables). Without it, an
    overwritten table's new files take a fresh folder of the shared working folder.
    Empty input writes nothing. Returns whether anything was written.
    """
    _check_mode(mode)
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    # Only a write that replaces rows or creates the table needs to know about empty input;
    # appending nothing to an existing table changes nothing, so it skips the probe.
    if skip_empty and (mode == "overwrite" or truncate or not exists) and not has_rows(df):
        log.warning("no rows to load into %s; table left unchanged", table)
        return False
    writer_opts = {"path": path} if path else {}
    if mode == "overwrite":
        df.write.mode("overwrite").option("path", path or new_path(spark, "table")).saveAsTable(table)
        return True
    if exists:
        cast_to_table(df, spark, table).write.insertInto(table, overwrite=truncate)
    else:
        df.write.mode("errorifexists").options(**writer_opts).saveAsTable(table)
    return True


def new_readings_only(df: DataFrame, existing: DataFrame, key: list[str], order: str = "ingestionDatetime",
                      range_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` (null-safe) is not in ``existing``, one per key (earliest ``order``).

    The per-key pick is a mergeable min, and the null-safe anti-join shuffles
    both sides on the key, so a hot station does not concentrate in one task.

    With ``range_column`` (a key column), only existing rows inside the range of
    that column among the new rows (or with it null, when new rows have nulls)
    take part: a filter the scan pushes down, so a load reads the slice of the
    table it can collide with instead of the whole table.
    """
    payload = [c for c in df.columns if c not in key]
    first = (df.groupBy(*key).agg(F.min(F.struct(F.col(order).isNull(), F.col(order),
                                                 *[F.col(c) for c in payload if c != order])).alias("_m")))
    first = first.select(*key, *[F.col(f"_m.{c}").alias(c) for c in payload])
    old_rows = existing.select(*key)
    if range_column is not None:
        bounds = df.agg(F.min(range_column).alias("lo"), F.max(range_column).alias("hi"),
                        F.max(F.col(range_column).isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows")).first()
        log.info("checking %d incoming rows against existing rows between %s and %s",
                 bounds["rows"], bounds["lo"], bounds["hi"])
        within = F.lit(False)
        if bounds["lo"] is not None:
            within = (F.col(range_column) >= F.lit(bounds["lo"])) & (F.col(range_column) <= F.lit(bounds["hi"]))
        if bounds["nulls"]:
            within = within | F.col(range_column).isNull()
        old_rows = old_rows.where(within)
    new = first.alias("_new")
    old = old_rows.alias("_old")
    cond = None
    for k in key:
        term = F.col(f"_new.`{k}`").eqNullSafe(F.col(f"_old.`{k}`"))
        cond = term if cond is None else cond & term
    return new.join(old, cond, "left_anti").select(*[F.col(f"_new.`{c}`").alias(c) for c in df.columns])


def replace_table_location(spark: SparkSession, table: str, df: DataFrame, path: str) -> None:
    """Point ``table`` at a new version of its rows written to ``path``.

    Spark cannot overwrite a table while reading it, so a table rebuilt from its
    own rows (an upsert) is written to a fresh path first; the catalog entry is
    then replaced. Earlier versions stay where they were written.
    """
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
