"""Reading landed CSV folders as text, matching columns by each file's own header.

Spark's CSV reader applies one schema by position to every file. Landed files may come from
writers with a different column order, so the first line of each file is looked at beforehand, and
files with the same header are read together. The rows themselves are read once.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CSV_READ_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"', "quote": '"',
                    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}


def empty_text_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def landed_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header; only the names of files and their first lines are read."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    java, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = java.org.apache.hadoop.io.compress.CompressionCodecFactory(settings)

    def header(file: str) -> tuple[str, ...]:
        place = java.org.apache.hadoop.fs.Path(file)
        stream = place.getFileSystem(settings).open(place)
        try:
            codec = codecs.getCodec(place)
            text = java.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return tuple(next(csv.reader([java.java.io.BufferedReader(text).readLine() or ""]), ()))
        finally:
            stream.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:  # an empty file has neither header nor rows
                found.setdefault(names, []).append(file)
    return found


def read_landing(spark: SparkSession, path: str, columns: list[str], partition_columns: list[str] | None = None,
                 infer: bool = False, allow_extra: bool = False) -> DataFrame:
    """Rows of every CSV file under ``path`` as text columns ``columns``, matched by header name.

    * A file whose header names are not exactly ``columns`` (in any order) fails the read;
      with ``allow_extra`` a header only has to contain them (other columns are dropped).
    * A missing folder gives an empty frame, without error.
    * Empty text and null both come back as null.
    * ``partition_columns`` (``name=value`` folders) are returned as text after ``columns``.
    * ``infer`` casts each column to the narrowest type all its values convert to
      (see :func:`infer_types`); by default every column stays text.
    """
    partition_columns = partition_columns or []
    try:
        headers = landed_headers(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_text_frame(spark, columns + partition_columns)
        raise
    result = empty_text_frame(spark, columns + partition_columns) if not headers else None
    for names, files in headers.items():
        named = [n for n in names if n]  # a blank name keeps its place in the row
        if set(columns) - set(named) if allow_extra else sorted(named) != sorted(columns):
            raise ValueError(f"landed header does not match {columns}: {files[0]}")
        reader = spark.read.options(**CSV_READ_OPTIONS | {"header": "true"}).schema(", ".join(f"_c{i} string" for i in range(len(names))))
        rows = (reader.option("basePath", path) if partition_columns else reader).csv(files)
        rows = rows.select(*(F.nullif(F.col(f"_c{names.index(c)}"), F.lit("")).alias(c) for c in columns),
                           *(F.col(p).cast("string").alias(p) for p in partition_columns))
        result = rows if result is None else result.unionByName(rows)
    return infer_types(result) if infer else result


# Types tried, narrowest first, when inferring column types of landed text.
_INFERRED_TYPES = ["bigint", "double", "boolean", "timestamp"]


def infer_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast text columns to the narrowest type every non-null value converts to.

    One aggregation counts, per column and type, the values that convert; the
    small result picks the casts. Text that is numeric, such as an id ``00123``,
    becomes a number, so ids should be excluded through ``columns``.
    """
    columns = columns if columns is not None else df.columns
    aggs = [F.count(F.col(f"`{c}`")).alias(f"{c}__n") for c in columns]
    aggs += [F.count(F.col(f"`{c}`").try_cast(t)).alias(f"{c}__{t}") for c in columns for t in _INFERRED_TYPES]
    counts = df.agg(*aggs).first()
    chosen = {}
    for c in columns:
        n = counts[f"{c}__n"]
        chosen[c] = next((t for t in _INFERRED_TYPES if n and counts[f"{c}__{t}"] == n), "string")
    return df.select(*[F.col(f"`{c}`").try_cast(chosen[c]).alias(c) if chosen.get(c, "string") != "string"
                       else F.col(f"`{c}`") for c in df.columns])
