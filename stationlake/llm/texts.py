"""Input handling shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import ship_package

#: Arrow batches passed to Python hold at most so many bytes, so that a task's memory follows
#: its longest text and not its number of rows.
BATCH_BYTES = 8 << 20


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """Identifies a row of a table of documents by its id and text."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.coalesce(F.col(text).cast("string"), F.lit("")))


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row) of a table of documents; other columns are left behind.

    A null text counts as empty. ``row`` is the ``row_key``, so rows that share an id are told
    apart; exact repeats of a row share it, and what is found for one holds for the others.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), row_key().alias("row"))


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of bounded size and this package available to the workers."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)
    return df.mapInArrow(work, schema)


def batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))
