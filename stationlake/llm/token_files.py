"""Token ids on disk: ORC files in document order, and reading them back.

ORC writes integers in runs, keeps an index per row group and a Bloom filter of the document
ids, so a reader takes single stripes, skips those without the ids it looks for, and reads
stripes in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.llm.token_counts import specials_of
from stationlake.llm.tokenizer import read_text, word_encoder
from stationlake.llm.words import WordCache, token_ids

_caches: dict[int, WordCache] = {}


def encode(docs: DataFrame, definition_file: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, start, ids) of every row of ``docs``: the tokenizer library's ids of the whole text, then ``end_id``.

    ``start`` counts the ids of the rows before it in its partition.
    """
    definition = read_text(definition_file)
    specials = specials_of(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    tail = [] if end_id is None else [end_id]

    def ids(batches):
        text = shared.value
        cache = _caches.get(key := hash(text))
        if cache is None:
            cache = _caches[key] = WordCache(word_encoder(text))
        start = 0
        for b in batches:
            found = token_ids(b.column("text"), cache, specials)
            ends = found.offsets.to_numpy()[1:]
            values = np.insert(found.values.to_numpy(), np.repeat(ends, len(tail)), np.tile(tail, len(ends))) \
                if tail else found.values.to_numpy()
            starts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1) * len(tail)]).astype(np.int32)
            yield batch(doc_id=b.column("doc_id"), start=start + starts[:-1].astype(np.int64),
                        ids=pa.ListArray.from_arrays(pa.array(starts), pa.array(values)))
            start += len(values)

    return map_batches(docs.select("doc_id", "text"), ids, "doc_id long, start long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None) -> None:
    """Write (doc_id, part, start, n_tokens, ids) of every row of ``docs`` as ORC files under ``path``, by ascending doc_id.

    ``part`` numbers the files in document order and ``start`` counts the ids before a row in
    its file, so that the order is in the data and not in file names. Rows are dealt by ranges
    of doc_id before they are encoded; a range is one file. A null id sorts first, and rows
    that share an id by text.
    """
    ordered = texts_of(docs).repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    (encode(ordered, tokenizer, end_id).select("doc_id", F.spark_partition_id().alias("part"), "start",
                                                F.size("ids").alias("n_tokens"), "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) as written; ``start`` now counts the ids of all rows before, in all files."""
    rows = spark.read.schema("doc_id long, part int, start long, n_tokens int, ids array<int>").orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    # One row per file, so small enough for every executor.
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of the ids."""
    def sums(batches):
        for b in batches:
            ids = b.column("ids")
            raw = ids.values.to_numpy(zero_copy_only=False).astype("<u4").view(np.uint8)
            at = ids.offsets.to_numpy().astype(np.int64) * 4
            yield batch(doc_id=b.column("doc_id"), start=b.column("start"), n_tokens=b.column("n_tokens"),
                        ids_crc32=pa.array([zlib.crc32(raw[i:j]) for i, j in zip(at, at[1:])], pa.int64()))

    return map_batches(tokens, sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
