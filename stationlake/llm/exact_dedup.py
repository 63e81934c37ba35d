"""Exact duplicates by an extendible-hash index on shared files.

Texts are entries of an index that is written once. Its directory starts as one bucket and
doubles where a bucket holds too many entries, so buckets follow the data's key ranges. Each
bucket has an owner task, which walks the chain of entries of each key and compares their bytes.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.session import new_path

#: Leading key bits that the directory may use: at most 65,536 buckets, whose sizes the driver holds.
DEPTH = 16


def directory(sizes: dict[int, int], capacity: int) -> list[int]:
    """Bucket number of each of the 2**DEPTH key prefixes.

    ``sizes`` has the entries of each prefix. A bucket over ``capacity`` is split by the next
    key bit, which doubles the directory where no bucket was split so deep before.
    """
    counts = np.zeros(1 << DEPTH, np.int64)
    counts[list(sizes)] = list(sizes.values())
    totals = np.concatenate([[0], np.cumsum(counts)])
    slots, open_buckets, n = [0] * (1 << DEPTH), [(0, 1 << DEPTH)], 0
    while open_buckets:
        begin, end = open_buckets.pop()
        if totals[end] - totals[begin] > capacity and end - begin > 1:
            middle = (begin + end) // 2
            open_buckets += [(middle, end), (begin, middle)]
        else:
            slots[begin:end] = [n] * (end - begin)
            n += 1
    return slots


def _entries(batches):
    """One entry per distinct text of a batch, which also stands for its copies in the batch."""
    number = itertools.count(TaskContext.get().partitionId() << 40)
    for b in batches:
        ids, texts = b.column("doc_id").to_pylist(), b.column("text")
        codes = texts.dictionary_encode().indices.to_numpy()
        leaders: dict[int, int] = {}
        for i, code in enumerate(codes.tolist()):
            lead = leaders.get(code)
            if lead is None or ids[i] is not None and (ids[lead] is None or ids[i] < ids[lead]):
                leaders[code] = i
        entry = np.fromiter(itertools.islice(number, len(leaders)), np.int64, len(leaders))
        leads = np.zeros(len(ids), bool)
        leads[list(leaders.values())] = True
        place = np.empty(len(leaders), np.int64)
        place[list(leaders)] = np.arange(len(leaders))
        copies = np.bincount(codes, minlength=len(leaders))
        yield batch(doc_id=b.column("doc_id"), row=b.column("row"), entry=entry[place[codes]], leads=leads, copies=copies[codes],
                    key=b.column("key"), sha=b.column("sha"),
                    text=pa.array(texts.to_pylist(), pa.string(), mask=~leads))


def _chains(batches):
    """Entries of equal text, found along the chain of each key; batches come ordered by key, then doc_id."""
    key, chain = None, []

    def results():
        for text, keep, members, size in chain:
            for member in members:
                yield member, members[0], keep, size

    for b in batches:
        found = []
        for k, i, entry, copies, text in zip(*(b.column(c).to_pylist() for c in ("key", "doc_id", "entry", "copies", "text"))):
            if k != key:
                found += results()
                key, chain = k, []
            for link in chain:
                if link[0] == text:
                    link[2].append(entry)
                    link[3] += copies
                    break
            else:
                chain.append([text, i, [entry], copies])
        yield _columns(found)
    yield _columns(list(results()))


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    entry, winner, keep, size = zip(*rows) if rows else ((), (), (), ())
    return batch(entry=pa.array(entry, pa.int64()), winner=pa.array(winner, pa.int64()),
                 keep_id=pa.array(keep, pa.int64()), group_size=pa.array(size, pa.int64()))


def exact_duplicates(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after every run of ASCII white space became one space. Of
    equal texts the row with the smallest doc_id stays; a null id comes last, and of rows that
    repeat the same id and text one stays. Null and empty texts are equal. Returns per row of
    ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text) and row (see ``texts_of``). An empty table gives an empty result.

    A batch's copies enter the index as one entry, so a text that fills much of the corpus
    reaches its owner a few times per task and not once per document.
    """
    spark = docs.sparkSession
    text = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    keyed = (texts_of(docs).select("doc_id", "row", text.alias("text"))
             .select("doc_id", "row", "text", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("sha")))
    path = new_path(spark, "text-index")
    (map_batches(keyed, _entries, "doc_id long, row long, entry long, leads boolean, copies long, key long, sha string, text string")
     .write.parquet(path))
    index = spark.read.parquet(path)

    prefix = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    leaders = index.where("leads")
    sizes = leaders.groupBy(prefix.alias("prefix")).count()
    slots = directory({r["prefix"]: r["count"] for r in sizes.collect()}, capacity)
    buckets = spark.createDataFrame(list(enumerate(slots)), "prefix int, bucket int")
    owned = (leaders.select("key", "doc_id", "entry", "copies", "text", prefix.alias("prefix"))
             .join(F.broadcast(buckets), "prefix").drop("prefix")
             .repartitionById(max(slots) + 1, F.col("bucket"))
             .sortWithinPartitions("key", F.asc_nulls_last("doc_id"), "entry").drop("bucket"))
    groups = map_batches(owned, _chains, "entry long, winner long, keep_id long, group_size long")
    return (index.select("doc_id", "row", "entry", "leads", "sha").join(groups, "entry")
            .select("doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("entry") == F.col("winner"))).alias("kept"),
                    F.col("sha").alias("text_sha256"), "row"))
