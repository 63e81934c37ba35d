"""Long strings that occur more than once, found by radix passes over the corpus's suffixes.

Suffixes are ordered only through a threshold of bytes, most significant digit first, and
only those that still share their digits with another go on to the next pass. Groups left
after the last pass are exactly the repeated strings of that length.

The digits are hashes, and a digit stands for neighbouring suffixes where it can:

1. The first digit of a suffix is the smallest hash of the short grams in its first
   ``length`` bytes. Equal strings have equal smallest grams, and neighbouring suffixes share
   theirs, so a document is a few blocks of suffixes and not one row per byte.
2. The second digit is the whole block. Equal blocks repeat from end to end.
3. The third digit, only where different blocks met under one first digit, is the suffix's
   own ``length`` bytes. The blocks of one first digit are ordered in one task; where very
   many met, their suffixes are counted across tasks instead.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.session import materialize

GRAM = 64
#: Suffixes hashed at a time; a longer text is taken in parts, which only cuts some blocks in two.
PART = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and the powers of the hash base and of its inverse."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)), powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any substring of ``data``, modulo 2**64, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables(PART + 4096)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes."""
        return _mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in each window of ``width`` values."""
    n = len(values) - width + 1
    packed = (values >> np.uint64(20) << np.uint64(20)) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = packed
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64((1 << 20) - 1)).astype(np.int64)


def _parts(data: np.ndarray, length: int):
    """(offset, bytes) of the parts of a text; each suffix of at least ``length`` bytes starts in one."""
    for begin in range(0, len(data) - length + 1, PART):
        yield begin, data[begin:begin + PART + length - 1]


def _bytes_of(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(t.as_buffer(), np.uint8) for t in column.cast(pa.binary())]


def _blocks_of(data: np.ndarray, length: int):
    """(start, suffixes, first digit, second digit) of each block of a text."""
    for begin, part in _parts(data, length):
        hashes = Hashes(part)
        grams = hashes.windows(GRAM)
        smallest = _first_smallest(grams, length - GRAM + 1)
        starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        sizes = np.diff(np.append(starts, len(smallest)))
        yield begin + starts, sizes, grams[smallest[starts]], hashes.of(starts, starts + sizes + length - 1)


def _block_rows(length: int):
    """Rows of the first pass. A block that repeats within its own part of a text is entered once.

    ``copies`` says whether it has a copy there; the stretches that such blocks fill are rows
    without digits, known to repeat already.
    """
    def rows(batches):
        for b in batches:
            for row, data in zip(b.column("row").to_pylist(), _bytes_of(b.column("text"))):
                for start, size, first, second in _blocks_of(data, length):
                    _, one, kind, n = np.unique(second, return_index=True, return_inverse=True, return_counts=True)
                    again = n[kind] > 1
                    yield _block_batch(row, start[one], size[one], first[one], second[one], np.minimum(n, 2))
                    if again.any():
                        edge = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
                        i, j = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
                        none = np.zeros(len(i), np.uint64)
                        yield _block_batch(row, start[i], start[j] + size[j] - start[i], none, none, np.zeros(len(i)))

    return _gathered(rows)


def _block_batch(row, start, size, first, second, copies) -> pa.RecordBatch:
    return batch(row=np.full(len(start), row), start=start.astype(np.int32), size=size.astype(np.int32),
                 first=first.view(np.int64), second=second.view(np.int64), copies=copies.astype(np.int8))


def _gathered(rows):
    """Join the many small batches that ``rows`` yields into larger ones."""
    def work(batches):
        held, n = [], 0
        for b in rows(batches):
            held.append(b)
            n += b.num_rows
            if n >= 20_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return work


def _third_rows(length: int):
    """What the third pass needs of each block that is asked for: its bytes, or the digit of each suffix."""
    def rows(batches):
        for b in batches:
            texts = _bytes_of(b.column("text"))
            for row, data, asked in zip(b.column("row").to_pylist(), texts, b.column("asked").to_pylist()):
                for block in asked:
                    start, size, alone = block["start"], block["size"], block["alone"]
                    part = data[start:start + size + length - 1]
                    if block["spread"]:
                        digits = Hashes(part).windows(length).view(np.int64)
                        yield batch(row=np.full(size, row), start=np.arange(start, start + size, dtype=np.int32),
                                    alone=np.full(size, alone), digit=digits, part=pa.nulls(size, pa.binary()))
                    else:
                        yield batch(row=[row], start=pa.array([start], pa.int32()), alone=[alone],
                                    digit=[block["first"]], part=pa.array([part.tobytes()], pa.binary()))

    return _gathered(rows)


def _ordered(length: int):
    """Suffixes that repeat among the blocks of one first digit, as spans; blocks come ordered by that digit."""
    def spans(group):
        hashes = [Hashes(np.frombuffer(part, np.uint8)).windows(length) for _, _, _, part in group]
        _, kind, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again, at = n[kind] > 1, 0
        for (row, start, alone, _), h in zip(group, hashes):
            if alone:
                edge = np.diff(np.concatenate([[0], again[at:at + len(h)].astype(np.int8), [0]]))
                for i, j in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
                    yield row, start + i, start + j - 1 + length
            at += len(h)

    def work(batches):
        digit, group = None, []
        for b in batches:
            found = []
            for d, *block in zip(*(b.column(c).to_pylist() for c in ("digit", "row", "start", "alone", "part"))):
                if d != digit:
                    found += spans(group) if group else ()
                    digit, group = d, []
                group.append(block)
            yield _span_batch(found)
        yield _span_batch(list(spans(group)) if group else [])

    return work


def _span_batch(spans: list[tuple]) -> pa.RecordBatch:
    row, start, end = zip(*spans) if spans else ((), (), ())
    return batch(row=pa.array(row, pa.int64()), start=pa.array(start, pa.int32()), end=pa.array(end, pa.int32()))


def repeated_spans(texts: DataFrame, length: int, max_blocks: int = 8192) -> DataFrame:
    """(row, start, end) whose union covers exactly the strings of ``length`` bytes that also start elsewhere.

    ``texts`` has (row, text) as ``texts_of`` returns them. Spans may overlap. First digits
    under which more than ``max_blocks`` different blocks meet, some megabytes, are not ordered
    in one task.
    """
    long_enough = texts.where(F.octet_length("text") >= length).select("row", "text")
    found = materialize(map_batches(long_enough, _block_rows(length),
                                    "row long, start int, size int, first long, second long, copies byte"))
    end = (F.col("start") + F.col("size") + length - 1).alias("end")
    known = found.where("copies = 0").select("row", "start", end)
    # First pass: digits that more than one block has; mixed where these blocks differ.
    met = (found.where("copies > 0").groupBy("first")
           .agg(F.sum("copies").alias("n"), F.min("second").alias("low"), F.max("second").alias("high"))
           .where("n > 1").select("first", (F.col("low") != F.col("high")).alias("mixed")))
    blocks = materialize(found.where("copies > 0").join(met, "first"))
    # Second pass: equal blocks repeat as a whole; one of each kind goes on if its first digit is mixed.
    kinds = materialize(blocks.groupBy("first", "second", "mixed")
                        .agg(F.sum("copies").alias("n"), F.min(F.struct("row", "start", "size")).alias("one")))
    whole = (blocks.join(kinds.where("n > 1").select("first", "second"), ["first", "second"])
             .select("row", "start", end))
    # Third pass.
    mixed = kinds.where("mixed")
    spread = mixed.groupBy("first").count().select("first", (F.col("count") > max_blocks).alias("spread"))
    asked = (mixed.join(spread, "first").select("one.*", "first", (F.col("n") == 1).alias("alone"), "spread")
             .groupBy("row").agg(F.collect_list(F.struct("start", "size", "first", "alone", "spread")).alias("asked")))
    third = materialize(map_batches(long_enough.join(asked, "row"), _third_rows(length),
                                    "row long, start int, alone boolean, digit long, part binary"))
    ordered = map_batches(third.where("part IS NOT NULL").repartition("digit").sortWithinPartitions("digit"),
                          _ordered(length), "row long, start int, end int")
    counted = third.where("part IS NULL").select("row", "start", "alone", "digit")
    again = counted.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit")
    single = (counted.where("alone").join(again, "digit")
              .select("row", "start", (F.col("start") + length).alias("end")))
    return known.unionByName(whole).unionByName(ordered).unionByName(single)


def remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Every document without the strings of ``length`` bytes that also start anywhere else in the corpus.

    Texts count as UTF-8 bytes. A byte goes if any repeated string covers it, also in the first
    document that has it; matches never cross documents. Returns per row of ``docs`` (doc_id,
    text): doc_id, row (see ``texts_of``), n_bytes, n_removed, n_spans (removed stretches) and
    kept (binary; a character cut in two leaves single bytes). Null and empty texts are kept as
    empty, repeated rows repeat each other, and an empty table gives an empty result.
    """
    texts = texts_of(docs)
    spans = (repeated_spans(texts, length).groupBy("row")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def work(batches):
        for b in batches:
            kept, removed, stretches = [], [], []
            for text, found in zip(b.column("text").cast(pa.binary()).to_pylist(), b.column("spans").to_pylist()):
                left, at, gone, n = [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > at or not n:
                        left.append(text[at:start])
                        n += 1
                        at = start
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.append(b"".join(left) + text[at:])
                removed.append(gone)
                stretches.append(n)
            yield batch(doc_id=b.column("doc_id"), row=b.column("row"),
                        n_bytes=pa.array([len(k) + g for k, g in zip(kept, removed)], pa.int64()),
                        n_removed=pa.array(removed, pa.int64()), n_spans=pa.array(stretches, pa.int64()),
                        kept=pa.array(kept, pa.binary()))

    return map_batches(texts.join(spans, "row", "left"), work,
                       "doc_id long, row long, n_bytes long, n_removed long, n_spans long, kept binary")


def as_text(found: DataFrame) -> DataFrame:
    """(doc_id, row, text) of what ``remove_repeats`` kept, without the halves of characters that it cut in two."""
    def work(batches):
        for b in batches:
            texts = [x.decode("utf-8", "ignore") for x in b.column("kept").to_pylist()]
            yield batch(doc_id=b.column("doc_id"), row=b.column("row"), text=pa.array(texts, pa.string()))

    return map_batches(found.select("doc_id", "row", "kept"), work, "doc_id long, row long, text string")
