"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in at most ``max_bits`` bits agree on some choice of whole blocks of
bits. Every such choice is an upper node of the index: the pattern that its members share under
a mask. Below it, members stand in Gray order, where neighbours differ in few bits, and are cut
into runs; a run keeps the bits that all of its members share. Two runs are compared only if
the bits shared on both sides differ in few enough places, so most are dismissed as a whole.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.forest import flatten, unite
from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.operators.graph import connected
from stationlake.session import materialize

#: Documents in one run of the index, and row pairs compared at a time.
RUN, PAIRS = 32, 1 << 19


def fingerprint(text: bytes, width: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's shingles of ``width`` words.

    Words are what white space (ASCII) leaves between it, with A-Z in lower case; a text of
    fewer words is one shingle and a text without words has fingerprint 0. Repeated shingles
    count each time. A bit is set if more than half of the shingles' XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, row, fp) for every row of ``docs``; fp holds the 64 bits as a signed long."""
    def work(batches):
        for b in batches:
            fps = [fingerprint(t.as_buffer().to_pybytes(), width) for t in b.column("text").cast(pa.binary())]
            yield batch(doc_id=b.column("doc_id"), row=b.column("row"), fp=np.array(fps, np.uint64).view(np.int64))

    return map_batches(texts_of(docs), work, "doc_id long, row long, fp long")


def _blocks(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` dealt into ``parts`` masks of neighbouring bits."""
    bits = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << i for i in part.tolist()) for part in np.array_split(bits, parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def linked(fps: DataFrame, max_bits: int, max_group: int = 20_000, splits: int = 1) -> DataFrame:
    """Pairs (a, b) that join all fingerprints within ``max_bits`` bits of each other, directly or by others.

    ``fps`` holds distinct fingerprints (fp). Two that differ in ``max_bits`` bits agree on at
    least two of ``max_bits + 2`` blocks, so each goes to the groups of all its pairs of blocks.
    A group of more than ``max_group`` fingerprints is split further by blocks of its other
    bits, of which again one must agree, at most ``splits`` times: each time multiplies its rows.
    Groups that are still large then are dealt into parts, and each pair of parts is a group of its own.
    """
    spark = fps.sparkSession
    blocks = _blocks((1 << 64) - 1, max_bits + 2)
    masks = [a | b for a, b in combinations(blocks, 2)]
    groups = fps.select(F.explode(F.array([F.struct(F.lit(_signed(m)).alias("mask"),
                                                    F.col("fp").bitwiseAND(_signed(m)).alias("pattern"))
                                           for m in masks])).alias("node"), "fp").select("node.*", "fp")
    found = None
    while masks:
        large = materialize(groups.groupBy("mask", "pattern").count().where(F.col("count") > max_group)
                            .select("mask", "pattern", F.ceil(F.col("count") / max_group).alias("parts")))
        split = {r["mask"] for r in large.select("mask").distinct().collect()}
        finer = {_signed(m): [m | x for x in _blocks(~m & (1 << 64) - 1, max_bits + 1) if x]
                 for m in masks if _signed(m) in split and splits}
        rest = groups.join(large, ["mask", "pattern"], "left_anti") if split else groups
        if split and not finer:
            rest = rest.unionByName(_dealt(groups, large))
        pairs = _compare(rest, max_bits)
        found = pairs if found is None else found.unionByName(pairs)
        if not finer:
            break
        below = spark.createDataFrame([(m, _signed(x)) for m, xs in finer.items() for x in xs], "mask long, finer long")
        groups = (groups.join(large.drop("parts"), ["mask", "pattern"]).join(F.broadcast(below), "mask")
                  .select(F.col("finer").alias("mask"), F.col("fp").bitwiseAND(F.col("finer")).alias("pattern"), "fp"))
        groups, splits = materialize(groups), splits - 1
        masks = [x for xs in finer.values() for x in xs]
    return found


def _dealt(groups: DataFrame, large: DataFrame) -> DataFrame:
    """The fingerprints of ``large`` groups in a group for each pair of the group's ``parts``."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pair = F.xxhash64("pattern", F.least("part", "other"), F.greatest("part", "other"))
    return (groups.join(large, ["mask", "pattern"]).withColumn("part", F.pmod(F.xxhash64("fp"), "parts"))
            .withColumn("other", other).select("mask", pair.alias("pattern"), "fp"))


def _compare(groups: DataFrame, max_bits: int) -> DataFrame:
    """Pairs within each (mask, pattern) group that join its linked fingerprints; at most one per fingerprint."""
    gray = F.col("fp")
    for shift in (1, 2, 4, 8, 16, 32):  # rank in Gray order: each bit is the parity of the bits from it upwards
        gray = gray.bitwiseXOR(F.shiftrightunsigned(gray, shift))
    ordered = (groups.select("mask", "pattern", "fp", gray.alias("rank")).repartition("mask", "pattern")
               .sortWithinPartitions("mask", "pattern", "rank").drop("rank"))

    def work(batches):
        rest = None
        for b in batches:
            rows = np.stack([b.column(c).to_numpy() for c in ("mask", "pattern", "fp")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            change = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
            done = change[-1] + 1 if len(change) else 0  # the last group may go on in the next batch
            yield batch(**_links(rows[:, :done], max_bits))
            rest = rows[:, done:]
        if rest is not None:
            yield batch(**_links(rest, max_bits))

    return map_batches(ordered, work, "a long, b long")


def _links(rows: np.ndarray, max_bits: int) -> dict[str, np.ndarray]:
    """Joining pairs of whole groups, given as columns (mask, pattern, fingerprint) in index order."""
    fps = rows[2].view(np.uint64)
    if len(fps) < 2:
        return {"a": rows[2][:0], "b": rows[2][:0]}
    new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
    group = np.cumsum(new) - 1
    place = np.arange(len(fps)) - np.flatnonzero(new)[group]
    first = np.flatnonzero(place % RUN == 0)
    size = np.diff(np.append(first, len(fps)))
    ones, any_ = np.bitwise_and.reduceat(fps, first), np.bitwise_or.reduceat(fps, first)
    shared, owner = ~(ones ^ any_), group[first]
    root = np.arange(len(fps))
    for step in range(len(first)):
        left = np.flatnonzero(owner[step:] == owner[:len(owner) - step])
        if not len(left):
            break
        right = left + step
        near = np.bitwise_count((ones[left] ^ ones[right]) & shared[left] & shared[right]) <= max_bits
        if not step:
            near &= size[left] > 1
        left, right = left[near], right[near]
        for i in range(0, len(left), PAIRS // RUN ** 2):
            _unite(root, fps, first, size, left[i:i + PAIRS // RUN ** 2], right[i:i + PAIRS // RUN ** 2], max_bits)
    root = flatten(root)
    joined = np.flatnonzero(root != np.arange(len(fps)))
    return {"a": rows[2][root[joined]], "b": rows[2][joined]}


def _unite(root, fps, first, size, left, right, max_bits) -> None:
    """Compare the members of runs ``left`` and ``right`` pairwise and hang linked ones under one root."""
    counts = size[left] * size[right]
    pair = np.repeat(np.arange(len(left)), counts)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    a, b = first[left][pair] + at // size[right][pair], first[right][pair] + at % size[right][pair]
    near = (a < b) & (np.bitwise_count(fps[a] ^ fps[b]) <= max_bits)
    unite(root, a[near], b[near])


def near_duplicates(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """Fingerprint and group of every document.

    Returns, per row of ``docs`` (doc_id, text): doc_id, row (see ``texts_of``), fingerprint (16
    hex digits), component_id (smallest doc_id that links lead to, itself included) and kept
    (true for one document of each group, the one with the smallest doc_id). Null and empty
    texts have fingerprint 0 and link like any other. A null doc_id comes last: it stays and names a
    group only where all ids are null. Repeated rows share their result, and an empty table gives an
    empty result.
    """
    rows = materialize(fingerprints(docs, width))
    classes = materialize(rows.groupBy("fp").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")))
    component = connected(linked(classes.select("fp"), max_bits))
    named = (classes.join(component, classes["fp"] == component["node"], "left")
             .select("fp", F.coalesce("component", "fp").alias("component"), "first"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    found = named.select("fp", "component").join(smallest, "component").select("fp", "first")
    return (rows.join(found, "fp")
            .select("doc_id", "row", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")))
