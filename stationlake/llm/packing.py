"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import materialize, ship_package

CAPACITIES = (512, 1024, 2048, 4096, 8192)


def best_fit(sizes: list[int], capacities: tuple[int, ...], overhead: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece; ``sizes`` come in descending order and fit the largest capacity.

    A piece goes where it leaves least room. If it fits nowhere, a bin is opened whose cost,
    its length and a fixed ``overhead`` per sequence, is least per token that it can still take
    from this piece and the smaller ones to come.
    """
    room: list[tuple[int, int]] = []
    used: list[int] = []
    left, places = sum(sizes), []
    for size in sizes:
        left -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in capacities if c >= size), key=lambda c: ((c + overhead) / max(1, size + min(c - size, left)), c))
            number = len(used)
            used.append(0)
        places.append((number, used[number]))
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return places


def pack(counts: DataFrame, capacities: tuple[int, ...] = CAPACITIES, overhead: int = 16, rows: int = 2048) -> DataFrame:
    """Where each piece of each document stands in the packed sequences.

    ``counts`` has (doc_id, n_tokens). A document longer than the largest capacity is cut into
    pieces of that length and a rest. Returns one row per piece: sequence (id), capacity,
    filled (tokens in the sequence), at (the piece's place in it), doc_id, piece_start and
    piece_tokens. No token is dropped or cut off; documents without tokens (or with a null
    count) have one piece of 0 tokens. Repeated rows are packed each; an empty table gives an
    empty result.

    Pieces are dealt at random into shards of about ``rows`` pieces, which are packed apart. A
    shard ends with a few half-empty sequences, and each sequence is at last cut down to the
    smallest capacity that holds its contents.
    """
    spark, largest = counts.sparkSession, max(capacities)
    ship_package(spark)
    tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(largest).cast("long"))
    pieces = (counts.select(F.col("doc_id").cast("long").alias("doc_id"), tokens.alias("n"), F.explode(starts).alias("piece_start"))
              .select("doc_id", "piece_start", F.least(F.col("n") - F.col("piece_start"), F.lit(largest)).alias("piece_tokens")))
    pieces = materialize(pieces)
    shards = max(1, pieces.count() // rows)

    def work(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["piece_tokens", "doc_id", "piece_start"], ascending=[False, True, True])
        places = best_fit(shard["piece_tokens"].tolist(), capacities, overhead)
        number = pd.Series([p[0] for p in places], index=shard.index)
        filled = shard["piece_tokens"].groupby(number).sum()
        capacity = filled.map(lambda n: min(c for c in capacities if c >= n))
        return pd.DataFrame({"sequence": shard["shard"].astype("int64") * (1 << 32) + number, "capacity": number.map(capacity),
                             "filled": number.map(filled), "at": [p[1] for p in places], "doc_id": shard["doc_id"],
                             "piece_start": shard["piece_start"], "piece_tokens": shard["piece_tokens"]})

    shard = F.pmod(F.xxhash64("doc_id", "piece_start"), F.lit(shards)).cast("int")
    return (pieces.withColumn("shard", shard).groupBy("shard")
            .applyInPandas(work, "sequence long, capacity int, filled long, at long, doc_id long, piece_start long, piece_tokens long"))
