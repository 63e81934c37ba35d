"""Near-duplicate vectors by a forest of random-projection trees, and dense groups of them as a whole.

A tree splits the vectors at the median of their projections on a random direction, then each half at
its own median, and so on down to leaves of bounded size. A vector that lies close to a split also
goes to a leaf on its other side. Linked vectors can still be parted, so there are many trees with
directions of their own. Where more vectors lie close together than a leaf should hold, splits
would only tear them apart: all of them are compared with all that they can link with, once. Only
vectors that share a group or leaf are compared, and every such comparison is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.forest import flatten, unite
from stationlake.llm.texts import batch, map_batches
from stationlake.operators.graph import connected
from stationlake.session import materialize


#: Dense groups have numbers below this one, leaves have higher ones.
LEAVES = 1 << 40
#: Sampled vectors that stand for a leaf or a dense group.
SAMPLED = 16


@dataclass
class Tree:
    """Splits of one tree: a direction for each level, and a median for each node, level by level."""

    directions: np.ndarray
    medians: np.ndarray

    def leaves(self, vectors: np.ndarray, overlap: float) -> np.ndarray:
        """Leaf of each vector, and the one behind the split it comes closest to, if that is nearer than ``overlap``."""
        sides = vectors @ self.directions.T
        own, gaps = np.zeros(len(vectors), np.int64), []
        for side in sides.T:
            gaps.append(side - self.medians[own])
            own = 2 * own + 1 + (gaps[-1] > 0)
        if not gaps:
            return np.stack([own, own], axis=1)
        gaps = np.abs(gaps)
        crossed, other = np.where(gaps.min(axis=0) < overlap, gaps.argmin(axis=0), -1), np.zeros_like(own)
        for level, side in enumerate(sides.T):
            other = 2 * other + 1 + ((side > self.medians[other]) ^ (crossed == level))
        return np.stack([own, other], axis=1)


def _tree(sample: np.ndarray, depth: int, draw: np.random.Generator) -> Tree:
    directions, medians, node = draw.standard_normal((depth, sample.shape[1])), [], np.zeros(len(sample), np.int64)
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    for level, side in enumerate((sample @ directions.T).T):
        order = np.lexsort([side, node])
        ends = np.cumsum(np.bincount(node, minlength=1 << level))
        starts = np.concatenate([[0], ends[:-1]])
        middle = side[order[np.minimum((starts + ends) // 2, len(order) - 1)]]
        below = side[order[np.maximum((starts + ends) // 2 - 1, 0)]]
        medians.append((middle + below) / 2)
        node = 2 * node + (side > medians[-1][node])
    return Tree(directions, np.concatenate([*medians, np.zeros(1 << depth)]))


def forest(sample: np.ndarray, depth: int, threshold: float, recall: float, seed: int = 11) -> tuple[list[Tree], float]:
    """Trees fitted to a sample of unit vectors, and the overlap of their splits.

    Beside each of some sampled vectors one is made up that links with it just so. Trees are added
    until a share of ``recall`` of these pairs meet in a leaf.
    """
    draw, width = np.random.default_rng(seed), sample.shape[1]
    if not depth or width < 2:
        return [_tree(sample, 0, draw)], 0.0
    some = sample[:2000]
    turn = draw.standard_normal(some.shape)
    turn -= (turn * some).sum(axis=1)[:, None] * some
    near = threshold * some + math.sqrt(1 - threshold ** 2) * turn / np.linalg.norm(turn, axis=1)[:, None]
    trees, parted, overlap = [], np.ones(len(some), bool), math.sqrt(2 * (1 - threshold) / width)
    while parted.mean() > 1 - recall:
        trees.append(_tree(sample, depth, draw))
        a, b = trees[-1].leaves(some, overlap), trees[-1].leaves(near, overlap)
        parted &= (a[:, :, None] != b[:, None, :]).all(axis=(1, 2))
    return trees, overlap


def _dense(sample: np.ndarray, threshold: float, least: float, chunk: int = 500) -> tuple[np.ndarray, float]:
    """Vectors around which at least ``least`` others of the sample link, and the share of the sample around none."""
    def linked(others: np.ndarray) -> np.ndarray:
        return sum((np.count_nonzero(sample @ others[i:i + chunk].T >= threshold, axis=1) for i in range(0, len(others), chunk)),
                   np.zeros(len(sample), np.int64))

    around, free, centres = linked(sample), np.ones(len(sample), bool), []
    while (around * free).max() > least:
        centres.append(sample[(around * free).argmax()])
        taken = free & (sample @ centres[-1] >= threshold)
        taken[(around * free).argmax()] = True
        free &= ~taken
        around -= linked(sample[taken])
    return np.array(centres).reshape(-1, sample.shape[1]), free.mean()


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, shorter ones filled up with zeros."""
    rows = np.zeros((len(column), width))
    for i, x in enumerate(column):
        values = x.values.to_numpy(zero_copy_only=False)
        rows[i, :len(values)] = values / np.abs(values).max()
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _join(root: np.ndarray, near: np.ndarray, start: int, to: int) -> None:
    """Unite the linked ones among rows from ``start`` and columns from ``to`` on.

    Each is first united with one that it links with, which leaves few links to follow.
    """
    some = np.flatnonzero(near.any(axis=1))
    unite(root, some + start, near[some].argmax(axis=1) + to if len(some) else some)
    some = np.flatnonzero(near.any(axis=0))
    unite(root, near[:, some].argmax(axis=0) + start, some + to)
    place = flatten(root)
    a, b = np.nonzero(near & (place[start:start + len(near), None] != place[to:]))
    unite(root, a + start, b + to)


def _compare(threshold: float, chunk: int = 256):
    """Links within one part of a group, or between two: for each vector, how many others it links with and one that joins them.

    A pair that meets in several groups is counted in one: the first dense group that one of the
    two is at home in, or else the leaf with the lowest number.
    """
    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        number, low, high = group[["leaf", "low", "high"]].iloc[0]
        unit, copies, home = np.stack(group["unit"].to_numpy()), group["copies"].to_numpy(float), group["home"].to_numpy()
        leaves = np.stack(group["leaves"].to_numpy()) if number >= LEAVES else None
        rows = int((group["part"] == low).sum())
        links, root = np.zeros(len(group)), np.arange(len(group))
        for start in range(0, rows, chunk):
            stop, to = min(start + chunk, rows), start if low == high else rows
            near = unit[start:stop] @ unit[to:].T >= threshold
            if low == high:
                near = np.triu(near, 1)
            if leaves is None:
                near &= np.minimum.outer(home[start:stop], home[to:]) == number
            else:
                a, b = np.nonzero(near)
                earlier = np.zeros(len(a), bool)
                for i in range(leaves.shape[1]):
                    for j in (i, i ^ 1):
                        earlier |= (leaves[a + start, i] == leaves[b + to, j]) & (leaves[a + start, i] < number)
                near[a[earlier], b[earlier]] = False
            links[start:stop] += near @ copies[to:]
            links[to:] += copies[start:stop] @ near
            _join(root, near, start, to)
        root, kind, some = flatten(root), group["kind"].to_numpy(), links > 0
        return pd.DataFrame({"kind": kind[some], "links": links[some].astype(np.int64), "root": kind[root[some]]})

    return work


def near_duplicates(embeddings: DataFrame, threshold: float, leaf: int = 1500, recall: float = 0.99,
                    sample: int = 20_000, part_bytes: int = 8 << 20) -> DataFrame:
    """Links of each vector with others of cosine similarity ``threshold`` or more, and its group.

    Returns per row of ``embeddings`` (vec_id, embedding): vec_id, n_links (other vectors that it
    links with), component_id (smallest vec_id that links lead to, itself included) and kept
    (vec_id = component_id). Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; vectors of different lengths compare as if filled up with
    zeros. Equal vectors are compared as one and count as many. An empty table gives an empty result.

    Leaves hold about ``leaf`` vectors, or more in very large tables: the splits and the dense groups
    are found in at most ``sample`` vectors, and each leaf and dense group has ``SAMPLED`` of them at
    least. There are as many trees as it takes for pairs right at the threshold to share a leaf with
    probability ``recall``; closer pairs are found more surely. In groups of more than a leaf's
    vectors that lie close together every link counts. Whatever outgrows ``part_bytes`` of vectors is
    dealt into parts, and each pair of parts is compared in a task of its own.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = materialize(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                                         F.when(usable, vector).alias("vector"))
                       .withColumn("kind", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    kinds = materialize(rows.where("kind IS NOT NULL").groupBy("kind")
                        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    n, width = kinds.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    chosen = _unit(kinds.orderBy("kind").select("vector").limit(sample).toArrow()["vector"].combine_chunks(), width)
    leaf = max(leaf, math.ceil(SAMPLED * n / len(chosen)))
    centres, rest = _dense(chosen, threshold, leaf * len(chosen) / n)
    others = chosen[(chosen @ centres.T < threshold).all(axis=1)]
    depth = max(0, math.ceil(math.log2(max(1, n * rest) / leaf))) if len(others) else 0
    reach = math.cos(min(2 * math.acos(threshold), math.pi)) - 1e-9  # what links with a vector near a centre is no farther from the centre
    shared = spark.sparkContext.broadcast((centres, *forest(others, depth, threshold, recall)))

    def index(batches):
        centres, trees, overlap = shared.value
        for b in batches:
            unit = _unit(b.column("vector"), width)
            close = np.hstack([unit @ centres.T, np.full((len(unit), 1), 2.0)])
            home = (close >= threshold).argmax(axis=1)
            free = home == len(centres)
            placed = np.hstack([number * LEAVES + tree.leaves(unit, overlap) for number, tree in enumerate(trees, 1)])
            leaves = [x if f else x[:0] for x, f in zip(placed, free)]
            groups = [np.append(np.flatnonzero(c), x) for c, x in zip(close[:, :-1] >= reach, leaves)]
            yield batch(kind=b.column("kind"), copies=b.column("copies"), home=np.where(free, LEAVES, home),
                        groups=pa.array(groups, pa.list_(pa.int64())), leaves=pa.array(leaves, pa.list_(pa.int64())),
                        unit=pa.array(list(unit), pa.list_(pa.float64())))

    indexed = map_batches(kinds.select("kind", "copies", "vector"), index,
                          "kind long, copies long, home long, groups array<long>, leaves array<long>, unit array<double>")
    placed = indexed.withColumn("leaf", F.explode(F.array_distinct("groups"))).drop("groups")
    parts = F.ceil(F.count("*") * 8 * width / part_bytes)
    # At most one row for each SAMPLED sampled vectors and tree, so small enough for every executor.
    large = materialize(placed.groupBy("leaf").agg(parts.alias("parts")).where("parts > 1"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = (placed.join(F.broadcast(large), "leaf", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
             .withColumn("part", F.pmod(F.xxhash64("kind"), "parts")).withColumn("other", other)
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other"))
    found = materialize(pairs.groupBy("leaf", "low", "high").applyInPandas(_compare(threshold), "kind long, links long, root long"))
    component = connected(found.select(F.col("kind").alias("a"), F.col("root").alias("b")))
    groups = (kinds.select("kind", "copies", "first")
              .join(found.groupBy("kind").agg(F.sum("links").alias("links")), "kind", "left")
              .join(component.withColumnRenamed("node", "kind"), "kind", "left")
              .withColumn("component", F.coalesce("component", "kind")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = (groups.join(smallest, "component")
             .select("kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    return (rows.join(named, "kind", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
