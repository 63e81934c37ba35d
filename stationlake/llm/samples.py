"""Labelled documents for fitting classifiers, and fits that every one of them takes part in."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import ship_package


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learnable(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of every document labelled 0 or 1 that is not held out."""
    value = F.col(label).cast("int")
    return labels.where(value.isin(0, 1) & ~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), value.alias("label"))


def fit_in_groups(rows: DataFrame, fit: Callable[[np.ndarray, np.ndarray, tuple[int, int]], list[float]], size: int = 20_000,
                  rarest: int = 1000) -> np.ndarray | None:
    """The mean of the models fitted to groups of ``rows`` (doc_id, label, features), each row being in a group.

    ``fit`` takes the features of the rows with label 1, those with label 0, and how many rows have
    either label in the whole table. Groups have about ``size`` rows of the commoner label. Rows of
    the other one are repeated in several groups where a group would have fewer than ``rarest``.
    Null without rows of both labels.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    rare = min(counts, key=counts.get)
    groups = ceil(max(counts.values()) / size)
    copies = min(groups, ceil(rarest * groups / counts[rare]))
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0)))
    ship_package(rows.sparkSession)

    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "label"])
        ones, zeros = (np.array(group["features"][group["label"] == v].tolist()) for v in (1, 0))
        found = [fit(ones, zeros, (counts[1], counts[0]))] if len(ones) and len(zeros) else []
        return pd.DataFrame({"group": group["group"].iloc[:len(found)], "model": found})

    models = (rows.select("doc_id", "label", "features", turn.alias("turn"))
              .withColumn("group", F.pmod(F.xxhash64("doc_id") + F.col("turn"), F.lit(groups)))
              .drop("turn").groupBy("group").applyInPandas(work, "group long, model array<double>"))
    return np.mean([r["model"] for r in models.orderBy("group").collect()], axis=0)  # one short row per group
