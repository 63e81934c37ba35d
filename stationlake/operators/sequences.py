"""Neighbours in a per-station time sequence without one window per station.

A window partitioned by station alone puts every reading of a station in one
task; a station holding a third of all rows would then stall a job. Here each
station's sequence is cut into time buckets (days by default). Windows run per
(station, bucket), and a small per-bucket summary, windowed per station over
buckets only, carries the neighbour across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def carry_last(df: DataFrame, key: str, bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among rows strictly before each row (by ``order``)
    within the same ``key``."""
    order_struct = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    staged = df.withColumn("_val", value).withColumn("_ord", order_struct)
    w_in = (Window.partitionBy(key, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn("_in", F.last("_val", ignorenulls=True).over(w_in))
    per_bucket = (staged.where(F.col("_val").isNotNull())
                  .groupBy(key, bucket).agg(F.max_by("_val", "_ord").alias("_blast")))
    w_b = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = staged.select(key, bucket).distinct().join(per_bucket, [key, bucket], "left")
    carried = (all_buckets.select(key, bucket, "_blast")
               .withColumn("_carry", F.last("_blast", ignorenulls=True).over(w_b))
               .select(key, bucket, "_carry"))
    return (staged.join(carried, [key, bucket], "left")
            .withColumn(name, F.coalesce("_in", "_carry"))
            .drop("_val", "_ord", "_in", "_carry"))


def carry_first(df: DataFrame, key: str, bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the first non-null ``value`` among rows strictly after each row (by ``order``)
    within the same ``key``."""
    order_struct = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    staged = df.withColumn("_val", value).withColumn("_ord", order_struct)
    w_in = (Window.partitionBy(key, bucket).orderBy(*order)
            .rowsBetween(1, Window.unboundedFollowing))
    staged = staged.withColumn("_in", F.first("_val", ignorenulls=True).over(w_in))
    per_bucket = (staged.where(F.col("_val").isNotNull())
                  .groupBy(key, bucket).agg(F.min_by("_val", "_ord").alias("_bfirst")))
    w_b = Window.partitionBy(key).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    all_buckets = staged.select(key, bucket).distinct().join(per_bucket, [key, bucket], "left")
    carried = (all_buckets.withColumn("_carry", F.first("_bfirst", ignorenulls=True).over(w_b))
               .select(key, bucket, "_carry"))
    return (staged.join(carried, [key, bucket], "left")
            .withColumn(name, F.coalesce("_in", "_carry"))
            .drop("_val", "_ord", "_in", "_carry"))


def trailing_window(df: DataFrame, key: str, ts: str, span_us: int, aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over each row's trailing window ``(ts - span, ts]`` within ``key``.

    Rows are bucketed by day and each row is copied once into every later bucket
    its window can reach, so a (key, day) task holds that day plus the context
    it needs and no task holds a whole station.
    """
    day_us = 86_400_000_000
    reach = -(-span_us // day_us)  # whole days a window can look back
    micros = F.unix_micros(F.col(ts))
    staged = df.withColumn("_us", micros).withColumn("_day", F.floor(F.col("_us") / day_us))
    copies = staged.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(reach))))
    copies = copies.withColumn("_bucket", F.col("_day") + F.col("_shift"))
    w = (Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-(span_us - 1), 0))
    computed = copies.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])
    return computed.where(F.col("_shift") == 0).drop("_us", "_day", "_shift", "_bucket")
