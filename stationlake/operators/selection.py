"""Filters, limits, key sets and cross-entity lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.urls import last_segment, url_suffix
from stationlake.operators.entities import READING_KEY


def parse_states(states: str | list[str]) -> list[str]:
    """A comma list (or list) of states -> trimmed upper-case codes."""
    pieces = states.split(",") if isinstance(states, str) else list(states)
    return [p.strip().upper() for p in pieces if p and p.strip()]


def stations_in_states(station_landing: DataFrame, states: str | list[str]) -> DataFrame:
    """Distinct (stationIdentifier, state) with state = first two letters of the county id, upper-cased."""
    wanted = parse_states(states)
    return (station_landing
            .where(F.col("stationIdentifier").isNotNull())
            .select("stationIdentifier", F.upper(F.substring(last_segment("county"), 1, 2)).alias("state"))
            .where(F.col("state").isin(wanted))
            .distinct())


def in_utc_day(df: DataFrame, ts: str, day: str | dt.date) -> DataFrame:
    """Rows with ``ts`` in [day 00:00, next day 00:00) UTC; a range filter, so it prunes by statistics."""
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time(0, 0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def in_time_range(df: DataFrame, ts: str, start=None, stop=None) -> DataFrame:
    """Rows with ``start <= ts < stop``; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start))
    if stop is not None:
        df = df.where(F.col(ts) < F.lit(stop))
    return df


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column``, compared exactly."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def suffix_ids(df: DataFrame, url_column: str, width: int, name: str) -> DataFrame:
    """Distinct ids cut as the last ``width`` characters of non-null URLs."""
    return (df.where(F.col(url_column).isNotNull())
            .select(url_suffix(url_column, width).alias(name)).distinct())


def first_n_ids(df: DataFrame, column: str, n: int) -> DataFrame:
    """The first ``n`` distinct non-null ids in code-point order, with rank 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so only n
    rows per partition move.
    """
    top = distinct_ids(df, column).orderBy(column).limit(n)
    return top.select(F.row_number().over(Window.orderBy(column)).cast("int").alias("rank"), column)


def latest_n_per_key(observations: DataFrame, n: int, key: str = "stationId") -> DataFrame:
    """The ``n`` newest readings per key (higher temperature first at equal times, nulls last).

    Readings equal apart from ingestion time count once. ``row_number() <= n``
    plans as a group limit applied before the shuffle.
    """
    distinct = observations.select(*READING_KEY).distinct()
    w = Window.partitionBy(key).orderBy(F.col("observationTime").desc_nulls_last(),
                                        F.col("tempInDegC").desc_nulls_last())
    return (distinct.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(key, "rank", "observationTime", "tempInDegC"))


def observation_station_ids(observation_landing: DataFrame) -> DataFrame:
    return observation_landing.select(last_segment("station").alias("stationId"))


def stations_without_readings(station_landing: DataFrame, observation_landing: DataFrame) -> DataFrame:
    """Distinct station ids with no observation whose URL's last segment equals them."""
    seen = observation_station_ids(observation_landing).where(F.col("stationId").isNotNull()).distinct()
    return (distinct_ids(station_landing, "stationIdentifier")
            .join(seen, F.col("stationIdentifier") == F.col("stationId"), "left_anti"))


def unknown_station_rows(station_landing: DataFrame, observation_landing: DataFrame) -> DataFrame:
    """Observation station ids never landed as stations, with their landed row counts.

    Rows are counted per id first (map-side partial counts), so the anti-join
    sees one row per id.
    """
    counts = (observation_station_ids(observation_landing).where(F.col("stationId").isNotNull())
              .groupBy("stationId").agg(F.count("*").alias("rows")))
    known = distinct_ids(station_landing, "stationIdentifier")
    return counts.join(known, F.col("stationId") == F.col("stationIdentifier"), "left_anti")


def counties_with_unlanded_office(county_landing: DataFrame, office_landing: DataFrame) -> DataFrame:
    """Distinct (county id, office id) where the office id is null or matches no landed office."""
    pairs = county_landing.select("id", url_suffix("forecastOffice", 3).alias("office_id")).distinct()
    offices = distinct_ids(office_landing, "id").withColumnRenamed("id", "_office")
    return pairs.join(offices, F.col("office_id") == F.col("_office"), "left_anti")
