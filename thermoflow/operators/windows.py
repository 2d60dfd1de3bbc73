"""Tumbling windows over event time, arrival time and arrival counts.

Event-time windows are ``[floor(t / size) * size, + size)`` in epoch seconds.
"Coldest reading" means the least temperature, NaN ranking above every
number, with ties going to the earliest arrival; Spark's struct ordering
(temperature, seq) gives exactly that, and ``min`` over the struct is a
mergeable aggregate, so each window is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan

WINDOW_SECONDS = 15


def window_start(ts: Column, size: int = WINDOW_SECONDS) -> Column:
    return (F.floor(ts / F.lit(size)) * F.lit(size)).cast("long")


def coldest(order: str = "seq", *extra: str) -> Column:
    """The least-temperature row as a struct (temperature, order, extra...)."""
    return F.min(F.struct(F.col("temperature"), F.col(order), *[F.col(c) for c in extra]))


def window_min_by(readings: DataFrame, size: int = WINDOW_SECONDS, key: str = "id",
                  time: str = "timestamp", order: str = "seq") -> DataFrame:
    """Coldest reading per key and event-time window; every reading counts."""
    ws = window_start(F.col(time), size)
    agg = (readings.groupBy(F.col(key), ws.alias("window_start"))
           .agg(coldest(order, time).alias("_m")))
    return agg.select(key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                      F.col("_m")[order].alias(order), F.col("_m")[time].alias("timestamp"),
                      F.col("_m.temperature").alias("temperature"))


def window_reduce(readings: DataFrame, size: int = WINDOW_SECONDS, key: str = "id",
                  time: str = "timestamp", order: str = "seq") -> DataFrame:
    """Per key and window: the timestamp of the last-arriving reading and the
    least temperature, NaN when any reading of the window is NaN (a pairwise
    minimum propagates NaN)."""
    ws = window_start(F.col(time), size)
    agg = readings.groupBy(F.col(key), ws.alias("window_start")).agg(
        F.max_by(F.col(time), F.col(order)).alias("timestamp"),
        F.min("temperature").alias("_min"),
        F.max(F.isnan("temperature").cast("int")).alias("_nan"))
    return agg.select(key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                      "timestamp",
                      F.when(F.col("_nan") == 1, F.lit(float("nan"))).otherwise(F.col("_min"))
                      .alias("temperature"))


def count_window_min_by(readings: DataFrame, n: int = 2, key: str = "id", order: str = "seq",
                        rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Tumbling groups of ``n`` consecutive arrivals per key; each full
    group reports its coldest member (ties to the earliest member).  A
    trailing incomplete group reports nothing."""
    numbered = ordered_scan(readings.select(key, order, "timestamp", "temperature"),
                            [key], [order], rows_per_split=rows_per_split)
    grouped = numbered.withColumn("group_no", F.floor((F.col("_n") - 1) / F.lit(n)).cast("long"))
    agg = grouped.groupBy(key, "group_no").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min(F.struct("temperature", "_n", order, "timestamp")).alias("_m"))
    return (agg.filter(F.col("_size") == n)
            .select(key, "group_no", F.col("_m")[order].alias(order),
                    F.col("_m.timestamp").alias("timestamp"),
                    F.col("_m.temperature").alias("temperature")))


def arrival_window_min_by(readings: DataFrame, size: str = "15 seconds", key: str = "id",
                          clock: str = "arrived_at", order: str = "seq") -> DataFrame:
    """Coldest reading per key in each window of arrival (processing) time.

    The reading's own timestamp is ignored for windowing.  On a stream, pass
    rows stamped with their arrival time and add a watermark on ``clock``."""
    agg = (readings.groupBy(F.col(key), F.window(F.col(clock), size).alias("_w"))
           .agg(coldest(order, "timestamp").alias("_m")))
    return agg.select(key, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"),
                      F.col("_m")[order].alias(order), F.col("_m.timestamp").alias("timestamp"),
                      F.col("_m.temperature").alias("temperature"))
