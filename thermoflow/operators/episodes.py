"""Stretches of a sensor's history: freezing episodes and reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.compare import lt
from thermoflow.operators.routing import FREEZING_THRESHOLD
from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan

SESSION_GAP_SECONDS = 900


def freezing_episodes(readings: DataFrame, threshold: float = FREEZING_THRESHOLD, key: str = "id",
                      order: str = "seq", clock: str = "arrived_at",
                      rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per longest run of readings below ``threshold`` in arrival order,
    with the arrival of the healthy reading that ended it (null if none did).

    Readings between two healthy ones share the number of healthy readings
    before them.  The healthy reading that follows joins their group, so one
    aggregate gives both the episode and its end."""
    flagged = readings.select(key, order, clock, "temperature",
                              (~lt(F.col("temperature"), threshold)).alias("_healthy"))
    scan = ordered_scan(flagged, [key], [order], flags=["_healthy"], rows_per_split=rows_per_split)
    healthy = F.col("_healthy")
    at = F.when(~healthy, F.col(order))
    return (scan.groupBy(key, (F.col("_cum__healthy") - healthy.cast("long")).alias("_episode"))
            .agg(F.min(at).alias(f"first_{order}"), F.max(at).alias(f"last_{order}"),
                 F.min_by(clock, at).alias("started_at"),
                 F.max(F.when(healthy, F.col(clock))).alias("recovered_at"),
                 F.count(at).alias("readings"),
                 F.min(F.when(~healthy, F.col("temperature"))).alias("min_temperature"))
            .filter(F.col("readings") > 0).drop("_episode"))


def reporting_sessions(readings: DataFrame, gap: int = SESSION_GAP_SECONDS, key: str = "id",
                       time: str = "timestamp", rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per stretch of event time in which a sensor's readings follow
    each other by at most ``gap`` seconds, with the silence before it.

    Readings are counted per second first, so a range of the scan holds at
    most one row per second, however busy the sensor."""
    seconds = readings.groupBy(key, time).agg(F.count(F.lit(1)).alias("_readings"))
    timed = (ordered_scan(seconds, [key], [time], lag_of=time, rows_per_split=rows_per_split)
             .withColumn("_silence", F.col(time) - F.col("_prev"))
             .withColumn("_starts", F.col("_prev").isNull() | (F.col("_silence") > gap))
             .withColumnRenamed("_n", "_place").drop("_prev"))
    scan = ordered_scan(timed, [key], ["_place"], flags=["_starts"], numbered=True, rows_per_split=rows_per_split)
    return (scan.groupBy(key, "_cum__starts")
            .agg(F.min(time).alias("session_start"), F.max(time).alias("session_end"),
                 F.sum("_readings").alias("readings"),
                 F.max(F.when(F.col("_starts"), F.col("_silence"))).alias("silence_before"))
            .drop("_cum__starts"))
