"""Per-sensor and per-period reports over readings and raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.compare import gt, gt_abs_diff, lt
from thermoflow.operators.alerts import JUMP_THRESHOLD, with_previous
from thermoflow.operators.readings import classify_lines
from thermoflow.operators.routing import FREEZING_THRESHOLD, HIGH_THRESHOLD
from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sensor_alert_summary(readings: DataFrame, high: float = HIGH_THRESHOLD,
                         freezing: float = FREEZING_THRESHOLD, jump: float = JUMP_THRESHOLD,
                         key: str = "id", order: str = "seq",
                         rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, ends: bool = False) -> DataFrame:
    """Per sensor: readings, high readings, freezing readings, jump alerts,
    and the least and greatest non-NaN temperature.  With ``ends`` also ``first``
    and ``last``, its temperatures at either end of the input, with which the
    totals of successive inputs can be added up."""
    prev = with_previous(readings.select(order, key, "temperature"), key, order, rows_per_split)
    t = F.col("temperature")
    number = F.when(~F.isnan(t), t)
    borders = [F.min_by(t, "_pos").alias("first"), F.max_by(t, "_pos").alias("last")] if ends else []
    return prev.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(gt(t, high)).alias("high"),
        _count_if(lt(t, freezing)).alias("freezing"),
        _count_if(F.col("previous").isNotNull() & gt_abs_diff(t, F.col("previous"), jump)).alias("jumps"),
        F.min(number).alias("min_temperature"),
        F.max(number).alias("max_temperature"),
        *borders,
    )


def late_data_report(status_rows: DataFrame, key: str = "id") -> DataFrame:
    """Per sensor counts of on-time, late and too-late readings."""
    s = F.col("status")
    return status_rows.groupBy(key).agg(
        _count_if(s == "on_time").alias("on_time"),
        _count_if(s == "late").alias("late"),
        _count_if(s == "too_late").alias("too_late"))


def ingest_quality_report(feed: DataFrame, clock: str = "arrived_at") -> DataFrame:
    """Hourly (by arrival time) counts of valid messages and of rejected ones
    by first rejection reason."""
    r = F.col("reason")
    classified = classify_lines(feed.select(clock, "line"))
    return classified.groupBy(F.date_trunc("hour", F.col(clock)).alias("hour_start")).agg(
        _count_if(r.isNull()).alias("valid"),
        _count_if(r == "null_line").alias("null_line"),
        _count_if(r == "too_few_fields").alias("too_few_fields"),
        _count_if(r == "bad_timestamp").alias("bad_timestamp"),
        _count_if(r == "bad_temperature").alias("bad_temperature"))


def approx_distinct_sensors_per_minute(readings: DataFrame, rsd: float = 0.01,
                                       key: str = "id", time: str = "timestamp") -> DataFrame:
    """Estimated distinct sensors per event-time minute (HyperLogLog++ with
    relative standard deviation ``rsd``; sketches merge across tasks)."""
    minute = (F.floor(F.col(time) / 60) * 60).cast("long")
    return readings.groupBy(minute.alias("minute_start")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("sensors"))


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10_000,
                                 key: str = "id") -> DataFrame:
    """Estimated median and 95th percentile per sensor over non-NaN readings
    (a mergeable quantile sketch with rank error 1/``accuracy``)."""
    t = F.col("temperature")
    number = F.when(~F.isnan(t), t)
    agg = readings.groupBy(key).agg(
        F.count(number).alias("n"),
        F.percentile_approx(number, [0.5, 0.95], accuracy).alias("_q"))
    return agg.select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
