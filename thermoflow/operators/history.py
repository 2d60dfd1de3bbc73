"""Summaries of the fleet's temperatures over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.compare import gt, gt_abs_diff, lt
from thermoflow.operators.routing import FREEZING_THRESHOLD, HIGH_THRESHOLD

GRAINS = {"minute": 60, "hour": 3600, "day": 86400}
MINUTE = 60_000_000  # in microseconds


def _distinct(readings: DataFrame) -> DataFrame:
    """Readings without copies and redeliveries; 0.0 and -0.0 are one temperature."""
    return readings.select("id", "timestamp", (F.col("temperature") + 0.0).alias("temperature")).distinct()


def temperature_rollups(readings: DataFrame) -> DataFrame:
    """Per id, grain (minute, hour, day) and UTC period of event time: distinct
    readings and their least, greatest and mean temperature (6 decimals).

    NaN and infinite temperatures are left out.  Hours add up minutes and days
    add up hours, so each reading is grouped once."""
    finite = _distinct(readings.where("NOT isnan(temperature) AND abs(temperature) < double('Infinity')"))
    totals, parts = None, []
    for grain, seconds in GRAINS.items():
        start = F.expr(f"start - pmod(start, {seconds})")
        if totals is None:
            rows = finite.withColumnRenamed("timestamp", "start")
            each = (F.count(F.lit(1)), F.min("temperature"), F.max("temperature"), F.sum("temperature"))
        else:
            rows, each = totals, (F.sum("readings"), F.min("low"), F.max("high"), F.sum("total"))
        totals = rows.groupBy("id", start.alias("start")).agg(
            *[column.alias(name) for column, name in zip(each, ("readings", "low", "high", "total"))])
        parts.append(totals.withColumn("grain", F.lit(grain)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "id", "grain", F.timestamp_seconds("start").alias("period_start"), "readings", F.col("low").alias("min_temperature"),
        F.col("high").alias("max_temperature"), F.round(F.col("total") / F.col("readings"), 6).alias("mean_temperature"))


def temperature_spikes(readings: DataFrame, threshold: float = 10.0, seconds: int = 900, least: int = 3) -> DataFrame:
    """Distinct readings more than ``threshold`` away from what is typical for the
    sensor around that time: the lower median of its ``seconds``-long window of
    event time.  Windows with fewer than ``least`` readings tell nothing; NaN is
    left out; two equal infinities don't differ.  A window partition holds one
    sensor's distinct readings of a few minutes."""
    window = Window.partitionBy("id", F.expr(f"timestamp div {int(seconds)}"))
    placed = _distinct(readings.where("NOT isnan(temperature)")).select(
        "*", F.count(F.lit(1)).over(window).alias("n"), F.row_number().over(window.orderBy("temperature")).alias("place"))
    middle = F.when(F.col("place") == F.expr("(n + 1) div 2"), F.col("temperature"))
    return (placed.withColumn("typical", F.max(middle).over(window)).where(F.col("n") >= least)
            .where(gt_abs_diff(F.col("temperature"), F.col("typical"), threshold))
            .select("id", "timestamp", "temperature", "typical"))


def fleet_status(readings: DataFrame, silence: int = 900, high: float = HIGH_THRESHOLD,
                 freezing: float = FREEZING_THRESHOLD) -> DataFrame:
    """For every minute of arrival time, from the first reading's to the last
    one's: how many sensors are known, high, freezing or silent by their latest
    reading at its end.

    A sensor's last reading of a minute holds until the minute of its next one.
    Each such stretch adds one where it begins and takes one away where it ends,
    and running totals over the minutes give the counts."""
    minute = F.expr(f"unix_micros(arrived_at) div {MINUTE}")
    last = readings.groupBy("id", minute.alias("minute")).agg(
        F.max_by(F.struct("temperature", F.unix_micros("arrived_at").alias("at")), "seq").alias("r"))
    last = last.select("id", "minute", "r.*", F.lead("minute").over(Window.partitionBy("id").orderBy("minute")).alias("next"),
                       F.lag("minute").over(Window.partitionBy("id").orderBy("minute")).isNull().alias("new"))
    t = F.col("temperature")
    quiet = F.expr(f"(at + {(silence - 60) * 1_000_000}) div {MINUTE} + 1")  # first minute that ends in silence
    kinds = ("sensors", "high", "freezing", "silent")

    def change(at, **by) -> F.Column:
        return F.struct(at.alias("minute"), *[F.coalesce(by.get(k, F.lit(0)), F.lit(0)).cast("long").alias(k) for k in kinds])

    hot, cold = gt(t, high).cast("int"), lt(t, freezing).cast("int")
    silent = F.when(F.col("next").isNull() | (quiet < F.col("next")), quiet)
    changes = last.select(F.inline(F.array(
        change(F.col("minute"), sensors=F.col("new").cast("int"), high=hot, freezing=cold), change(F.col("next"), high=-hot, freezing=-cold),
        change(silent, silent=F.lit(1)), change(F.when(silent.isNotNull(), F.col("next")), silent=F.lit(-1)))))
    changes = changes.where("minute IS NOT NULL").groupBy("minute").agg(*[F.sum(k).alias(k) for k in kinds])
    span = readings.agg(F.min(minute).alias("low"), F.max(minute).alias("high")).where("low IS NOT NULL")
    minutes = span.select(F.explode(F.sequence("low", "high")).alias("minute"))
    # One row for each minute of the feed.
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return minutes.join(changes, "minute", "left").select(
        F.timestamp_micros(F.col("minute") * MINUTE).alias("minute_start"),
        *[F.sum(F.coalesce(k, F.lit(0))).over(so_far).alias(k) for k in kinds])
