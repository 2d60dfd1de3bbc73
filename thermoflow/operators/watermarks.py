"""Watermarks on tables, lateness status and window firings with late data.

The watermark before a reading is the greatest event time seen on any
sensor before it, in arrival order, less a delay.  It is a prefix maximum
over the global arrival order, computed by an ordered scan over seq ranges
(never one task for all rows).  Identical copies share a seq: copy 1 sees
only earlier messages, copy 2 also sees copy 1.

Status, with ``end`` the end of the reading's window:

* ``on_time``: watermark is null or < end;
* ``late``: end <= watermark < end + lateness;
* ``too_late``: otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan
from thermoflow.operators.windows import WINDOW_SECONDS, window_start

DELAY_SECONDS = 1
LATENESS_SECONDS = 10


def _stamp(readings: DataFrame, advance: Column, delay: int, order: str,
           rows_per_split: int) -> DataFrame:
    with_adv = readings.withColumn("_adv", advance)
    scan = ordered_scan(with_adv, [], [order], max_of="_adv", exclusive_max=True,
                        copy_numbers=True, rows_per_split=rows_per_split)
    # Copies after the first also see the earlier copies of their message.
    seen = F.when(F.col("_copy") > 1, F.greatest(F.col("_max"), F.col("_adv"))).otherwise(F.col("_max"))
    return (scan.withColumn("watermark", (seen - F.lit(delay)).cast("long"))
            .withColumnRenamed("_copy", "copy")
            .drop("_adv", "_max", "_n"))


def with_status(df: DataFrame, size: int = WINDOW_SECONDS,
                lateness: int = LATENESS_SECONDS, time: str = "timestamp") -> DataFrame:
    """Add window_start, window_end and ``status`` from a ``watermark`` column."""
    ws = window_start(F.col(time), size)
    end = ws + F.lit(size)
    wm = F.col("watermark")
    status = (F.when(wm.isNull() | (wm < end), F.lit("on_time"))
              .when(wm < end + F.lit(lateness), F.lit("late"))
              .otherwise(F.lit("too_late")))
    return df.withColumn("window_start", ws).withColumn("window_end", end).withColumn("status", status)


def bounded_watermark(readings: DataFrame, delay: int = DELAY_SECONDS,
                      size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
                      time: str = "timestamp", order: str = "seq",
                      rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Stamp each reading with the watermark before it (greatest earlier
    event time on any sensor, less ``delay``) and its lateness status."""
    stamped = _stamp(readings, F.col(time), delay, order, rows_per_split)
    return with_status(stamped, size, lateness, time)


def marker_watermark(readings: DataFrame, marker: str = "sensor_1", key: str = "id",
                     size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
                     time: str = "timestamp", order: str = "seq",
                     rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Stamp each reading with a watermark advanced only by readings of the
    ``marker`` sensor, with no delay, and its lateness status."""
    advance = F.when(F.col(key) == F.lit(marker), F.col(time))
    stamped = _stamp(readings, advance, 0, order, rows_per_split)
    return with_status(stamped, size, lateness, time)


def window_firings(status_rows: DataFrame, key: str = "id", order: str = "seq",
                   time: str = "timestamp") -> DataFrame:
    """Firings of event-time windows with allowed lateness.

    A window with on-time rows fires once when the watermark reaches its end
    (or at input end) over its on-time rows; every late row then fires it
    again over all rows accepted so far.  Each firing reports the coldest
    accepted row.  Windows are small, so one window partition per
    (key, window) is cheap and spreads well.
    """
    accepted = status_rows.filter(F.col("status") != "too_late").withColumn(
        "_late", (F.col("status") == "late").cast("int"))
    group = Window.partitionBy(key, "window_start")
    w = group.orderBy("_late", order, "copy")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = accepted.select(
        key, "window_start", "window_end", "_late",
        F.min(F.struct(F.col("temperature"), F.col(order), F.col(time))).over(so_far).alias("_m"),
        F.row_number().over(w).alias("_k"),
        F.sum(1 - F.col("_late")).over(group).alias("_on"),
    )
    fires = ranked.filter(((F.col("_late") == 0) & (F.col("_k") == F.col("_on")))
                          | (F.col("_late") == 1))
    firing = F.when(F.col("_late") == 0, F.lit(1)).otherwise(
        F.when(F.col("_on") > 0, F.lit(1)).otherwise(F.lit(0)) + F.col("_k") - F.col("_on"))
    return fires.select(key, "window_start", "window_end", firing.cast("int").alias("firing"),
                        F.col("_m")[time].alias("timestamp"),
                        F.col("_m.temperature").alias("temperature"),
                        F.col("_m")[order].alias(order))


def late_rows(status_rows: DataFrame, order: str = "seq") -> DataFrame:
    """The side output: readings whose window's lateness had expired."""
    return (status_rows.filter(F.col("status") == "too_late")
            .select(order, "id", "timestamp", "temperature"))
