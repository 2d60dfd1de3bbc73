"""Per-sensor alerts in arrival order: jumps and sustained rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.compare import ge_abs_diff, gt, gt_abs_diff, le
from thermoflow.operators.folds import rolling_fold
from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan

JUMP_MESSAGE = "change too much"
JUMP_THRESHOLD = 10.0
RISING_DELAY_SECONDS = 10
RISES_PER_PIECE = 1000
# Alert text of the rising-temperature monitor: 'sensor <id>' followed by
# "temperature kept rising for 10 s" in Chinese.
RISING_MESSAGE_SUFFIX = "温度10s持续上升"


def with_previous(readings: DataFrame, key: str = "id", order: str = "seq",
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``previous``: the key's prior temperature in arrival order, and
    ``_pos``, the row's position within its key (which orders identical
    copies consistently with ``previous``)."""
    scan = ordered_scan(readings, [key], [order], lag_of="temperature",
                        rows_per_split=rows_per_split)
    return scan.withColumnRenamed("_prev", "previous").withColumnRenamed("_n", "_pos")


def jump_alerts(readings: DataFrame, threshold: float = JUMP_THRESHOLD, key: str = "id",
                order: str = "seq", rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Readings that differ from the sensor's previous one by more than
    ``threshold``.  The first reading is silent and a NaN difference never
    alerts; the previous value advances on every reading."""
    prev = with_previous(readings.select(order, key, "temperature"), key, order, rows_per_split)
    return (prev.filter(F.col("previous").isNotNull()
                        & gt_abs_diff(F.col("temperature"), F.col("previous"), threshold))
            .select(order, key, "previous", "temperature",
                    F.lit(JUMP_MESSAGE).alias("message")))


def jump_alerts_inclusive(readings: DataFrame, threshold: float = JUMP_THRESHOLD,
                          initial: float | None = 0.0, key: str = "id", order: str = "seq",
                          rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Like :func:`jump_alerts` but alerting at ``|difference| >= threshold``
    and comparing a sensor's first reading with ``initial`` (None: silent)."""
    prev = with_previous(readings.select(order, key, "temperature"), key, order, rows_per_split)
    if initial is not None:
        prev = prev.withColumn("previous", F.coalesce(F.col("previous"), F.lit(float(initial))))
    return (prev.filter(F.col("previous").isNotNull()
                        & ge_abs_diff(F.col("previous"), F.col("temperature"), threshold))
            .select(order, key, "temperature", "previous", F.lit(JUMP_MESSAGE).alias("message")))


def rising_message(key_col) -> F.Column:
    return F.concat(F.lit("sensor "), key_col, F.lit(RISING_MESSAGE_SUFFIX))


def rising_alerts(readings: DataFrame, clock: str = "arrived_at",
                  delay_seconds: int = RISING_DELAY_SECONDS, initial: float = 0.0,
                  key: str = "id", order: str = "seq",
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Alert when a sensor keeps rising for ``delay_seconds`` of ``clock``.

    A rise (value above the previous one, which starts at ``initial``) arms a
    deadline of clock + delay unless one is armed; a fall or an equal value
    disarms; comparisons with NaN do neither.  An armed deadline fires before
    the sensor's first reading at or after it is applied, and at the end of
    the input.

    The rises of a sensor are cut into segments that end at a fall or equal
    value; other readings neither arm nor disarm and are left out first.  A
    segment is held in pieces of ``RISES_PER_PIECE`` positions.  One piece is
    folded as an array; a longer rise streams through a task piece by piece.
    """
    delay_us = int(delay_seconds) * 1_000_000
    base = readings.select(order, key, F.unix_micros(F.col(clock)).alias("_clock"), "temperature")
    prev = with_previous(base, key, order, rows_per_split)
    p = F.coalesce(F.col("previous"), F.lit(float(initial)))
    flagged = prev.select(
        "_pos", key, "_clock",
        gt(F.col("temperature"), p).alias("_rise"),
        le(F.col("temperature"), p).alias("_brk"),
    ).where("_rise OR _brk")
    # Segment number: the count of falls strictly before the row, so a fall
    # closes its own segment.
    seg = ordered_scan(flagged, [key], ["_pos"], flags=["_brk"], numbered=True, rows_per_split=rows_per_split)
    seg = seg.withColumn("_seg", F.col("_cum__brk") - F.col("_brk").cast("long"))
    pieces = seg.groupBy(key, "_seg", F.expr(f"_pos div {RISES_PER_PIECE}").alias("_piece")).agg(
        F.array_sort(F.collect_list(F.when(F.col("_rise"), F.col("_clock")))).alias("_rises"),
        F.max(F.when(F.col("_brk"), F.col("_clock"))).alias("_end"))
    whole = Window.partitionBy(key, "_seg")
    pieces = pieces.select("*", F.count(F.lit(1)).over(whole).alias("_pieces"), F.max("_end").over(whole).alias("_until"))

    # The deadlines armed in a piece: its first rise, then each first rise at or after the last deadline.
    step = lambda armed, at: F.when((F.size(armed) == 0) | (at >= F.try_element_at(armed, F.lit(-1))),
                                    F.array_append(armed, at + delay_us)).otherwise(armed)
    short = pieces.where("_pieces = 1").select(key, "_until", F.aggregate("_rises", F.array().cast("array<long>"), step).alias("_armed"))

    def next_deadlines(state, rises):
        last, armed = (state["last"] if state else None), []
        for at in rises:
            if last is None or at >= last:
                last = at + delay_us
                armed.append(last)
        return {"last": last, "armed": armed}

    long = rolling_fold(pieces.where("_pieces > 1"), next_deadlines, "_state struct<last:long,armed:array<long>>",
                        [key, "_seg"], ["_piece"], ["_rises"]).select(key, "_until", F.col("_state.armed").alias("_armed"))
    # A deadline fires unless the segment's fall came before it.
    fires = short.unionByName(long).select(key, "_until", F.explode("_armed").alias("_at")).where("_until IS NULL OR _until >= _at")
    return fires.select(key, F.timestamp_micros("_at").alias("fired_at"),
                        rising_message(F.col(key)).alias("message"))
