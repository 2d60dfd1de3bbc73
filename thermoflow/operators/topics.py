"""Readings of a partitioned topic, where order exists only inside a partition.

``messages`` have message_id, partition, offset and value; their order is the
offset, then message_id.  Both operators cut a busy partition or sensor into
ranges of offsets, so neither has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.compare import gt_abs_diff
from thermoflow.operators.alerts import JUMP_MESSAGE, JUMP_THRESHOLD
from thermoflow.operators.readings import parse_readings
from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan

PLACE = ("message_id", "partition", "offset")


def topic_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of the valid messages, with their place in the topic."""
    return parse_readings(messages, "value", keep=PLACE)


def unread_positions(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """(partition, start): the first offset that a consumer group has not read.

    A partition whose group offset is missing, null or older than its oldest
    message starts after its last one, as a new consumer of the latest does.
    """
    ends = messages.groupBy("partition").agg(F.min("offset").alias("_least"), F.max("offset").alias("_last"))
    known = F.col("next_offset") >= F.col("_least")  # null where nothing was committed
    return ends.join(group_offsets, "partition", "left").select(
        "partition", F.when(known, F.col("next_offset")).otherwise(F.col("_last") + 1).alias("start"))


def partition_jumps(readings: DataFrame, starts: DataFrame, last: DataFrame | None = None,
                    threshold: float = JUMP_THRESHOLD, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Readings from ``starts`` on that differ by more than ``threshold`` from the
    id's previous one in the same partition, read before or not.

    ``last`` (partition, id, carried) holds the temperatures before the first
    reading here.  An id's first reading in a partition is silent, and so are NaN
    differences.  Partitions that ``starts`` does not name are read from their
    beginning.
    """
    scan = ordered_scan(readings, ["partition", "id"], ["offset", "message_id"], lag_of="temperature",
                        rows_per_split=rows_per_split)
    previous = F.col("_prev")
    if last is not None:
        scan = scan.join(last, ["partition", "id"], "left")
        previous = F.when(F.col("_n") == 1, F.col("carried")).otherwise(previous)
    # One row per partition of the topic.
    return (scan.withColumn("previous", previous).join(F.broadcast(starts), "partition", "left")
            .where(F.col("offset") >= F.coalesce("start", F.lit(0)))
            .where(F.col("previous").isNotNull() & gt_abs_diff(F.col("temperature"), F.col("previous"), threshold))
            .select(*PLACE, "id", "previous", "temperature", F.lit(JUMP_MESSAGE).alias("message")))


def window_bounds(size: int) -> F.Column:
    return F.expr(f"timestamp - pmod(timestamp, {int(size)}L)")


def with_partition_lateness(readings: DataFrame, reached: DataFrame | None = None, size: int = 15, delay: int = 1,
                            lateness: int = 10, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``window_start`` and ``too_late``: whether the watermark of the reading's
    own partition had passed the window's end by ``lateness`` before it came.

    A partition's watermark is the greatest timestamp of its readings of lower
    offset, less ``delay``; ``reached`` (partition, reached) holds the greatest
    one before the first reading here.
    """
    scan = ordered_scan(readings, ["partition"], ["offset", "message_id"], max_of="timestamp", exclusive_max=True,
                        rows_per_split=rows_per_split)
    seen = F.col("_max")
    if reached is not None:
        scan = scan.join(F.broadcast(reached), "partition", "left")  # one row per partition
        seen = F.greatest(seen, "reached")
    passed = seen - delay >= F.col("window_start") + size + lateness
    return (scan.withColumn("window_start", window_bounds(size))
            .withColumn("too_late", F.coalesce(passed, F.lit(False)))
            .select(*PLACE, "id", "timestamp", "temperature", "window_start", "too_late"))


def window_totals(judged: DataFrame) -> DataFrame:
    """Coldest reading in time, and readings in time and too late, of each id and window."""
    return judged.groupBy("id", "window_start").agg(
        F.min(F.expr("IF(too_late, NULL, temperature)")).alias("temperature"),
        F.count_if(~F.col("too_late")).alias("readings"), F.count_if("too_late").alias("too_late"))
