"""Jobs on a partitioned topic, with progress kept for each partition."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import topics
from thermoflow.streaming import tables

LAST = "partition long, id string, carried double"
OFFSETS = "partition long, next_offset long"
ALERTS = ("message_id long, partition long, offset long, id string, previous double, temperature double, "
          "message string")
WINDOWS = "id string, window_start long, temperature double, readings long, too_late long"
TOO_LATE = "message_id long, partition long, offset long, id string, timestamp long, temperature double"


def _progress(batch: DataFrame, batch_id: int, root: str) -> dict[str, int]:
    """The next offset of every partition after this batch (one entry each).

    A batch that begins below what its partition reached is refused: its readings
    would be judged against later ones."""
    reached = tables.value_before(batch.sparkSession, root, batch_id) or {}
    for row in batch.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect():
        name = str(row.partition)
        if row.low < reached.get(name, row.low):
            raise ValueError(f"batch {batch_id} starts at offset {row.low} of partition {name}, but earlier batches "
                             f"reached {reached[name]}; read its files in the order of their offsets")
        reached[name] = row.high + 1
    return reached


def alert_batches(root: str, starts: DataFrame, threshold: float = 10.0,
                  publish: Callable[[DataFrame], None] | None = None):
    """foreachBatch writer of jump alerts within partitions.

    Alerts go to ``<root>/alerts`` and to ``publish``; only then are the
    partitions' next offsets committed.  ``starts`` tells which messages were read
    before: they set the previous temperature but raise no alert."""
    state = tables.KeyedTable(os.path.join(root, "last"), LAST, ["partition", "id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        offsets = _progress(batch, batch_id, os.path.join(root, "offsets"))
        readings = topics.topic_readings(batch).persist()
        try:
            last = state.before(batch.sparkSession, batch_id, readings)
            alerts = topics.partition_jumps(readings, starts, last, threshold)
            tables.write_version(alerts, os.path.join(root, "alerts"), batch_id)
            if publish is not None:
                publish(batch.sparkSession.read.schema(ALERTS).parquet(
                    tables.version_path(os.path.join(root, "alerts"), batch_id)))
            state.write(readings.groupBy("partition", "id").agg(
                F.max_by("temperature", F.struct("offset", "message_id")).alias("carried")), batch_id)
            tables.write_value(batch.sparkSession, os.path.join(root, "offsets"), batch_id, offsets)
        finally:
            readings.unpersist()
    return write


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """(partition, next_offset) that the job under ``root`` has committed."""
    found = tables.latest_value(spark, os.path.join(root, "offsets")) or {}
    return spark.createDataFrame([(int(p), offset) for p, offset in found.items()], OFFSETS)


def window_batches(root: str, size: int = 15, delay: int = 1, lateness: int = 10):
    """foreachBatch writer of the coldest reading per id and window, each
    reading judged by its own partition's watermark.

    A window's totals stay open, since a slow partition may add to it at any
    time; a batch writes those of its own windows.  Too-late readings also go to
    ``<root>/side``, unchanged."""
    state = tables.KeyedTable(os.path.join(root, "windows"), WINDOWS, ["id", "window_start"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        offsets = _progress(batch, batch_id, os.path.join(root, "offsets"))
        readings = topics.topic_readings(batch).persist()
        try:
            clocks = tables.value_before(spark, os.path.join(root, "clocks"), batch_id) or {}
            reached = spark.createDataFrame([(int(p), clock) for p, clock in clocks.items()], "partition long, reached long")
            judged = topics.with_partition_lateness(readings, reached, size, delay, lateness)
            tables.write_version(judged.where("too_late").drop("window_start", "too_late"), os.path.join(root, "side"), batch_id)
            fresh = topics.window_totals(judged)
            both = fresh.unionByName(state.before(spark, batch_id, fresh))
            state.write(both.groupBy("id", "window_start").agg(
                F.min("temperature").alias("temperature"), F.sum("readings").alias("readings"),
                F.sum("too_late").alias("too_late")), batch_id)
            for row in readings.groupBy("partition").agg(F.max("timestamp").alias("clock")).collect():
                clocks[str(row.partition)] = max(row.clock, clocks.get(str(row.partition), row.clock))
            tables.write_value(spark, os.path.join(root, "clocks"), batch_id, clocks)
            tables.write_value(spark, os.path.join(root, "offsets"), batch_id, offsets)
        finally:
            readings.unpersist()
    return write


def window_result(spark: SparkSession, root: str, size: int = 15) -> DataFrame:
    """Every window with readings so far."""
    rows = tables.KeyedTable(os.path.join(root, "windows"), WINDOWS, ["id", "window_start"]).latest(spark)
    return rows.select("id", "window_start", (F.col("window_start") + size).alias("window_end"),
                       "temperature", "readings", "too_late")


def too_late_readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_all(spark, os.path.join(root, "side"), TOO_LATE)
