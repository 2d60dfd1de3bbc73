"""Writing fields of a key-value hash (HSET) from readings.

Later writes to a field replace earlier ones, so the final hash holds, per
field, the value of the last-arriving reading that wrote it.  The load
reduces to one entry per field before any network call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import double_text

HASH_KEY = "sensor_temperature"


def hash_entries(readings: DataFrame, field: Column | None = None, value: Column | None = None,
                 order: str = "seq") -> DataFrame:
    """One (field, value) entry per field: the last-arriving write wins.

    Defaults: field is the sensor id, value the temperature as JVM text."""
    field = F.col("id") if field is None else field
    value = double_text(F.col("temperature")) if value is None else value
    writes = readings.select(field.alias("field"), value.alias("value"), F.col(order))
    return writes.groupBy("field").agg(F.max_by("value", F.col(order)).alias("value"))


def merge_hash(current: DataFrame, entries: DataFrame) -> DataFrame:
    """The hash after writing ``entries`` over ``current``."""
    kept = current.join(entries.select("field"), "field", "left_anti")
    return entries.select("field", "value").unionByName(kept.select("field", "value"))


def write_hash(entries: DataFrame, client_factory: Callable[[], object], key: str = HASH_KEY,
               batch_size: int = 500) -> None:
    """HSET every entry from the executors, pipelined in batches.

    ``client_factory`` builds a client with ``pipeline()`` returning an
    object with ``hset(key, field, value)`` and ``execute()`` (the redis-py
    interface).  Writes are idempotent, so a retried task is harmless."""
    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(key, row["field"], row["value"])
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    entries.foreachPartition(write_partition)
