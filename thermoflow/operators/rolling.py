"""Rolling per-key aggregates that emit one row per input reading.

Rows of a key are numbered n = 1, 2, ... in arrival order (``seq``); an
identical copy takes the next number.  The first row of a key passes through
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan


def rolling_reduce(readings: DataFrame, key: str = "id", order: str = "seq",
                   timestamp_step: int = 1, temperature_step: float = 10.0,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """The fold ``(x, y) -> (id, x.timestamp + 1, y.temperature + 10)``.

    Unrolled, row n > 1 of a key is (id, first timestamp + n - 1, own
    temperature + 10), so the fold needs only a row number and the key's
    first timestamp, both computed by one ordered scan.
    """
    scan = ordered_scan(readings.select(key, order, "timestamp", "temperature"),
                        [key], [order], first_of=["timestamp"], rows_per_split=rows_per_split)
    first = F.col("_n") == 1
    return scan.select(
        key, F.col("_n").alias("n"), order,
        F.when(first, F.col("timestamp"))
         .otherwise(F.col("_first_timestamp") + (F.col("_n") - 1) * F.lit(timestamp_step))
         .alias("timestamp"),
        F.when(first, F.col("temperature"))
         .otherwise(F.col("temperature") + F.lit(temperature_step)).alias("temperature"),
    )


def rolling_max(readings: DataFrame, key: str = "id", order: str = "seq",
                rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Running maximum temperature per key; the timestamp stays that of the
    key's first reading.  NaN ranks above every number."""
    scan = ordered_scan(readings.select(key, order, "timestamp", "temperature"),
                        [key], [order], max_of="temperature", first_of=["timestamp"],
                        rows_per_split=rows_per_split)
    return scan.select(key, F.col("_n").alias("n"), order,
                       F.col("_first_timestamp").alias("timestamp"),
                       F.col("_max").alias("temperature"))
