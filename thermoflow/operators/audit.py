"""Checks of what the live jobs leave behind: repeated deliveries, stores that
are out of date, and windows that too-late readings would have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import double_text


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Every distinct (id, timestamp, temperature) once, with its UTC event day,
    its first delivery and the number of deliveries.  -0.0 equals 0.0 and NaN
    equals NaN, as grouping has it."""
    return (readings.groupBy("id", "timestamp", "temperature")
            .agg(F.min("seq").alias("first_seq"), F.min_by("arrived_at", "seq").alias("first_arrived_at"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select(F.to_date(F.timestamp_seconds("timestamp")).alias("event_day"), "id", "timestamp",
                    "temperature", "first_seq", "first_arrived_at", "deliveries"))


def store_audit(readings: DataFrame, table: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether the temperature table and the hash hold each sensor's last reading.

    A store is ``current`` when all its rows for the id equal the last reading,
    which their least and greatest values tell, so no row is compared one by
    one.  Rows without an id belong to no sensor and are left out."""
    last = readings.groupBy("id").agg(F.max_by("timestamp", "seq").alias("last_timestamp"),
                                      F.max_by("temperature", "seq").alias("last_temperature"))
    rows = table.filter("id IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count(F.when(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull(), 1)).alias("_whole"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"),
        F.min("temperature").alias("_x0"), F.max("temperature").alias("_x1"))
    fields = entries.filter("field IS NOT NULL").groupBy(F.col("field").alias("id")).agg(
        F.count(F.lit(1)).alias("_fields"), F.count("value").alias("_values"),
        F.min("value").alias("_v0"), F.max("value").alias("_v1"))

    def state(present: str, matches) -> F.Column:
        return (F.when(F.col("last_timestamp").isNull(), "no_reading").when(F.col(present).isNull(), "missing")
                .when(matches, "current").otherwise("stale"))

    t, x, text = F.col("last_timestamp"), F.col("last_temperature"), double_text(F.col("last_temperature"))
    in_table = ((F.col("_whole") == F.col("table_rows")) & (F.col("_t0") == t) & (F.col("_t1") == t)
                & (F.col("_x0") == x) & (F.col("_x1") == x))
    in_hash = (F.col("_values") == F.col("_fields")) & (F.col("_v0") == text) & (F.col("_v1") == text)
    return last.join(rows, "id", "full").join(fields, "id", "full").select(
        "id", "last_timestamp", "last_temperature", F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        state("table_rows", in_table).alias("table_state"), state("_fields", in_hash).alias("hash_state"))


def window_corrections(status_rows: DataFrame, key: str = "id") -> DataFrame:
    """Windows whose least temperature changes once too-late readings count,
    with both values; ``status_rows`` carry window and lateness status."""
    too_late = F.col("status") == "too_late"
    return (status_rows.groupBy(key, "window_start", "window_end")
            .agg(F.min(F.when(~too_late, F.col("temperature"))).alias("live_temperature"),
                 F.min("temperature").alias("corrected_temperature"),
                 F.count(F.when(too_late, 1)).alias("too_late"))
            .filter(~F.col("live_temperature").eqNullSafe(F.col("corrected_temperature"))))
