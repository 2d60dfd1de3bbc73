"""Parsing raw messages into readings, and stateless reading transforms.

All of these are projections and filters, so one expression serves batch
tables and streams alike, and Catalyst fuses them into a single stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.parsing import (
    DOUBLE_NUMERAL, FIELD_PADDING, TIMESTAMP_MAX, WHOLE_NUMBER, line_fields, parsed_id,
    parsed_temperature, strict_timestamp,
)
from thermoflow.functions.text import reading_text


def classify_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Every message with its parsed fields and ``reason`` (null when valid).

    Keeps the input's other columns (such as seq and arrived_at) unchanged.
    The parse runs in stages (split once, strip once, cast once); the
    optimizer keeps the stages apart because each result is used several
    times, so no line is split more than once.
    """
    line = F.col(line_col)
    split = feed.select("*", line_fields(line).alias("_fields"))
    fields = F.col("_fields")
    stripped = split.select(
        "*", F.size(fields).alias("_nfields"), parsed_id(fields).alias("id"),
        F.btrim(F.get(fields, 1), F.lit(FIELD_PADDING)).alias("_ts_text"),
        F.btrim(F.get(fields, 2), F.lit(FIELD_PADDING)).alias("_temp_text"))
    ts_text, temp_text = F.col("_ts_text"), F.col("_temp_text")
    whole = F.when(ts_text.rlike(WHOLE_NUMBER), ts_text.try_cast("bigint"))
    typed = stripped.select(
        "*",
        F.when(whole.between(0, TIMESTAMP_MAX), whole).alias("timestamp"),
        F.when(temp_text.rlike(DOUBLE_NUMERAL), temp_text.try_cast("double")).alias("temperature"))
    reason = (F.when(line.isNull(), F.lit("null_line"))
              .when(F.col("_nfields") < 3, F.lit("too_few_fields"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(F.col("temperature").isNull(), F.lit("bad_temperature")))
    return (typed.withColumn("reason", reason)
            .drop("_fields", "_nfields", "_ts_text", "_temp_text"))


def parse_readings(feed: DataFrame, line_col: str = "line", keep=("seq", "arrived_at")) -> DataFrame:
    """Typed readings of the valid messages; invalid ones are skipped.

    Output: the ``keep`` columns, then id, timestamp, temperature.  Copies and
    redeliveries stay, one reading per message.
    """
    parsed = classify_lines(feed, line_col)
    return (parsed.filter(F.col("reason").isNull())
            .select(*keep, "id", "timestamp", "temperature"))


def bad_lines(feed: DataFrame, line_col: str = "line", keep=("seq", "arrived_at")) -> DataFrame:
    """The quarantine: every message that is not a valid reading, with the
    first reason that applies (null_line, too_few_fields, bad_timestamp,
    bad_temperature)."""
    parsed = classify_lines(feed, line_col)
    return (parsed.filter(F.col("reason").isNotNull())
            .select(*keep, line_col, "reason"))


def parse_readings_strict(feed: DataFrame, line_col: str = "line", keep=("seq",)) -> DataFrame:
    """All-or-nothing parse: any invalid message fails the job.

    The timestamp may be any 64-bit whole number here.  The check is a
    filter that raises on an invalid message; filters are never pruned, so
    even a bare count runs it.
    """
    line = F.col(line_col)
    fields = line_fields(line)
    ts = strict_timestamp(fields)
    temp = parsed_temperature(fields)
    reason = (F.when(line.isNull(), F.lit("null line"))
              .when(F.size(fields) < 3, F.lit("fewer than three fields"))
              .when(ts.isNull(), F.lit("timestamp is not a whole number"))
              .when(temp.isNull(), F.lit("temperature is not a number")))
    failure = F.raise_error(F.concat(F.lit("invalid sensor message ("), reason,
                                     F.lit("): "), F.coalesce(line, F.lit("<null>"))))

    checked = feed.filter(F.when(reason.isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select(*keep, parsed_id(fields).alias("id"), ts.alias("timestamp"),
                          temp.alias("temperature"))


def project(readings: DataFrame, cols=("seq", "id", "temperature")) -> DataFrame:
    """Keep a subset of a reading's fields."""
    return readings.select(*cols)


def filter_prefix(readings: DataFrame, prefix: str = "sensor_1", col: str = "id") -> DataFrame:
    """Readings whose id starts with ``prefix`` (exact, case-sensitive).

    On a stored column the prefix test reaches the Parquet reader as a
    pushed filter."""
    return readings.filter(F.col(col).startswith(F.lit(prefix)))


def table_query(readings: DataFrame, select: str = "id, temperature",
                where: str = "id = 'sensor_6'", keep=("seq",)) -> DataFrame:
    """A relational select and filter written as expression strings over the
    reading table; on a stream the result is append-only."""
    exprs = list(keep) + [s.strip() for s in select.split(",")]
    return readings.where(where).selectExpr(*exprs)


def format_readings(readings: DataFrame, keep=("seq",)) -> DataFrame:
    """Each reading as the text ``SensorReading(id,timestamp,temperature)``."""
    return readings.select(*keep, reading_text(F.col("id"), F.col("timestamp"),
                                               F.col("temperature")).alias("value"))


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prefix the rows with a ``label`` column, as a labelled print does."""
    return df.select(F.lit(label).alias("label"), "*")
