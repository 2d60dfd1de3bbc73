"""Parsing of raw sensor messages ``id, epoch_seconds, temperature``.

A message is split at every comma; the first three fields, stripped of
surrounding spaces and tabs, are the sensor id, the timestamp in whole epoch
seconds and the temperature.  Later fields are ignored.  All checks are plain
Spark expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around each field: space and tab only.
FIELD_PADDING = " \t"

# Largest accepted timestamp in epoch seconds (ten digits); millisecond
# stamps exceed it and are rejected by the lenient parser.
TIMESTAMP_MAX = 9_999_999_999

# A whole number, optionally signed.  \z also refuses a final line break.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# A decimal or exponent numeral, NaN or Infinity, optionally signed.  Spark's
# own cast also takes forms such as 'inf' or '1d'; this pattern keeps the
# accepted language to the numerals a JVM double parser reads.
DOUBLE_NUMERAL = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# Rejection reasons, in the order they are tested.
REASONS = ("null_line", "too_few_fields", "bad_timestamp", "bad_temperature")


def line_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def _field(fields: Column, index: int) -> Column:
    return F.btrim(F.get(fields, index), F.lit(FIELD_PADDING))


def parsed_id(fields: Column) -> Column:
    """Field one, stripped; case and non-ASCII letters are kept."""
    return _field(fields, 0)


def strict_timestamp(fields: Column) -> Column:
    """Field two as any 64-bit whole number; null when it is not one."""
    text = _field(fields, 1)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def parsed_temperature(fields: Column) -> Column:
    """Field three as a double; overflow reads as Infinity, junk as null."""
    text = _field(fields, 2)
    return F.when(text.rlike(DOUBLE_NUMERAL), text.try_cast("double"))
