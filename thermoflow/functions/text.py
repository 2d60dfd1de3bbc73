"""Text expressions: regex tokenizing and the printed forms of readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default word separator: runs of characters other than ASCII letters,
# digits and underscore.
WORD_SEPARATOR = r"\W+"


def split_tokens(line: Column, pattern: str = WORD_SEPARATOR) -> Column:
    """Tokens of ``line`` split at every match of ``pattern``.

    A leading empty token stays, trailing empty tokens are dropped, and a
    line without any match (the empty line included) is its own single token.
    Spark's ``split`` keeps trailing empties, so they are cut here by
    locating the last non-empty token.
    """
    parts = F.split(line, pattern, -1)
    # Position of the last non-empty token, counted from the end (0 if none).
    from_end = F.array_position(F.reverse(F.transform(parts, lambda t: t != F.lit(""))), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return (F.when(F.size(parts) == 1, parts)
            .otherwise(F.slice(parts, 1, keep)))


def double_text(value: Column) -> Column:
    """A double as JVM text: 32.0, 35.8, 1.0E7, NaN, Infinity."""
    return value.cast("string")


def reading_text(id_: Column, timestamp: Column, temperature: Column) -> Column:
    """``SensorReading(id,timestamp,temperature)`` with no spaces."""
    return F.concat(F.lit("SensorReading("), id_, F.lit(","), timestamp.cast("string"),
                    F.lit(","), double_text(temperature), F.lit(")"))
