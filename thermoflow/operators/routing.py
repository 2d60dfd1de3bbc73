"""Tagging, selecting, co-mapping, unions and side outputs of readings.

Tags and routes are ordinary columns: a split stream is an array of tags, a
side output is a route value, and every output is a filter of one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.compare import gt, lt

HIGH_THRESHOLD = 30.0
FREEZING_THRESHOLD = 32.0


def is_high(threshold: float = HIGH_THRESHOLD):
    """True when temperature > threshold; NaN is not high."""
    return gt(F.col("temperature"), threshold)


def split_tags(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Add ``tags``: ['high'] above the threshold, else ['low']."""
    tag = F.when(is_high(threshold), F.lit("high")).otherwise(F.lit("low"))
    return readings.withColumn("tags", F.array(tag))


def select_tags(tagged: DataFrame, names=("high",)) -> DataFrame:
    """Readings carrying any of the named tags."""
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.filter(F.arrays_overlap(F.col("tags"), wanted))


def co_map(readings: DataFrame, threshold: float = HIGH_THRESHOLD, keep=("seq",)) -> DataFrame:
    """High readings become (id, temperature, 'high temperature warning');
    low readings become (id, null, 'healthy').  One pass, one shape."""
    high = is_high(threshold)
    return readings.select(
        *keep, "id",
        F.when(high, F.col("temperature")).otherwise(F.lit(None).cast("double")).alias("temperature"),
        F.when(high, F.lit("high temperature warning")).otherwise(F.lit("healthy")).alias("status"),
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """N-way union by column name that keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_tagged(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """High, low and all readings unioned with duplicates, each branch named.

    Built as one pass that emits two rows per reading (its tag branch and
    'all'), which reads the input once instead of three times."""
    branch = F.when(is_high(threshold), F.lit("high")).otherwise(F.lit("low"))
    return (readings.withColumn("branch", F.explode(F.array(branch, F.lit("all"))))
            .select("seq", "branch", "id", "timestamp", "temperature"))


def freezing_monitor(readings: DataFrame, threshold: float = FREEZING_THRESHOLD,
                     keep=("seq",)) -> DataFrame:
    """Route readings below ``threshold`` to 'freezing-warning' as
    (id, null, 'freezing'); the rest go to 'main' as (id, temperature,
    'healthy').  NaN fails the test and is healthy."""
    cold = lt(F.col("temperature"), threshold)
    return readings.select(
        *keep, "id",
        F.when(cold, F.lit(None).cast("double")).otherwise(F.col("temperature")).alias("temperature"),
        F.when(cold, F.lit("freezing")).otherwise(F.lit("healthy")).alias("status"),
        F.when(cold, F.lit("freezing-warning")).otherwise(F.lit("main")).alias("output"),
    )


def route(df: DataFrame, output: str, col: str = "output") -> DataFrame:
    """The rows of one named output of a routed DataFrame."""
    return df.filter(F.col(col) == F.lit(output))
