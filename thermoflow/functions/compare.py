"""Comparisons with JVM semantics for NaN.

Spark orders NaN above every number, so ``NaN > 30`` is true in Spark; on the
JVM every comparison with NaN is false.  These helpers give the JVM answer,
which is what thresholds and alerts are defined by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _numbers(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(c)
    return cond


def gt(a: Column, b) -> Column:
    """``a > b``, false when either side is NaN."""
    b = b if isinstance(b, Column) else F.lit(float(b))
    return _numbers(a, b) & (a > b)


def lt(a: Column, b) -> Column:
    """``a < b``, false when either side is NaN."""
    b = b if isinstance(b, Column) else F.lit(float(b))
    return _numbers(a, b) & (a < b)


def le(a: Column, b) -> Column:
    """``a <= b``, false when either side is NaN."""
    b = b if isinstance(b, Column) else F.lit(float(b))
    return _numbers(a, b) & (a <= b)


def gt_abs_diff(a: Column, b: Column, threshold: float) -> Column:
    """``|a - b| > threshold``; a NaN difference never passes."""
    diff = F.abs(a - b)
    return ~F.isnan(diff) & (diff > F.lit(float(threshold)))


def ge_abs_diff(a: Column, b: Column, threshold: float) -> Column:
    """``|a - b| >= threshold``; a NaN difference never passes."""
    diff = F.abs(a - b)
    return ~F.isnan(diff) & (diff >= F.lit(float(threshold)))
