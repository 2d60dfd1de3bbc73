"""User-defined folds over a key's rows in arrival order, one result per row.

A fold whose next state depends on the last one in any way can only be run row
by row.  Tasks stream through their keys' sorted rows, so memory does not grow
with a key.  Where a stretch of rows can be summed up in advance, as for
exponential smoothing, the stretches of a busy key run in different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, with_ranges
from thermoflow.session import ship_package


def rolling_fold(rows: DataFrame, step: Callable, result: str, keys: Sequence[str] = ("id",),
                 order: Sequence[str] = ("seq",), values: Sequence[str] = ("timestamp", "temperature"),
                 start: str | None = None) -> DataFrame:
    """``rows`` with the column ``result`` (name and type, as in ``"total double"``):
    the state after each row of its key.

    ``step(state, *values)`` returns the next state.  The state before a key's
    first row is None, or the value of column ``start`` there.  States are any
    values that fit the type.  Rows tied on ``order`` are taken in an order of
    their values, so give a column that tells them apart where that matters.
    """
    ship_package()
    added = T.StructType.fromDDL(result)[0]
    name, kind = added.name, to_arrow_type(added.dataType)
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, *order, *[v for v in values if v not in order])

    def run(batches):
        last, state = None, None
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in values]
            starts = batch.column(start).to_pylist() if start else None
            for i, key in enumerate(zip(*[batch.column(k).to_pylist() for k in keys])):
                if key != last:
                    last, state = key, starts[i] if starts else None
                state = step(state, *[c[i] for c in columns])
                found.append(state)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, name])

    return placed.mapInArrow(run, T.StructType([*rows.schema.fields, added]))


def smoothed_temperature(readings: DataFrame, alpha: float = 0.1, key: str = "id", order: str = "seq",
                         rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Exponentially smoothed temperature after every reading, in arrival order.

    The first of a key's readings is its own smoothed value; then each weighs
    ``alpha`` and all before it the rest.  NaN and infinite temperatures are left
    out.  A range of arrivals changes the smoothed value by a factor and an
    addend, which follow from its rows alone; the ranges' starting values are
    folded from those, and then all ranges run apart.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    part = [key, "_split"]
    in_order = Window.partitionBy(*part).orderBy(order)
    finite = readings.where("NOT isnan(temperature) AND abs(temperature) < double('Infinity')").select(key, order, "temperature")
    finite = with_ranges(finite, [key], order, rows_per_split).withColumn("_place", F.row_number().over(in_order))
    ranges = finite.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"), F.min_by("temperature", "_place").alias("_first"))
    last = F.col("_rows") - F.col("_place")
    ranges = (finite.join(ranges, part).groupBy(*part, "_rows", "_first")
              .agg(F.sum(alpha * F.col("temperature") * F.pow(F.lit(1 - alpha), last)).alias("_added")))

    def after_range(state, rows, first, added):
        # The key's first reading counts as if the value had been its own before.
        before, number = (first, 0) if state is None else (state["value"], state["rows"])
        return {"value": (1 - alpha) ** rows * before + added, "rows": number + rows}

    def after_reading(value, temperature):
        return temperature if value is None else alpha * temperature + (1 - alpha) * value

    folded = rolling_fold(ranges, after_range, "_end struct<value:double,rows:long>", [key], ["_split"], ["_rows", "_first", "_added"])
    starts = folded.select(*part, F.lag("_end").over(Window.partitionBy(key).orderBy("_split")).alias("_before"))
    rows = finite.join(starts, part).select(
        *part, order, "temperature", "_place", F.col("_before.value").alias("_value"),
        (F.coalesce("_before.rows", F.lit(0)) + F.col("_place")).alias("n"))
    return rolling_fold(rows, after_reading, "smoothed double", part, ["_place"], ["temperature"], start="_value").select(
        key, "n", order, "temperature", "smoothed")
