"""User functions applied per task with set-up and tear-down."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def _zero(batch: pd.DataFrame) -> pd.Series:
    return pd.Series(0, index=batch.index, dtype="int32")


def map_with_setup(readings: DataFrame, fn: Callable[[pd.DataFrame], pd.Series] = _zero,
                   setup: Callable[[], object] | None = None,
                   teardown: Callable[[object], None] | None = None,
                   keep=("seq",), value_type: str = "int") -> DataFrame:
    """Apply ``fn`` to every reading after one ``setup`` per task.

    ``fn`` takes an Arrow batch as a pandas DataFrame and returns one value
    per row.  ``setup`` runs before the task's first row, ``teardown`` (given
    the set-up result) after its last, also when the task fails.
    """
    keep = list(keep)

    def run(batches):
        resource = setup() if setup is not None else None
        try:
            for batch in batches:
                out = batch[keep].copy()
                out["value"] = fn(batch)
                yield out
        finally:
            if teardown is not None:
                teardown(resource)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in readings.schema.fields if f.name in keep)
    return readings.mapInPandas(run, schema=f"{fields}, value {value_type}")
