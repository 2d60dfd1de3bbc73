"""The stateful processor of the wall-clock rising alert, the one job that
needs timers and so ``groupBy(key).transformWithStateInPandas``.

It receives a key's rows of one micro-batch in one or more pandas chunks and
sorts them by arrival number.  The pandas-to-Arrow hand-over turns NaN into
null, so its state keeps a separate NaN marker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _in_order(rows, order: str) -> np.ndarray:
    """The temperatures of a key's rows by arrival number; ids are not held."""
    chunks = [(c[order].to_numpy(), c["temperature"].to_numpy(float)) for c in rows if len(c)]
    if not chunks:
        return np.zeros(0)
    at, values = (np.concatenate(x) for x in zip(*chunks))
    return values if (at[1:] >= at[:-1]).all() else values[np.argsort(at, kind="stable")]


class RisingProcessor(StatefulProcessor):
    """Rising-temperature alert on wall-clock timers.

    A rise arms a processing-time timer ``delay_ms`` ahead unless one is
    armed; a fall or equal value deletes it; comparisons with NaN do
    neither.  When the timer fires the sensor's alert is emitted."""

    def __init__(self, delay_ms: int = 10_000, initial: float = 0.0, order: str = "seq",
                 suffix: str = ""):
        self.delay_ms = delay_ms
        self.initial = initial
        self.order = order
        self.suffix = suffix

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "previous double, previous_nan boolean, armed long")

    def handleInputRows(self, key, rows, timerValues):
        values = _in_order(rows, self.order)
        if not len(values):
            return iter([])
        saved = self.state.get()
        if saved is not None:
            value, was_nan, before = saved
            prev = float("nan") if was_nan else value
        else:
            prev, before = self.initial, None
        # All rows of a batch have one clock, so only what follows the last fall counts.
        earlier = np.concatenate([[prev], values[:-1]])
        falls = np.flatnonzero(values <= earlier)
        armed = None if len(falls) else before
        since = falls[-1] + 1 if len(falls) else 0
        if armed is None and (values[since:] > earlier[since:]).any():
            armed = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        if armed != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if armed is not None:
                self.handle.registerTimer(armed)
        self._save(float(values[-1]), armed)
        return iter([])

    def _save(self, prev: float, armed) -> None:
        nan = bool(np.isnan(prev))
        self.state.update((None if nan else float(prev), nan, armed))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        saved = self.state.get()
        if saved is not None:
            value, was_nan, _armed = saved
            prev = float("nan") if was_nan else value
        else:
            prev = self.initial
        self._save(prev, None)
        fired = pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms", tz="UTC")
        yield pd.DataFrame({"id": [key[0]], "fired_at": [fired],
                            "message": [f"sensor {key[0]}{self.suffix}"]})
