"""Timers of the wall-clock rising alert, against a walk over single readings."""

import random

import pandas as pd

from thermoflow.streaming.processors import RisingProcessor


class Handle:
    """One sensor's state and timers, with the number of timer calls."""

    def __init__(self):
        self.saved, self.timers, self.calls, self.now = None, set(), 0, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.saved

    def update(self, value):
        self.saved = value

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls += 1
        self.timers.remove(at)

    def getCurrentProcessingTimeInMs(self):
        return self.now


def test_a_batch_sets_its_timer_once():
    draw = random.Random(3)
    for _ in range(200):
        handle, processor = Handle(), RisingProcessor(delay_ms=10_000)
        processor.init(handle)
        previous, armed = 0.0, None
        for now in (1000, 2000, 3000):
            values = [draw.choice([1.0, 2.0, 3.0, 4.0, float("nan")]) for _ in range(draw.randint(1, 6))]
            for v in values:
                if v > previous and armed is None:
                    armed = now + 10_000
                elif v <= previous:
                    armed = None
                previous = v
            rows = pd.DataFrame({"seq": range(len(values)), "temperature": values}).sample(frac=1, random_state=now)
            handle.now, handle.calls = now, 0
            assert list(processor.handleInputRows(("a",), iter([rows[:2], rows[2:]]), handle)) == []
            assert handle.timers == ({armed} if armed else set()) and handle.calls <= 2
