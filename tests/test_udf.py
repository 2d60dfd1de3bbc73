"""Per-task set-up and tear-down of user maps."""

import os

import pandas as pd
import pytest

from tests.conftest import readings_frame
from thermoflow.operators.udf import map_with_setup


def _recorder(folder):
    def setup():
        path = os.path.join(folder, f"task-{os.getpid()}-{id(object())}.log")
        with open(path, "a") as f:
            f.write("setup\n")
        return path

    def teardown(path):
        with open(path, "a") as f:
            f.write("teardown\n")
    return setup, teardown


def _logs(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            out.append(f.read().split())
    return out


def test_setup_once_per_task_and_default_zero(spark, tmp_path):
    df = readings_frame(spark, [(i, "s", i, float(i)) for i in range(40)]).repartition(4)
    setup, teardown = _recorder(str(tmp_path))
    got = map_with_setup(df, setup=setup, teardown=teardown).collect()
    assert sorted(r["seq"] for r in got) == list(range(40))
    assert {r["value"] for r in got} == {0}
    logs = _logs(str(tmp_path))
    assert len(logs) == 4 and all(log == ["setup", "teardown"] for log in logs)


def test_teardown_runs_when_the_function_fails(spark, tmp_path):
    df = readings_frame(spark, [(1, "s", 1, 1.0)]).coalesce(1)
    setup, teardown = _recorder(str(tmp_path))

    def broken(batch: pd.DataFrame) -> pd.Series:
        raise ValueError("made-up failure for the test")

    with pytest.raises(Exception, match="made-up failure"):
        map_with_setup(df, broken, setup=setup, teardown=teardown).collect()
    assert all(log[-1] == "teardown" for log in _logs(str(tmp_path)))
