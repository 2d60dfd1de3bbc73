"""Text files, landed feeds and user folds against plain loops."""

import os
import random

import pytest

from tests.conftest import readings_frame
from thermoflow.operators import folds, rolling
from thermoflow.plans import batch, streams
from thermoflow.streaming import jobs


def test_lines_of_text_files_are_numbered_whatever_the_parts(spark, tmp_path):
    texts = {"a.txt": "one\r\ntwo\rthree\n\n  last line", "empty.txt": "", "sub dir/b+c%20.txt": "W\n" * 5,
             "long.txt": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(2000)), "sub dir/ü.txt": "\n \n\tword\n"}
    for name, text in texts.items():
        path = tmp_path / "texts" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    want = []
    for name in sorted(texts, key=str.encode):
        want += [(name, i + 1, line) for i, line in enumerate(texts[name].replace("\r\n", "\n").replace("\r", "\n").split("\n"))]
        if not want[-1][2] and want[-1][0] == name:
            want.pop()  # the text ends with a line break, or is empty
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = batch.text_folder_ingest(spark, str(tmp_path / "texts"), output_dir=str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found.collect())) == sorted(want)
    stored = spark.read.parquet(str(tmp_path / "out" / "text_lines.parquet")).orderBy("line_id").collect()
    assert [(r.line_id, r.path, r.line_no, r.line) for r in stored] == [(i + 1, *row) for i, row in enumerate(want)]
    counts = {r.word: r["count"] for r in batch.word_count_batch(spark, str(tmp_path / "out")).collect()}
    assert counts["W"] == 5 and counts["line"] == 2001


def test_a_landed_feed_goes_on_after_a_restart(spark, scratch):
    sent = []
    for start in range(3):  # each start reads lines that no other can read again
        folder = os.path.join(scratch, f"feed-{start}")
        os.makedirs(folder)
        for part in range(2):
            lines = [f"{start}.{part}.{i}" for i in range(30)] + ["", " ", "same", "same"]
            path = os.path.join(folder, f"{part}.txt")
            with open(path, "w") as f:
                f.write("".join(line + "\n" for line in lines))
            os.utime(path, (1_700_000_000 + part,) * 2)
            sent += lines
        source = spark.readStream.option("maxFilesPerTrigger", "1").text(folder)
        stored = streams.socket_landing_job(spark, scratch, output_dir=f"{scratch}/out", source=source, trigger={"availableNow": True})
        assert [tuple(r) for r in stored.orderBy("number").collect()] == [(i + 1, line) for i, line in enumerate(sent)]


@pytest.fixture(scope="module")
def busy_feed(spark):
    """One sensor sends most readings; values and copies are made up for the test."""
    draw = random.Random(3)
    rows = [(i, draw.choice(["busy"] * 8 + ["a", "b"]), 1000 + i // 3, draw.choice([draw.gauss(20, 9), 30.0]), i) for i in range(600)]
    rows += [(i, "odd", 5, t, i) for i, t in ((600, float("nan")), (601, float("inf")), (602, 1.0), (603, 3.0))]
    return rows, readings_frame(spark, rows)


def test_folds_equal_loops(spark, busy_feed):
    rows, readings = busy_feed

    def step(state, timestamp, temperature):  # neither associative nor commutative
        return (temperature if state is None else abs(state - temperature) / 2) + timestamp % 7

    found = {(r.id, r.seq): r.total for r in folds.rolling_fold(readings, step, "total double").collect()}
    states = {}
    for seq, key, timestamp, temperature, _ in sorted(rows):
        states[key] = step(states.get(key), timestamp, temperature)
        assert found[key, seq] == states[key] or states[key] != states[key]

    def reduce(state, timestamp, temperature):
        return {"timestamp": timestamp, "temperature": temperature} if state is None else {
            "timestamp": state["timestamp"] + 1, "temperature": temperature + 10}

    folded = folds.rolling_fold(readings, reduce, "s struct<timestamp:long,temperature:double>").select("id", "seq", "s.*")
    built_in = rolling.rolling_reduce(readings, rows_per_split=40).select("id", "seq", "timestamp", "temperature")
    assert sorted(map(str, folded.collect())) == sorted(map(str, built_in.collect()))


@pytest.mark.parametrize("alpha", [0.1, 0.7, 1.0])
def test_smoothing_equals_a_loop_with_busy_sensors_in_many_ranges(spark, busy_feed, alpha):
    rows, readings = busy_feed
    want, last = {}, {}
    for seq, key, _, temperature, _ in sorted(rows):
        if abs(temperature) < float("inf"):
            n, value = last.get(key, (0, temperature))
            last[key] = n + 1, alpha * temperature + (1 - alpha) * value
            want[key, n + 1] = (seq, temperature, last[key][1])
    for width in (25, 1_000_000):
        found = {(r.id, r.n): (r.seq, r.temperature, r.smoothed)
                 for r in folds.smoothed_temperature(readings, alpha, rows_per_split=width).collect()}
        assert found.keys() == want.keys()
        assert all(found[k][:2] == want[k][:2] and found[k][2] == pytest.approx(want[k][2], abs=1e-9) for k in want)


def test_no_readings_no_folds(spark, busy_feed):
    assert folds.smoothed_temperature(busy_feed[1].limit(0)).count() == 0
