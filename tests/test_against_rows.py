"""The ordered-scan operators against row-by-row loops, with hot keys cut
into many splits, on the smallest tables and on hand-made odd rows."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from tests import rowmodel
from thermoflow.operators import alerts, readings as rd, rolling, watermarks, windows, words
from thermoflow.sources.tables import read_sensor_feed, read_text_lines

SPLIT = 40  # rows per split: small enough that every busy sensor is cut many times


def _norm(rows):
    return collections.Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v)
                                     else (round(v, 9) if isinstance(v, float) else v) for v in r)
                               for r in rows)


@pytest.fixture(scope="module")
def feed_rows(small_tables):
    table = pq.read_table(f"{small_tables}/sensor_feed.parquet").to_pylist()
    return [(r["seq"], r["arrived_at"], r["line"]) for r in table]


@pytest.fixture(scope="module")
def model(feed_rows):
    return rowmodel.readings(feed_rows)


@pytest.fixture(scope="module")
def readings(spark, small_tables):
    return rd.parse_readings(read_sensor_feed(spark, small_tables)).cache()


def test_rolling(readings, model):
    roll = rowmodel.rolling(model)
    got = rolling.rolling_reduce(readings, rows_per_split=SPLIT).select(
        "id", "n", "seq", "timestamp", "temperature").collect()
    assert _norm(got) == _norm([r[:5] for r in roll])
    got = rolling.rolling_max(readings, rows_per_split=SPLIT).select(
        "id", "n", "seq", "timestamp", "temperature").collect()
    assert _norm(got) == _norm([(a, b, c, f, g) for a, b, c, d, e, f, g in roll])


def test_jumps(readings, model):
    got = alerts.jump_alerts(readings, rows_per_split=SPLIT).select(
        "seq", "id", "previous", "temperature").collect()
    assert _norm(got) == _norm(rowmodel.jump_alerts(model))
    got = alerts.jump_alerts_inclusive(readings, rows_per_split=SPLIT).select(
        "seq", "id", "previous", "temperature").collect()
    assert _norm(got) == _norm(rowmodel.jump_alerts(model, inclusive=True, initial=0.0))


def test_watermarks_and_firings(readings, model):
    got = watermarks.bounded_watermark(readings, rows_per_split=SPLIT).select(
        "seq", "copy", "id", "timestamp", "watermark", "status").collect()
    assert _norm(got) == _norm(rowmodel.watermarks(model))
    got = watermarks.marker_watermark(readings, rows_per_split=SPLIT).select(
        "seq", "copy", "id", "timestamp", "watermark", "status").collect()
    assert _norm(got) == _norm(rowmodel.watermarks(model, marker="sensor_1"))
    stamped = watermarks.bounded_watermark(readings, rows_per_split=SPLIT)
    got = watermarks.window_firings(stamped).select(
        "id", "window_start", "window_end", "firing", "timestamp", "temperature", "seq").collect()
    assert _norm(got) == _norm(rowmodel.event_window_firings(model))


def test_rising(readings, model):
    clocked = [dict(r, clock=int(r["arrived_at"].timestamp() * 1_000_000)) for r in model]
    got = [(r["id"], int(r["fired_at"].timestamp() * 1_000_000))
           for r in alerts.rising_alerts(readings, rows_per_split=SPLIT).collect()]
    assert _norm(got) == _norm(rowmodel.rising_alerts(clocked))


def test_count_windows(readings, model):
    got = windows.count_window_min_by(readings, 2, rows_per_split=SPLIT).select(
        "id", "group_no", "seq", "timestamp", "temperature").collect()
    assert _norm(got) == _norm(rowmodel.count_windows(model))


def test_running_word_count(spark, small_tables):
    lines = read_text_lines(spark, small_tables)
    got = words.running_word_count(lines, rows_per_split=SPLIT).collect()
    table = pq.read_table(f"{small_tables}/text_lines.parquet").to_pylist()
    seen = collections.Counter()
    expected = []
    for row in sorted(table, key=lambda r: r["line_id"]):
        for pos, tok in enumerate(rowmodel.tokens(row["line"], r"\W+")):
            if tok:
                seen[tok] += 1
                expected.append((row["line_id"], pos, tok, seen[tok]))
    assert _norm((r["line_id"], r["position"], r["word"], r["count"]) for r in got) == _norm(expected)


def test_odd_rows(spark):
    # Hand-made feed: copies, a redelivery, NaN, Infinity, repeated stamps.
    from tests.conftest import feed_frame

    lines = ["a, 100, 1.0", "a, 100, 1.0", "b, 90, NaN", "a, 101, 12.0", "b, 80, 1e400",
             "a, 99, 12.0", "b, 70, 5", "a, 200, -3", "a, 100, 1.0", None, "a, 300, 30"]
    feed = feed_frame(spark, lines)
    # identical copies share seq 2
    feed = feed.withColumn("seq", feed["seq"] - (feed["seq"] == 2).cast("long"))
    rows = [(r["seq"], r["arrived_at"], r["line"]) for r in feed.collect()]
    model = rowmodel.readings(rows)
    readings = rd.parse_readings(feed)
    got = rolling.rolling_max(readings, rows_per_split=1).select(
        "id", "n", "seq", "timestamp", "temperature").collect()
    assert _norm(got) == _norm([(a, b, c, f, g) for a, b, c, d, e, f, g in rowmodel.rolling(model)])
    got = watermarks.bounded_watermark(readings, rows_per_split=1).select(
        "seq", "copy", "id", "timestamp", "watermark", "status").collect()
    assert _norm(got) == _norm(rowmodel.watermarks(model))
    got = alerts.jump_alerts_inclusive(readings, rows_per_split=1).select(
        "seq", "id", "previous", "temperature").collect()
    assert _norm(got) == _norm(rowmodel.jump_alerts(model, inclusive=True, initial=0.0))
