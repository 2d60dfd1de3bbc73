"""Threshold, tie and lateness boundaries of the reading operators."""

import math
import re

from tests.conftest import readings_frame
from thermoflow.operators import alerts, rolling, routing, watermarks, windows
from thermoflow.operators.sequence import ordered_scan, with_ranges

ONE_SENSOR = [(1, "s", 1, 20.0), (2, "s", 2, 30.0), (3, "s", 3, 40.5), (4, "s", 4, 32.0), (5, "s", 5, 31.5)]


def seqs(df, col="seq"):
    return sorted(r[col] for r in df.collect())


def test_high_low_tags(spark):
    tagged = routing.split_tags(readings_frame(spark, ONE_SENSOR))
    assert seqs(routing.select_tags(tagged, ["high"])) == [3, 4, 5]
    assert seqs(routing.select_tags(tagged, ["low"])) == [1, 2]
    assert seqs(routing.select_tags(tagged, ["high", "low"])) == [1, 2, 3, 4, 5]


def test_nan_is_low_and_healthy(spark):
    df = readings_frame(spark, [(1, "s", 1, float("nan")), (2, "s", 1, float("inf"))])
    tags = {r["seq"]: r["tags"] for r in routing.split_tags(df).collect()}
    assert tags == {1: ["low"], 2: ["high"]}
    routed = {r["seq"]: r["status"] for r in routing.freezing_monitor(df).collect()}
    assert routed == {1: "healthy", 2: "healthy"}


def test_freezing_routes(spark):
    routed = routing.freezing_monitor(readings_frame(spark, ONE_SENSOR))
    assert seqs(routing.route(routed, "freezing-warning")) == [1, 2, 5]
    assert seqs(routing.route(routed, "main")) == [3, 4]
    assert all(r["temperature"] is None for r in routing.route(routed, "freezing-warning").collect())


def test_co_map_and_union(spark):
    df = readings_frame(spark, ONE_SENSOR)
    co = {r["seq"]: (r["temperature"], r["status"]) for r in routing.co_map(df).collect()}
    assert co[3] == (40.5, "high temperature warning") and co[2] == (None, "healthy")
    union = routing.union_tagged(df)
    assert union.count() == 10
    assert sorted(r["branch"] for r in union.filter("seq = 1").collect()) == ["all", "low"]


def test_jump_alerts_strict_and_inclusive(spark):
    df = readings_frame(spark, ONE_SENSOR)
    assert seqs(alerts.jump_alerts(df)) == [3]
    assert seqs(alerts.jump_alerts_inclusive(df)) == [1, 2, 3]


def test_jump_alerts_nan_and_infinity(spark):
    df = readings_frame(spark, [(1, "s", 1, 1.0), (2, "s", 1, float("nan")), (3, "s", 1, 50.0),
                                (4, "s", 1, float("inf")), (5, "s", 1, float("inf"))])
    assert seqs(alerts.jump_alerts(df)) == [4]


def test_rolling_reduce_and_max(spark):
    sample = [(1, "sensor_1", 1547718199, 35.8), (5, "sensor_1", 1547718199, 35.8),
              (6, "sensor_1", 1547718200, 35.9), (7, "sensor_1", 1547718198, 35.9),
              (8, "sensor_1", 1547718199, 32.0)]
    df = readings_frame(spark, sample)
    red = [(r["timestamp"], round(r["temperature"], 6))
           for r in rolling.rolling_reduce(df).orderBy("n").collect()]
    assert red == [(1547718199, 35.8), (1547718200, 45.8), (1547718201, 45.9),
                   (1547718202, 45.9), (1547718203, 42.0)]
    mx = [(r["timestamp"], r["temperature"]) for r in rolling.rolling_max(df).orderBy("n").collect()]
    assert [t for _, t in mx] == [35.8, 35.8, 35.9, 35.9, 35.9]
    assert {ts for ts, _ in mx} == {1547718199}


def test_rolling_max_keeps_nan(spark):
    df = readings_frame(spark, [(1, "s", 1, 1.0), (2, "s", 2, float("nan")), (3, "s", 3, 5.0)])
    got = [r["temperature"] for r in rolling.rolling_max(df).orderBy("n").collect()]
    assert got[0] == 1.0 and math.isnan(got[1]) and math.isnan(got[2])


def test_window_min_by_ties_and_nan(spark):
    df = readings_frame(spark, [(1, "s", 0, 5.0), (2, "s", 1, 5.0), (3, "s", 2, float("nan")),
                                (4, "s", 16, float("nan"))])
    got = {r["window_start"]: (r["seq"], r["temperature"]) for r in windows.window_min_by(df).collect()}
    assert got[0] == (1, 5.0)
    assert got[15][0] == 4 and math.isnan(got[15][1])


def test_window_reduce_takes_last_arrival_and_nan(spark):
    df = readings_frame(spark, [(1, "s", 5, 3.0), (2, "s", 1, 9.0), (3, "s", 20, 1.0),
                                (4, "s", 21, float("nan"))])
    got = {r["window_start"]: (r["timestamp"], r["temperature"]) for r in windows.window_reduce(df).collect()}
    assert got[0] == (1, 3.0)
    assert got[15][0] == 21 and math.isnan(got[15][1])


def test_count_window(spark):
    sample = [(1, "sensor_1", 1547718199, 35.8), (5, "sensor_1", 1547718199, 35.8),
              (6, "sensor_1", 1547718200, 35.9), (7, "sensor_1", 1547718198, 35.9),
              (8, "sensor_1", 1547718199, 32.0)]
    got = sorted((r["group_no"], r["seq"]) for r in
                 windows.count_window_min_by(readings_frame(spark, sample), 2).collect())
    assert got == [(0, 1), (1, 6)]


def test_late_data_firings(spark):
    # One sensor, 15 s windows, 1 s delay, 10 s lateness.
    rows = [(1, 1, 30), (2, 5, 20), (3, 7, 20), (4, 15, 40), (5, 14, 25), (6, 16, 41),
            (7, 3, 10), (8, 4, 50), (9, 26, 42), (10, 2, 5), (11, 6, 4)]
    df = readings_frame(spark, [(seq, "s", ts, t) for seq, ts, t in rows])
    stamped = watermarks.bounded_watermark(df)
    status = {r["seq"]: r["status"] for r in stamped.collect()}
    assert [status[i] for i in range(1, 12)] == ["on_time"] * 6 + ["late", "late", "on_time",
                                                                   "too_late", "too_late"]
    fires = sorted((r["window_start"], r["firing"], r["timestamp"], r["temperature"])
                   for r in watermarks.window_firings(stamped).collect())
    assert fires == [(0, 1, 5, 20.0), (0, 2, 3, 10.0), (0, 3, 3, 10.0), (15, 1, 15, 40.0)]
    assert seqs(watermarks.late_rows(stamped)) == [10, 11]


def test_copies_see_each_other(spark):
    df = readings_frame(spark, [(1, "s", 100, 1.0), (2, "s", 200, 1.0), (2, "s", 200, 1.0)])
    got = sorted((r["seq"], r["copy"], r["watermark"]) for r in watermarks.bounded_watermark(df).collect())
    assert got == [(1, 1, None), (2, 1, 99), (2, 2, 199)]


def test_marker_watermark(spark):
    df = readings_frame(spark, [(1, "m", 100, 1.0), (2, "x", 500, 1.0), (3, "x", 50, 1.0),
                                (4, "m", 120, 1.0), (5, "x", 90, 1.0)])
    got = {r["seq"]: (r["watermark"], r["status"])
           for r in watermarks.marker_watermark(df, marker="m").collect()}
    assert got[1] == (None, "on_time") and got[2] == (100, "on_time")
    assert got[3] == (100, "too_late") and got[5] == (120, "too_late")


def test_rising_alert_cases(spark):
    cases = {  # id: readings as (clock seconds, value)
        "a": [(0, 20)],
        "b": [(0, 20), (4, 21), (8, 21)],
        "c": [(0, 20), (4, 21), (12, 22), (15, 23), (30, 5)],
        "d": [(0, -5), (3, -4)],
        "e": [(0, 20), (10, 19)],
    }
    rows, seq = [], 0
    for ident, readings in cases.items():
        for clock, value in readings:
            seq += 1
            rows.append((seq, ident, 0, value, clock))
    got = sorted((r["id"], int(r["fired_at"].timestamp())) for r in
                 alerts.rising_alerts(readings_frame(spark, rows)).collect())
    assert got == [("a", 10), ("c", 10), ("c", 22), ("d", 13), ("e", 10)]
    msg = alerts.rising_alerts(readings_frame(spark, rows)).filter("id = 'a'").first()["message"]
    assert msg == "sensor a温度10s持续上升"


def test_long_rises_are_held_in_bounded_pieces(spark, monkeypatch):
    monkeypatch.setattr(alerts, "RISES_PER_PIECE", 7)
    rows = [(i, "up", 0, i + 1.0, 3 * i) for i in range(200)]  # rises all the time, a reading every 3 s
    rows += [(i, "nan", 0, float("nan"), i) for i in range(200, 300)]
    rows += [(300 + i, "down", 0, float(100 + i if i < 20 else 0), 4 * i) for i in range(25)]
    found = sorted((r.id, int(r.fired_at.timestamp())) for r in alerts.rising_alerts(readings_frame(spark, rows)).collect())
    armed, want = None, []
    for clock in range(0, 600, 3):
        if armed is None or clock >= armed:
            armed = clock + 10
            want.append(("up", armed))
    assert found == [("down", at) for at in range(10, 80, 12)] + want


def test_ranges_follow_the_number_of_rows(spark):
    """Arrival numbers may lie far apart; a range still holds about so many rows."""
    rows = spark.range(1000).selectExpr("IF(id < 900, 'busy', concat('rare', id)) AS id", "id * 1000000007 AS seq")
    for keys, ranges in (([], 11), (["id"], 10 + 100)):  # the last row begins a range
        split = with_ranges(rows, keys, "seq", 100)
        assert split.count() == 1000 and split.select(*keys, "_split").distinct().count() == ranges


def test_only_keys_with_several_ranges_are_summed_up(spark):
    rows = spark.createDataFrame([("busy", i, float(i % 7)) for i in range(40)] + [(f"rare{i % 30}", i, float(i)) for i in range(60)]
                                 + [(None, 1, 1.0), (None, 2, 2.0), ("busy", None, 9.0)], "id string, seq long, temperature double")
    scan = ordered_scan(rows, ["id"], ["seq"], lag_of="temperature", max_of="temperature", first_of=["temperature"],
                        sums=["temperature"], rows_per_split=10)
    got = {(r.id, r.seq): (r._n, r._prev, r._max, r._first_temperature, r._sum_temperature) for r in scan.collect()}
    want, seen = {}, {}
    for key, seq, t in sorted(((r.id, r.seq, r.temperature) for r in rows.collect() if r.id), key=lambda r: (r[1] is not None, r[1])):
        before = seen.setdefault(key, [])
        want[key, seq] = (len(before) + 1, before[-1] if before else None, max([*before, t]), (before or [t])[0], sum(before) + t)
        before.append(t)
    assert got == want  # rows without a key are left out and one without a number comes first
    plan = scan._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join (\w+)", plan)[1] == "LeftOuter"  # rows of the other keys need no summary to be kept
