import math

import pytest

from tests.conftest import feed_frame
from thermoflow.operators import readings as rd

SAMPLE = [  # the bundled sample readings, with a duplicate and out-of-order stamps
    "sensor_1, 1547718199, 35.8",
    "sensor_6, 1547718201, 15.4",
    "sensor_7, 1547718202, 6.7",
    "sensor_10, 1547718205, 38.1",
    "sensor_1, 1547718199, 35.8",
    "sensor_1, 1547718200, 35.9",
    "sensor_1, 1547718198, 35.9",
    "sensor_1, 1547718199, 32",
]


def test_sample_parses_to_typed_readings(spark):
    got = rd.parse_readings(feed_frame(spark, SAMPLE)).orderBy("seq").collect()
    assert len(got) == 8
    assert (got[7]["id"], got[7]["timestamp"], got[7]["temperature"]) == ("sensor_1", 1547718199, 32.0)


@pytest.mark.parametrize("line, reason, parsed", [
    (None, "null_line", None),
    ("", "too_few_fields", None),
    ("   ", "too_few_fields", None),
    ("a,1", "too_few_fields", None),
    ("a, 1.5, 2", "bad_timestamp", None),
    ("a, 1547718199000, 2", "bad_timestamp", None),
    ("a, -1, 2", "bad_timestamp", None),
    ("a, 1, warm", "bad_temperature", None),
    ("a, 1, n/a", "bad_temperature", None),
    ("a, 1, --", "bad_temperature", None),
    ("a, 1, null", "bad_temperature", None),
    ("a, 1, ", "bad_temperature", None),
    ("a, 1, inf", "bad_temperature", None),
    ("a, 1, 2.5, extra", None, ("a", 1, 2.5)),
    ("a, 1, 2.5, ", None, ("a", 1, 2.5)),
    ("  a ,\t1 ,  2.5\t ", None, ("a", 1, 2.5)),
    ("a,1,2", None, ("a", 1, 2.0)),
    ("a, 1, 35,8", None, ("a", 1, 35.0)),
    ("SENSOR_7, 1, 3.5", None, ("SENSOR_7", 1, 3.5)),
    ("sensör_12, 1, 3.5", None, ("sensör_12", 1, 3.5)),
    ("a, 1, 1e400", None, ("a", 1, math.inf)),
    ("a, 1, Infinity", None, ("a", 1, math.inf)),
    ("a, 9999999999, 1", None, ("a", 9999999999, 1.0)),
])
def test_reason_and_fields(spark, line, reason, parsed):
    row = rd.classify_lines(feed_frame(spark, [line])).first()
    assert row["reason"] == reason
    if parsed is not None:
        assert (row["id"], row["timestamp"], row["temperature"]) == parsed


def test_nan_temperature_is_valid(spark):
    row = rd.parse_readings(feed_frame(spark, ["a, 1, NaN"])).first()
    assert math.isnan(row["temperature"])


def test_valid_plus_bad_equals_input(spark):
    lines = SAMPLE + [None, "", "x", "a, 12345678901234, 1", "a, 1, warm"]
    feed = feed_frame(spark, lines)
    assert rd.parse_readings(feed).count() + rd.bad_lines(feed).count() == len(lines)
    reasons = sorted(r["reason"] for r in rd.bad_lines(feed).collect())
    assert reasons == ["bad_temperature", "bad_timestamp", "null_line", "too_few_fields", "too_few_fields"]


def test_strict_parse_accepts_milliseconds(spark):
    got = rd.parse_readings_strict(feed_frame(spark, ["a, 1547718199000, 2.5"])).first()
    assert got["timestamp"] == 1547718199000


@pytest.mark.parametrize("bad", ["a,1", "a,1.5,2", "a,1,warm", ""])
def test_strict_parse_fails_the_job(spark, bad):
    feed = feed_frame(spark, SAMPLE + [bad])
    with pytest.raises(Exception, match="invalid sensor message"):
        rd.parse_readings_strict(feed).count()


def test_prefix_filter_pushes_down(spark, small_tables):
    from thermoflow.sources.tables import read_table

    plan = rd.filter_prefix(read_table(spark, small_tables, "temperature_store"), "sensor_1") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(id,sensor_1)" in plan


def test_prefix_semantics(spark):
    from tests.conftest import readings_frame

    df = readings_frame(spark, [(1, "sensor_1", 1, 1.0), (2, "sensor_10", 1, 1.0),
                                (3, "SENSOR_1", 1, 1.0), (4, "sensor_2", 1, 1.0)])
    assert sorted(r["seq"] for r in rd.filter_prefix(df, "sensor_1").collect()) == [1, 2]
    assert rd.filter_prefix(df, "").count() == 4


def test_reading_text(spark):
    from tests.conftest import readings_frame

    df = readings_frame(spark, [(1, "sensor_1", 1547718199, 32), (2, "s", 5, 1e7),
                                (3, "s", 5, float("nan")), (4, "s", 5, float("inf"))])
    got = [r["value"] for r in rd.format_readings(df).orderBy("seq").collect()]
    assert got == ["SensorReading(sensor_1,1547718199,32.0)", "SensorReading(s,5,1.0E7)",
                   "SensorReading(s,5,NaN)", "SensorReading(s,5,Infinity)"]
