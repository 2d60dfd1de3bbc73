"""Property tests: random small feeds, checked against the row-by-row
models after repartitioning."""

import collections
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rowmodel
from tests.conftest import feed_frame
from thermoflow.operators import alerts, readings as rd, rolling, watermarks, words

# Made-up message texts: valid readings and every kind of damaged line.
temperature = st.one_of(st.floats(-50, 80, allow_nan=False).map(lambda v: f"{v:.1f}"),
                        st.integers(-50, 80).map(str),
                        st.sampled_from(["NaN", "1e400", "warm", "", "n/a", "--", "null", "35,8"]))
line = st.one_of(
    st.builds(lambda i, t, v: f"s{i}, {t}, {v}", st.integers(1, 3), st.integers(0, 60), temperature),
    st.sampled_from(["", "   ", "s1,5", "s1, 1547718199000, 3.0", "s2 ,\t7 ,  4.5\t "]),
    st.none())


def _norm(rows):
    return collections.Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v)
                                     else (round(v, 9) if isinstance(v, float) else v) for v in r)
                               for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_ordered_operators_match_rows(spark, lines):
    feed = feed_frame(spark, lines).repartition(3)
    rows = [(r["seq"], r["arrived_at"], r["line"]) for r in feed.collect()]
    model = rowmodel.readings(rows)
    readings = rd.parse_readings(feed)
    assert readings.count() + rd.bad_lines(feed).count() == len(lines)
    got = rolling.rolling_reduce(readings, rows_per_split=2).select(
        "id", "n", "seq", "timestamp", "temperature").collect()
    assert _norm(got) == _norm(r[:5] for r in rowmodel.rolling(model))
    got = watermarks.bounded_watermark(readings, rows_per_split=2).select(
        "seq", "copy", "id", "timestamp", "watermark", "status").collect()
    assert _norm(got) == _norm(rowmodel.watermarks(model))
    got = alerts.jump_alerts(readings, rows_per_split=2).select(
        "seq", "id", "previous", "temperature").collect()
    assert _norm(got) == _norm(rowmodel.jump_alerts(model))


text = st.text(alphabet=st.sampled_from(list("aW w,.é_Z1 ")), max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=8), st.sampled_from([r"\W+", "W+"]))
def test_tokenize_matches_rows(spark, lines, pattern):
    df = spark.createDataFrame([(i, "f", i, l) for i, l in enumerate(lines)],
                               "line_id long, path string, line_no long, line string")
    got = [(r["line_id"], r["position"], r["word"]) for r in words.tokenize(df, pattern).collect()]
    expected = [(i, p, t) for i, l in enumerate(lines) for p, t in enumerate(rowmodel.tokens(l, pattern))]
    assert sorted(got) == sorted(expected)
