"""Physical plans of the batch jobs: built-in operators stay on the JVM,
filters reach the scan, aggregates pre-aggregate."""

import pytest

from thermoflow.plans import batch

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

JVM_ONLY = ["bad_line_report", "ingest_quality_report", "filter_id_prefix", "tag_high_low",
            "co_map_warnings", "union_tagged_streams", "freezing_monitor", "kafka_reading_relay",
            "rolling_reduce", "rolling_max", "sensor_alert_job", "jump_alerts_inclusive",
            "sensor_alert_summary", "window_min_by", "window_reduce",
            "count_window_min_by", "arrival_window_min_job", "bounded_watermark",
            "event_window_min_job", "late_data_report", "word_count_batch", "top_words",
            "tokenize_lines", "approx_temperature_quantiles", "approx_distinct_sensors_per_minute"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_builtin_operators(spark, small_tables, name):
    plan = _plan(getattr(batch, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_word_count_pre_aggregates(spark, small_tables):
    plan = _plan(batch.word_count_batch(spark, small_tables))
    assert "partial_count" in plan


def test_top_words_avoids_a_global_sort(spark, small_tables):
    plan = _plan(batch.top_words(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_map_with_setup_uses_arrow_batches(spark, small_tables):
    assert "MapInPandas" in _plan(batch.map_with_setup(spark, small_tables))
