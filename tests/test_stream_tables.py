"""Streams over tables stored as folders of part files, and batches out of order."""

import os
import time

import pyarrow.parquet as pq
import pytest

from thermoflow.operators.readings import classify_lines
from thermoflow.plans import batch, streams
from thermoflow.streaming import jobs
from tests.conftest import feed_frame
from tests.test_streams import _norm


@pytest.fixture(scope="module")
def folder_tables(small_tables, tmp_path_factory):
    """Every table as a folder of part files, as Spark writes large ones."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("sensor_feed", "text_lines", "temperature_store", "hash_store"):
        table = pq.read_table(os.path.join(small_tables, f"{name}.parquet"))
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, "part-00000.parquet"))
        pq.write_table(table.slice(half), os.path.join(folder, "part-00001.parquet"))
    return root


SAME_NAME = ["stream_rolling_max", "stream_rolling_reduce", "stream_window_min_by", "stream_count_window_min_by",
             "stream_jump_alerts_inclusive", "stream_freezing_monitor", "stream_word_count", "stream_word_totals",
             "stream_marker_watermark", "stream_jdbc_upsert", "stream_hash_write", "table_api_sensor_filter",
             "sensor_alert_job", "event_window_min_job", "arrival_window_min_job", "kafka_relay_resumable",
             "resumable_feed_ingest", "resumable_index_load"]


@pytest.mark.parametrize("name", SAME_NAME)
def test_folder_tables_give_the_rows_of_single_files(spark, small_tables, folder_tables, name):
    job = getattr(streams, name)
    got, want = job(spark, folder_tables), job(spark, small_tables)
    columns = [f.name for f in want.schema if f.dataType.simpleString() != "map<string,string>"]
    assert want.count() > 0
    assert _norm(got, columns) == _norm(want, columns)


def test_wall_clock_alerts_fire_for_folder_tables(spark, folder_tables):
    assert streams.stream_rising_alerts(spark, folder_tables, delay_seconds=1).count() > 0


def test_batches_against_arrival_order_fail(spark, small_tables, tmp_path):
    table = pq.read_table(os.path.join(small_tables, "sensor_feed.parquet")).sort_by("seq")
    half, now = table.num_rows // 2, time.time()
    for name, part, stamp in (("a", table.slice(half), now - 100), ("b", table.slice(0, half), now - 50)):
        path = str(tmp_path / f"sensor_feed-{name}.parquet")
        pq.write_table(part, path)
        os.utime(path, (stamp, stamp))
    with pytest.raises(Exception, match="earlier batches reached"):
        streams.stream_rolling_max(spark, str(tmp_path), max_files=1)
    together = streams.stream_rolling_max(spark, str(tmp_path))
    columns = ["id", "n", "seq", "timestamp", "temperature"]
    assert _norm(together, columns) == _norm(batch.rolling_max(spark, small_tables), columns)


def test_an_ended_timeout_is_an_error(spark, small_tables):
    with pytest.raises(TimeoutError):
        streams.stream_rolling_max(spark, small_tables, timeout=0.01)


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_a_line_break_after_a_number_is_refused(spark, end):
    lines = [f"a,5{end},3.5", f"a,5,3.5{end}", "a, 5 ,\t3.5 "]
    rows = classify_lines(feed_frame(spark, lines)).orderBy("seq").collect()
    assert [r["reason"] for r in rows] == ["bad_timestamp", "bad_temperature", None]


def test_results_are_empty_where_no_batch_was_written(spark, tmp_path):
    root = str(tmp_path)
    for result in (jobs.rolling_result, jobs.jump_alert_result, jobs.count_window_result, jobs.running_count_result,
                   jobs.window_firing_result, jobs.window_min_result, jobs.arrival_window_result,
                   jobs.too_late_result, jobs.word_totals):
        assert result(spark, root).count() == 0
