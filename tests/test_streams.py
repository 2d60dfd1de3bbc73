"""Streaming jobs: the same rows however the input is cut into batches, and
no row lost or repeated across a stop and restart."""

import collections
import math
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from thermoflow.plans import batch, streams


def _norm(df, cols):
    return collections.Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in cols))
        for r in df.collect())


def _write_parts(src, folder, name, parts, order):
    """Cut a table into ``parts`` files in ``order`` with increasing mtimes."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    stamp = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (stamp + i, stamp + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_parts(small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    _write_parts(os.path.join(small_tables, "sensor_feed.parquet"), folder, "sensor_feed", 4, "seq")
    for name in ("temperature_store", "hash_store"):
        shutil.copy(os.path.join(small_tables, f"{name}.parquet"), folder)
    return folder


ROLLING = ["id", "n", "seq", "timestamp", "temperature"]


def test_rolling_reduce_batches(spark, small_tables, feed_parts, scratch):
    got = streams.stream_rolling_reduce(spark, feed_parts, output_dir=scratch, max_files=1)
    assert _norm(got, ROLLING) == _norm(batch.rolling_reduce(spark, small_tables), ROLLING)


def test_rolling_max_batches(spark, small_tables, feed_parts, scratch):
    got = streams.stream_rolling_max(spark, feed_parts, output_dir=scratch, max_files=1)
    assert _norm(got, ROLLING) == _norm(batch.rolling_max(spark, small_tables), ROLLING)


def test_sensor_totals_batches(spark, small_tables, feed_parts, scratch):
    cols = ["id", "readings", "high", "freezing", "jumps", "min_temperature", "max_temperature"]
    got = streams.stream_sensor_alert_summary(spark, feed_parts, output_dir=scratch, max_files=1)
    assert _norm(got, cols) == _norm(batch.sensor_alert_summary(spark, small_tables), cols)


def test_count_windows_batches(spark, small_tables, feed_parts, scratch):
    cols = ["id", "group_no", "seq", "timestamp", "temperature"]
    got = streams.stream_count_window_min_by(spark, feed_parts, output_dir=scratch, max_files=1)
    assert _norm(got, cols) == _norm(batch.count_window_min_by(spark, small_tables), cols)


def test_running_word_count_batches_and_restart(spark, small_tables, scratch, tmp_path):
    folder = str(tmp_path / "lines")
    paths = _write_parts(os.path.join(small_tables, "text_lines.parquet"), str(tmp_path / "all"),
                         "text_lines", 3, "line_id")
    os.makedirs(folder)
    for part in (paths[:2], paths[2:]):
        for p in part:
            os.link(p, os.path.join(folder, os.path.basename(p)))
        got = streams.stream_word_count(spark, folder, output_dir=scratch, max_files=1)
    cols = ["line_id", "position", "word", "count"]
    assert _norm(got, cols) == _norm(batch.running_word_count(spark, small_tables), cols)


def test_count_windows_of_five_over_batches(spark, feed_parts, small_tables, scratch):
    cols = ["id", "group_no", "seq", "timestamp", "temperature"]
    got = streams.stream_count_window_min_by(spark, feed_parts, output_dir=scratch, max_files=1, n=5)
    assert _norm(got, cols) == _norm(batch.count_window_min_by(spark, small_tables, 5), cols)


def test_window_min_by_batches(spark, small_tables, feed_parts, scratch):
    from thermoflow.operators import watermarks, windows

    cols = ["id", "window_start", "window_end", "seq", "timestamp", "temperature"]
    got = streams.stream_window_min_by(spark, feed_parts, output_dir=scratch, max_files=1)
    stamped = watermarks.bounded_watermark(batch.readings(spark, small_tables))
    expected = windows.window_min_by(stamped.filter("status = 'on_time'"))
    assert _norm(got, cols) == _norm(expected, cols)


def test_jump_alerts_resume_after_stop(spark, small_tables, scratch, tmp_path):
    folder = str(tmp_path / "feed")
    paths = _write_parts(os.path.join(small_tables, "sensor_feed.parquet"), str(tmp_path / "all"),
                         "sensor_feed", 4, "seq")
    os.makedirs(folder)
    for p in paths[:2]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    streams.stream_jump_alerts_inclusive(spark, folder, output_dir=scratch, max_files=1)
    for p in paths[2:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    got = streams.stream_jump_alerts_inclusive(spark, folder, output_dir=scratch, max_files=1)
    cols = ["seq", "id", "temperature", "previous", "message"]
    assert _norm(got, cols) == _norm(batch.jump_alerts_inclusive(spark, small_tables), cols)


def test_ingest_resume_writes_each_row_once(spark, small_tables, scratch, tmp_path):
    folder = str(tmp_path / "feed")
    paths = _write_parts(os.path.join(small_tables, "sensor_feed.parquet"), str(tmp_path / "all"),
                         "sensor_feed", 3, "seq")
    os.makedirs(folder)
    os.link(paths[0], os.path.join(folder, os.path.basename(paths[0])))
    streams.resumable_feed_ingest(spark, folder, output_dir=scratch)
    for p in paths[1:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    streams.resumable_feed_ingest(spark, folder, output_dir=scratch)
    got = streams.resumable_feed_ingest(spark, folder, output_dir=scratch)
    cols = ["seq", "id", "timestamp", "temperature"]
    assert _norm(got, cols) == _norm(batch.readings(spark, small_tables), cols)


def test_upsert_and_hash_batches(spark, small_tables, feed_parts, tmp_path):
    got = streams.stream_jdbc_upsert(spark, feed_parts, output_dir=str(tmp_path / "t"), max_files=1)
    cols = ["id", "timestamp", "temperature"]
    assert _norm(got, cols) == _norm(batch.jdbc_temperature_upsert(spark, small_tables), cols)
    got = streams.stream_hash_write(spark, feed_parts, output_dir=str(tmp_path / "h"), max_files=1)
    assert _norm(got, ["field", "value"]) == _norm(batch.latest_temperature_hash(spark, small_tables),
                                                   ["field", "value"])


def test_stream_forms_of_live_jobs(spark, small_tables, feed_parts, tmp_path):
    cols = ["seq", "id", "temperature"]
    got = streams.table_api_sensor_filter(spark, feed_parts, output_dir=str(tmp_path / "t"), max_files=1)
    assert _norm(got, cols) == _norm(batch.table_api_sensor_filter(spark, small_tables), cols)
    cols = ["seq", "id", "previous", "temperature", "message"]
    got = streams.sensor_alert_job(spark, feed_parts, output_dir=str(tmp_path / "a"), max_files=1)
    assert _norm(got, cols) == _norm(batch.sensor_alert_job(spark, small_tables), cols)
    cols = ["id", "window_start", "window_end", "seq", "timestamp", "temperature"]
    got = streams.arrival_window_min_job(spark, feed_parts, output_dir=str(tmp_path / "w"), max_files=1)
    assert _norm(got, cols) == _norm(batch.arrival_window_min_job(spark, small_tables), cols)


def test_stream_window_firings(spark, small_tables, feed_parts, tmp_path):
    cols = ["id", "window_start", "window_end", "firing", "timestamp", "temperature", "seq"]
    out = str(tmp_path / "e")
    got = streams.event_window_min_job(spark, feed_parts, output_dir=out, max_files=1)
    assert _norm(got, cols) == _norm(batch.event_window_min_job(spark, small_tables), cols)
    from thermoflow.streaming import jobs

    side = jobs.too_late_result(spark, os.path.join(out, "state"))
    cols = ["seq", "id", "timestamp", "temperature"]
    assert _norm(side, cols) == _norm(batch.too_late_rows(spark, small_tables), cols)


def test_stream_window_firings_one_row_per_batch(spark, tmp_path):
    # The late-data example: one sensor, one row per file, so one per batch.
    import datetime as dt

    import pyarrow as pa

    rows = [(1, 1, 30), (2, 5, 20), (3, 7, 20), (4, 15, 40), (5, 14, 25), (6, 16, 41),
            (7, 3, 10), (8, 4, 50), (9, 26, 42), (10, 2, 5), (11, 6, 4)]
    folder = tmp_path / "feed"
    folder.mkdir()
    stamp = time.time() - 1000
    for i, (seq, ts, t) in enumerate(rows):
        path = str(folder / f"sensor_feed-{i:03d}.parquet")
        pq.write_table(pa.table({"seq": [seq], "arrived_at": [dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)],
                                 "line": [f"s, {ts}, {t}"]}), path)
        os.utime(path, (stamp + i, stamp + i))
    got = streams.event_window_min_job(spark, str(folder), output_dir=str(tmp_path / "o"), max_files=1)
    fires = sorted((r["window_start"], r["firing"], r["timestamp"], r["temperature"]) for r in got.collect())
    assert fires == [(0, 1, 5, 20.0), (0, 2, 3, 10.0), (0, 3, 3, 10.0), (15, 1, 15, 40.0)]


def test_relay_resume_writes_each_text_once(spark, small_tables, scratch, tmp_path):
    folder = str(tmp_path / "feed")
    paths = _write_parts(os.path.join(small_tables, "sensor_feed.parquet"), str(tmp_path / "all"),
                         "sensor_feed", 3, "seq")
    os.makedirs(folder)
    os.link(paths[0], os.path.join(folder, os.path.basename(paths[0])))
    streams.kafka_relay_resumable(spark, folder, output_dir=scratch)
    for p in paths[1:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    streams.kafka_relay_resumable(spark, folder, output_dir=scratch)
    got = streams.kafka_relay_resumable(spark, folder, output_dir=scratch)
    cols = ["seq", "value"]
    assert _norm(got, cols) == _norm(batch.kafka_reading_relay(spark, small_tables), cols)
