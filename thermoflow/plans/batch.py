"""Batch jobs over the tables in one folder.

Every job takes ``(spark, tables_dir)`` plus keyword settings with the
project's constants as defaults, and returns a DataFrame.  Jobs with a sink
write it (to ``output_dir``, or to a new folder under the shared checkpoint
root) and return what was written, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import WORD_SEPARATOR
from thermoflow.operators import alerts, audit, episodes, folds, history, readings as rd, reports, rolling, routing
from thermoflow.operators import watermarks, windows, words
from thermoflow.operators.udf import map_with_setup as _map_with_setup
from thermoflow.session import configure, run_folder
from thermoflow.sinks import console, files, hash as hash_sink, index as index_sink, jdbc, kafka
from thermoflow.sources.tables import read_sensor_feed, read_table, read_text_lines, table_path
from thermoflow.sources.text import numbered_lines


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the sensor feed: seq, arrived_at, id, timestamp, temperature."""
    configure(spark)
    return rd.parse_readings(read_sensor_feed(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_text_lines(spark, tables_dir)


# ---------------------------------------------------------------- ingest

def sensor_feed_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse raw messages into typed readings and quarantine the rest.

    One pass over the feed writes a table partitioned by ``kind``: the
    ``kind=reading`` partition is the readings table (seq, arrived_at, id,
    timestamp, temperature) and ``kind=quarantine`` the quarantine (seq,
    arrived_at, line, reason).  Returns the readings."""
    configure(spark)
    out = output_dir or run_folder(spark, "sensor_feed_ingest")
    classified = rd.classify_lines(read_sensor_feed(spark, tables_dir))
    valid = F.col("reason").isNull()
    staged = classified.select(
        "seq", "arrived_at",
        F.when(valid, F.col("id")).alias("id"), F.when(valid, F.col("timestamp")).alias("timestamp"),
        F.when(valid, F.col("temperature")).alias("temperature"),
        F.when(~valid, F.col("line")).alias("line"), "reason",
        F.when(valid, F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind"))
    staged.write.mode("overwrite").partitionBy("kind").parquet(out)
    return ingested_readings(spark, out)


def ingested_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The readings table written by :func:`sensor_feed_ingest`."""
    return (spark.read.parquet(output_dir).filter(F.col("kind") == "reading")
            .select("seq", "arrived_at", "id", "timestamp", "temperature"))


def ingested_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantine table written by :func:`sensor_feed_ingest`."""
    return (spark.read.parquet(output_dir).filter(F.col("kind") == "quarantine")
            .select("seq", "arrived_at", "line", "reason"))


def bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that is not a valid reading, with its first reason."""
    configure(spark)
    return rd.bad_lines(read_sensor_feed(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of valid and rejected messages by reason."""
    configure(spark)
    return reports.ingest_quality_report(read_sensor_feed(spark, tables_dir))


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing parse: fails on the first invalid message."""
    configure(spark)
    return rd.parse_readings_strict(read_sensor_feed(spark, tables_dir))


# ------------------------------------------------------- stateless transforms

def project_id_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading reduced to its seq, id and temperature."""
    return rd.project(readings(spark, tables_dir), ("seq", "id", "temperature"))


def filter_id_prefix(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (exact, case-sensitive; 'sensor_1' also keeps 'sensor_10')."""
    return rd.filter_prefix(readings(spark, tables_dir), prefix).select(
        "seq", "id", "timestamp", "temperature")


def transform_prefix_filter_job(spark: SparkSession, tables_dir: str, prefix: str = "sensor_",
                                label: str = "filter", print_output: bool = False) -> DataFrame:
    """Readings whose id starts with ``sensor_``, printed under 'filter'."""
    out = rd.with_label(rd.filter_prefix(readings(spark, tables_dir), prefix)
                        .select("seq", "id", "timestamp", "temperature"), label)
    if print_output:
        console.print_rows(out.drop("label"), label)
    return out


def labelled_print(spark: SparkSession, tables_dir: str, label: str = "data",
                   print_output: bool = True) -> DataFrame:
    """Print every reading as ``label> (seq,id,timestamp,temperature)`` from
    the tasks holding it, and return the printed rows."""
    out = rd.with_label(readings(spark, tables_dir).select("seq", "id", "timestamp", "temperature"),
                        label)
    if print_output:
        console.print_rows(out.drop("label"), label)
    return out


def table_api_sensor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded form of the relational job: seq, id and temperature of sensor_6."""
    return rd.table_query(readings(spark, tables_dir), "id, temperature", "id = 'sensor_6'")


def tag_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading tagged ['high'] above 30 degrees, else ['low'] (NaN is low)."""
    return routing.split_tags(readings(spark, tables_dir).select(
        "seq", "id", "timestamp", "temperature"))


def select_tagged(spark: SparkSession, tables_dir: str, names=("high",)) -> DataFrame:
    """Readings carrying any of the tags in ``names``."""
    tagged = routing.split_tags(readings(spark, tables_dir).select(
        "seq", "id", "timestamp", "temperature"))
    return routing.select_tags(tagged, names).drop("tags")


def co_map_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings as temperature warnings and low ones as health notes, in one output shape."""
    return routing.co_map(readings(spark, tables_dir))


def union_tagged_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High, low and all readings unioned with duplicates: two rows per reading."""
    return routing.union_tagged(readings(spark, tables_dir))


def freezing_monitor(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     write_outputs: bool = True) -> DataFrame:
    """Route readings to 'freezing-warning' and 'main'.  Both outputs are
    written from one pass, as the ``output=freezing-warning`` and
    ``output=main`` folders under ``output_dir``; returns what they hold."""
    routed = routing.freezing_monitor(readings(spark, tables_dir))
    if not write_outputs:
        return routed
    out = output_dir or run_folder(spark, "freezing_monitor")
    routed.write.mode("overwrite").partitionBy("output").parquet(out)
    return spark.read.parquet(out).select("seq", "id", "temperature", "status", "output")


def map_with_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-task user function over every reading (the default returns 0), with set-up and tear-down per task."""
    return _map_with_setup(readings(spark, tables_dir).select("seq", "id", "timestamp", "temperature"))


def kafka_reading_relay(spark: SparkSession, tables_dir: str, brokers: str | None = None,
                        topic: str | None = None) -> DataFrame:
    """Each reading as ``SensorReading(...)`` text, published to ``topic`` of
    ``brokers`` where these are given."""
    texts = rd.format_readings(readings(spark, tables_dir))
    if topic:
        kafka.write_kafka(kafka.with_message_id(texts, "seq"), brokers, topic)
    return texts


# ------------------------------------------------------------ rolling state

def rolling_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, every intermediate result of the fold (x, y) -> (id, x.timestamp + 1, y.temperature + 10)."""
    return rolling.rolling_reduce(readings(spark, tables_dir))


def rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the running maximum temperature in arrival order, timestamp kept from the first reading."""
    return rolling.rolling_max(readings(spark, tables_dir))


def sensor_alert_job(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Bounded form of the alert job: readings more than ``threshold`` away from the sensor's previous one."""
    return alerts.jump_alerts(readings(spark, tables_dir), threshold).select(
        "seq", "id", "previous", "temperature", "message")


def jump_alerts_inclusive(spark: SparkSession, tables_dir: str, threshold: float = 10.0,
                          initial: float | None = 0.0) -> DataFrame:
    """Readings at least ``threshold`` away from the previous one, the first compared with ``initial``."""
    return alerts.jump_alerts_inclusive(readings(spark, tables_dir), threshold, initial)


def rising_alerts(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Alerts for sensors that keep rising for ``delay_seconds`` of arrival time without a fall or an equal value.

    The typed readings are stored first, as the two ordered scans read them four times."""
    parsed, out = readings(spark, tables_dir), run_folder(spark, "rising_alerts")
    files.write_table(parsed, out)
    return alerts.rising_alerts(spark.read.schema(parsed.schema).parquet(out), delay_seconds=delay_seconds)


def sensor_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings, high and freezing readings, jump alerts and extreme temperatures."""
    return reports.sensor_alert_summary(readings(spark, tables_dir))


# ------------------------------------------------------------------ windows

def window_min_by(spark: SparkSession, tables_dir: str, size: int = 15) -> DataFrame:
    """Coldest reading per sensor and tumbling event-time window of ``size`` seconds; every reading counts."""
    return windows.window_min_by(readings(spark, tables_dir), size)


def window_reduce(spark: SparkSession, tables_dir: str, size: int = 15) -> DataFrame:
    """Per sensor and window: the last-arriving reading's timestamp and the least temperature."""
    return windows.window_reduce(readings(spark, tables_dir), size)


def count_window_min_by(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Coldest reading of every ``n`` consecutive arrivals per sensor; an incomplete last group reports nothing."""
    return windows.count_window_min_by(readings(spark, tables_dir), n)


def arrival_window_min_job(spark: SparkSession, tables_dir: str, size: str = "15 seconds") -> DataFrame:
    """Bounded form of the arrival-time job: coldest reading per sensor per window of arrival time."""
    return windows.arrival_window_min_by(readings(spark, tables_dir), size)


def bounded_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the watermark before it (greatest earlier timestamp less 1 s) and its lateness status."""
    stamped = watermarks.bounded_watermark(readings(spark, tables_dir))
    return stamped.select("seq", F.col("copy").cast("int").alias("copy"), "id", "timestamp",
                          "watermark", "status")


def marker_watermark(spark: SparkSession, tables_dir: str, marker: str = "sensor_1") -> DataFrame:
    """Each reading with a watermark advanced only by the ``marker`` sensor, and its lateness status."""
    stamped = watermarks.marker_watermark(readings(spark, tables_dir), marker)
    return stamped.select("seq", F.col("copy").cast("int").alias("copy"), "id", "timestamp",
                          "watermark", "status")


def event_window_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window, with a 1 s watermark
    delay and 10 s lateness; late rows fire their window again."""
    stamped = watermarks.bounded_watermark(readings(spark, tables_dir))
    return watermarks.window_firings(stamped)


def too_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed job's side output: readings whose window's lateness had already expired."""
    return watermarks.late_rows(watermarks.bounded_watermark(readings(spark, tables_dir)))


def late_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor counts of on-time, late and too-late readings."""
    return reports.late_data_report(watermarks.bounded_watermark(readings(spark, tables_dir)))


def window_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose live minimum is wrong because readings came too late, with the right minimum."""
    return audit.window_corrections(watermarks.bounded_watermark(readings(spark, tables_dir)))


# ------------------------------------------------------- histories and audits

def freezing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, unbroken runs of freezing readings with start, recovery and coldest temperature."""
    return episodes.freezing_episodes(readings(spark, tables_dir))


def reporting_sessions(spark: SparkSession, tables_dir: str, gap: int = episodes.SESSION_GAP_SECONDS) -> DataFrame:
    """Per sensor, the stretches of event time in which it kept reporting, and the silences between them."""
    return episodes.reporting_sessions(readings(spark, tables_dir), gap)


def reading_archive_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every distinct reading once, written in one folder per event day; returns the archive."""
    archive = audit.distinct_readings(readings(spark, tables_dir))
    out = output_dir or run_folder(spark, "reading_archive_job")
    # Rebalancing gathers a day's rows in few files and still splits a busy day.
    archive.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(out)
    return spark.read.schema(archive.schema).parquet(out).select(archive.columns)


def store_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sensor, whether the temperature table and the hash hold its last reading."""
    return audit.store_audit(readings(spark, tables_dir), read_table(spark, tables_dir, "temperature_store"),
                             read_table(spark, tables_dir, "hash_store"))


# -------------------------------------------------------------------- words

def word_index_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   pattern: str = WORD_SEPARATOR) -> DataFrame:
    """For every word, the files and line numbers where it occurs; written sorted
    by word, so that a lookup skips most of each file.  Returns the index."""
    out = output_dir or run_folder(spark, "word_index_job")
    files.write_table(words.word_index(_lines(spark, tables_dir), pattern).sortWithinPartitions("word", "path"), out)
    return spark.read.parquet(out)


def word_count_batch(spark: SparkSession, tables_dir: str, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """Occurrences of every token over all lines, split at ``pattern`` (empty tokens counted as '')."""
    return words.word_count(_lines(spark, tables_dir), pattern)


def word_count_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count with the literal pattern W+ (runs of capital W), which leaves most lines whole."""
    return words.word_count(_lines(spark, tables_dir), words.LITERAL_W_PATTERN)


def word_count_to_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       pattern: str = WORD_SEPARATOR) -> DataFrame:
    """Word count written as '(word,count)' lines; returns the written lines."""
    out = output_dir or run_folder(spark, "word_count_to_text")
    files.write_text(words.word_count_text(words.word_count(_lines(spark, tables_dir), pattern)), out)
    return spark.read.text(out)


def tokenize_lines(spark: SparkSession, tables_dir: str, pattern: str = WORD_SEPARATOR,
                   keep_empty: bool = True) -> DataFrame:
    """One row per token with its line and 0-based position; ``keep_empty`` keeps empty tokens."""
    return words.tokenize(_lines(spark, tables_dir), pattern, keep_empty).select(
        "line_id", F.col("position").cast("int").alias("position"), "word")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words, ranked by count then word."""
    return words.top_words(_lines(spark, tables_dir), k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Estimated top-``k`` words with estimated counts (counted exactly here)."""
    return words.approx_top_words(_lines(spark, tables_dir), k)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded form of the running word count: each non-empty token with its word's count so far."""
    return words.running_word_count(_lines(spark, tables_dir))


# ------------------------------------------------------------------ sketches

def approx_distinct_sensors_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting sensors per event-time minute (HyperLogLog++)."""
    return reports.approx_distinct_sensors_per_minute(readings(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile temperature per sensor over non-NaN readings."""
    return reports.approx_temperature_quantiles(readings(spark, tables_dir))


# -------------------------------------------------------------------- sinks

def jdbc_temperature_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            url: str | None = None, table: str = "temperature", properties: dict | None = None) -> DataFrame:
    """The temperature table after applying the readings in arrival order.

    The new table is written as parquet under ``output_dir`` and returned.  With
    ``url`` (and the driver's ``properties``) the same one row per id is applied to
    ``table`` of that database as well."""
    store = read_table(spark, tables_dir, "temperature_store")
    latest = jdbc.latest_per_id(readings(spark, tables_dir))
    if url:
        jdbc.write_jdbc_upsert(latest, url, table, properties or {})
    result = jdbc.upsert_result(store, latest)
    out = output_dir or run_folder(spark, "jdbc_temperature_upsert")
    files.write_table(result, out)
    return spark.read.parquet(out)


def redis_hash_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     client_factory=None) -> DataFrame:
    """The hash with the temperature text as field and the sensor id as value.
    ``client_factory`` names a store to write the entries to as well."""
    entries = hash_sink.hash_entries(readings(spark, tables_dir),
                                     field=F.col("temperature").cast("string"), value=F.col("id"))
    return _store_hash(spark, tables_dir, entries, output_dir, "redis_hash_write", client_factory)


def latest_temperature_hash(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            client_factory=None) -> DataFrame:
    """The hash with field = sensor id, value = its last temperature text.
    ``client_factory`` names a store to write the entries to as well."""
    entries = hash_sink.hash_entries(readings(spark, tables_dir))
    return _store_hash(spark, tables_dir, entries, output_dir, "latest_temperature_hash", client_factory)


def _store_hash(spark, tables_dir, entries, output_dir, name, client_factory) -> DataFrame:
    if client_factory is not None:
        hash_sink.write_hash(entries, client_factory)
    current = read_table(spark, tables_dir, "hash_store")
    merged = hash_sink.merge_hash(current, entries)
    out = output_dir or run_folder(spark, name)
    files.write_table(merged, out)
    return spark.read.parquet(out)


def es_reading_index(spark: SparkSession, tables_dir: str, client_factory=None) -> DataFrame:
    """Documents of the reading index: one per reading, no document ids.  With
    ``client_factory`` they are sent to that index; a rejected one fails the job."""
    documents = index_sink.index_documents(readings(spark, tables_dir))
    if client_factory is not None:
        index_sink.write_index(documents, client_factory)
    return documents


# ------------------------------------------------------------- text and folds

def text_folder_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every line of the text files in the folder ``tables_dir`` with its
    file and line number.

    The result is the table ``text_lines`` in ``output_dir``, so all word jobs run on
    that folder afterwards."""
    configure(spark)
    out = output_dir or run_folder(spark, "text_folder_ingest")
    lines = numbered_lines(spark, tables_dir, run_folder(spark, "text_parts"))
    files.write_table(lines, table_path(out, "text_lines"))
    return read_text_lines(spark, out).select("path", "line_no", "line")


def smoothed_temperature(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed temperature of each sensor after every reading."""
    return folds.smoothed_temperature(readings(spark, tables_dir), alpha)


# ------------------------------------------------------------------- history

def sensor_rollup_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Temperature summaries per sensor by minute, hour and day, written in one folder per grain."""
    rollups = history.temperature_rollups(readings(spark, tables_dir))
    out = output_dir or run_folder(spark, "sensor_rollup_job")
    rollups.write.mode("overwrite").partitionBy("grain").parquet(out)
    return spark.read.schema(rollups.schema).parquet(out).select(rollups.columns)


def fleet_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every minute, how many sensors are known, high, freezing or silent."""
    return history.fleet_status(readings(spark, tables_dir))


def temperature_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that stand out by more than 10 degrees from the sensor's others of the same quarter hour."""
    return history.temperature_spikes(readings(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each text file apart from the others."""
    return words.file_keywords(_lines(spark, tables_dir), k)
