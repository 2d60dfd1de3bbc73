"""Streaming jobs over the tables in one folder.

Each job reads its table as a file stream (files named after the table in
``tables_dir``; files added later are new input), runs until the available
input is processed (``availableNow``) and returns what its sinks hold.
Checkpoints and outputs live under ``output_dir`` (default: a new folder
under the shared checkpoint root); running a job again with the same
``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.operators import readings as rd
from thermoflow.operators.topics import unread_positions
from thermoflow.session import configure, run_folder
from thermoflow.sinks import jdbc, kafka
from thermoflow.sinks.console import print_rows, printing_batches
from thermoflow.sources.tables import read_table, stream_table
from thermoflow.streaming import jobs, landing, tables, topics


def _feed(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    configure(spark)
    return stream_table(spark, tables_dir, "sensor_feed", schemas.SENSOR_FEED, max_files)


def _readings(spark, tables_dir, max_files=None) -> DataFrame:
    return rd.parse_readings(_feed(spark, tables_dir, max_files))


def _lines(spark, tables_dir, max_files=None) -> DataFrame:
    configure(spark)
    return stream_table(spark, tables_dir, "text_lines", schemas.TEXT_LINES, max_files)


def _out(spark, output_dir, name):
    return output_dir or run_folder(spark, name)


def _to_table(spark, df, out, timeout, partition_by=()) -> DataFrame:
    data = os.path.join(out, "data")
    jobs.run(jobs.start(df, os.path.join(out, "checkpoint"), data, partition_by=partition_by),
             timeout)
    return spark.read.schema(df.schema).parquet(data)


def stream_word_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Running word count: one row per token occurrence with its count so far."""
    out = _out(spark, output_dir, "stream_word_count")
    root = os.path.join(out, "state")
    jobs.run(jobs.start(_lines(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.running_count_batches(root)), timeout)
    return jobs.running_count_result(spark, root)


def stream_word_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """One running total per word, updated batch by batch."""
    from thermoflow.operators import words

    out = _out(spark, output_dir, "stream_word_totals")
    tokens = words.tokenize(_lines(spark, tables_dir, max_files), keep_empty=False)
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    updates = os.path.join(out, "updates")
    jobs.run(jobs.start(totals, os.path.join(out, "checkpoint"), output_mode="update",
                        foreach_batch=jobs.word_totals_batches(updates)), timeout)
    return jobs.word_totals(spark, updates)


def stream_rolling_reduce(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Streaming rolling fold: one folded row per arriving reading, per
    sensor, with each sensor's count and first timestamp carried between
    micro-batches."""
    out = _out(spark, output_dir, "stream_rolling_reduce")
    root = os.path.join(out, "state")
    writer = jobs.parsed_batches(jobs.rolling_batches(root, "reduce"), ("seq",), root)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return jobs.rolling_result(spark, root)


def stream_rolling_max(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Streaming running maximum per sensor at every arriving reading, with
    each sensor's count, first timestamp and maximum carried between
    micro-batches."""
    out = _out(spark, output_dir, "stream_rolling_max")
    root = os.path.join(out, "state")
    writer = jobs.parsed_batches(jobs.rolling_batches(root, "max"), ("seq",), root)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return jobs.rolling_result(spark, root)


def stream_count_window_min_by(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                               max_files: int | None = None, timeout: float | None = None,
                               n: int = 2) -> DataFrame:
    """Streaming coldest reading of every ``n`` consecutive arrivals per sensor."""
    out = _out(spark, output_dir, "stream_count_window_min_by")
    root = os.path.join(out, "state")
    writer = jobs.parsed_batches(jobs.count_window_batches(root, n), ("seq",), root)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return jobs.count_window_result(spark, root, n)


def stream_jump_alerts_inclusive(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 max_files: int | None = None,
                                 timeout: float | None = None) -> DataFrame:
    """Streaming jump alerts (difference >= 10 from the previous reading, the first compared with 0.0)."""
    out = _out(spark, output_dir, "stream_jump_alerts_inclusive")
    root = os.path.join(out, "state")
    writer = jobs.parsed_batches(jobs.jump_alert_batches(root, inclusive=True, initial=0.0), ("seq",), root)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return jobs.jump_alert_result(spark, root).select("seq", "id", "temperature", "previous", "message")


def stream_freezing_monitor(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Freezing warnings and healthy readings written to two sinks."""
    out = _out(spark, output_dir, "stream_freezing_monitor")
    freezing, main = os.path.join(out, "freezing"), os.path.join(out, "main")
    writer = jobs.parsed_batches(jobs.freezing_monitor_batches(freezing, main), ("seq",))
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    schema = "seq long, id string, temperature double, status string, output string"
    return tables.read_all(spark, freezing, schema).unionByName(tables.read_all(spark, main, schema))


def stream_rising_alerts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         delay_seconds: int = 10, timeout: float | None = None) -> DataFrame:
    """Rising alerts on wall-clock timers.  The query runs on a one-second
    trigger until the input is processed and the timers armed by it have
    fired, then stops; a ``timeout`` that ends it earlier is an error."""
    out = _out(spark, output_dir, "stream_rising_alerts")
    data = os.path.join(out, "data")
    if read_table(spark, tables_dir, "sensor_feed*").isEmpty():
        return spark.createDataFrame([], jobs.RISING_SCHEMA)
    alerts = jobs.stream_rising_alerts(_readings(spark, tables_dir), delay_seconds)
    query = jobs.start(alerts, os.path.join(out, "checkpoint"), data, trigger={"processingTime": "1 second"})
    began, armed_at, batch_at_deadline = time.time(), None, None
    try:
        # The batch with the input arms the timers.  Once the delay has passed,
        # the second batch to finish began after it and has fired them.
        while query.isActive:
            last = query.lastProgress
            if armed_at is None:
                if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
                    armed_at = time.time()
            elif time.time() > armed_at + delay_seconds + 1:
                if batch_at_deadline is None:
                    batch_at_deadline = last["batchId"]
                elif last["batchId"] >= batch_at_deadline + 2:
                    break
            if timeout is not None and time.time() > began + timeout:
                raise TimeoutError(f"the timers had not fired after {timeout} s")
            time.sleep(0.5)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(jobs.RISING_SCHEMA).parquet(data)


def stream_window_min_by(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Coldest reading per sensor and 15 s window, emitted when the
    watermark closes the window; rows behind the watermark are dropped.
    Returns the emitted windows plus those still open at input end."""
    out = _out(spark, output_dir, "stream_window_min_by")
    writer = jobs.parsed_batches(jobs.window_min_batches(os.path.join(out, "state")), ("seq",),
                                 os.path.join(out, "state"))
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return jobs.window_min_result(spark, os.path.join(out, "state"))


def stream_marker_watermark(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            max_files: int | None = None, timeout: float | None = None,
                            marker: str = "sensor_1") -> DataFrame:
    """Each reading stamped with the marker sensor's progress (carried across
    batches) and its lateness status."""
    out = _out(spark, output_dir, "stream_marker_watermark")
    root = os.path.join(out, "state")
    writer = jobs.parsed_batches(jobs.marker_watermark_batches(root, marker), ("seq",), root)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return tables.read_all(spark, os.path.join(root, "stamped"), jobs.STAMPED)


def stream_jdbc_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       max_files: int | None = None, timeout: float | None = None, url: str | None = None,
                       table: str = "temperature", properties: dict | None = None) -> DataFrame:
    """Upsert each batch's latest reading per id into the temperature table.  With
    ``url`` (and the driver's ``properties``) into ``table`` of that database as
    well; ``<table>_batches`` (job, batch) must exist there and keeps replays apart."""
    out = _out(spark, output_dir, "stream_jdbc_upsert")
    root = os.path.join(out, "table")
    initial = read_table(spark, tables_dir, "temperature_store")
    database = jdbc.upsert_jdbc_batches(url, table, properties or {}) if url else None
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.parsed_batches(jobs.latest_reading_batches(root, database),
                                                            in_order=os.path.join(out, "state"))),
             timeout)
    return jobs.upserted_table(initial, root)


def stream_hash_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      max_files: int | None = None, timeout: float | None = None,
                      client_factory=None) -> DataFrame:
    """Write each batch's latest temperature per id to the hash, and to the
    store of ``client_factory`` where one is given."""
    out = _out(spark, output_dir, "stream_hash_write")
    root = os.path.join(out, "hash")
    initial = read_table(spark, tables_dir, "hash_store")
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.parsed_batches(jobs.hash_batches(root, client_factory),
                                                            in_order=os.path.join(out, "state"))),
             timeout)
    return jobs.written_hash(initial, root)


def resumable_feed_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Streaming ingest into a readings table and a quarantine, exactly once
    across restarts (the file sink commits each batch in its log).  Returns
    the readings."""
    out = _out(spark, output_dir, "resumable_feed_ingest")
    classified = rd.classify_lines(_feed(spark, tables_dir, max_files))
    valid = F.col("reason").isNull()
    staged = classified.select(
        "seq", "arrived_at",
        F.when(valid, F.col("id")).alias("id"), F.when(valid, F.col("timestamp")).alias("timestamp"),
        F.when(valid, F.col("temperature")).alias("temperature"),
        F.when(~valid, F.col("line")).alias("line"), "reason",
        F.when(valid, F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind"))
    data = os.path.join(out, "data")
    jobs.run(jobs.start(staged, os.path.join(out, "checkpoint"), data, partition_by=("kind",)),
             timeout)
    return (spark.read.parquet(data).filter(F.col("kind") == "reading")
            .select("seq", "arrived_at", "id", "timestamp", "temperature"))


def kafka_relay_resumable(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files: int | None = None, timeout: float | None = None,
                          continuous: bool = False, interval: str = "600 seconds",
                          brokers: str | None = None, topic: str | None = None) -> DataFrame:
    """The relay with checkpoints: each reading's text is written exactly
    once across restarts.  Output goes to a file sink, whose commit log
    makes replays idempotent.  By default the job takes the input present and
    stops; ``continuous`` runs it until ``timeout``, committing progress every
    ``interval``.  With ``brokers`` and ``topic`` the texts are then published from
    there, named by arrival number, so ``sinks.kafka.read_once`` drops repeats."""
    out = _out(spark, output_dir, "kafka_relay_resumable")
    relay = rd.format_readings(_readings(spark, tables_dir, max_files))
    data = os.path.join(out, "data")
    trigger = {"processingTime": interval} if continuous else None
    jobs.run(jobs.resumable_stream(relay, data, os.path.join(out, "checkpoint"), trigger=trigger),
             timeout, continuous=continuous)
    if topic:
        texts = kafka.with_message_id(spark.readStream.schema(relay.schema).parquet(data), "seq")
        jobs.run(kafka.write_kafka(texts, brokers, topic, os.path.join(out, "publish-checkpoint"), {"availableNow": True}), timeout)
    return spark.read.schema(relay.schema).parquet(data)


def resumable_index_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files: int | None = None, timeout: float | None = None,
                         client_factory=None) -> DataFrame:
    """Index load with document ids = arrival number, so replays and copies
    overwrite instead of duplicating.  ``client_factory`` names the index to send
    each batch to; a document it rejects fails the job, which then resumes with
    that batch.  Returns the index's documents."""
    out = _out(spark, output_dir, "resumable_index_load")
    data = os.path.join(out, "data")
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.parsed_batches(jobs.index_batches(data, client_factory), ("seq",))), timeout)
    # Copies of a message can arrive in different batches.
    return tables.read_all(spark, data, jobs.DOCUMENTS).dropDuplicates(["doc_id"])


def table_api_sensor_filter(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Relational select and filter on the reading stream: id and
    temperature of sensor_6, appended as readings arrive."""
    out = _out(spark, output_dir, "table_api_sensor_filter")
    query = rd.table_query(_readings(spark, tables_dir, max_files), "id, temperature", "id = 'sensor_6'")
    return _to_table(spark, query, out, timeout)


def sensor_alert_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     max_files: int | None = None, timeout: float | None = None,
                     threshold: float = 10.0, show=print_rows) -> DataFrame:
    """Jump alerts on the reading stream: readings more than ``threshold``
    away from the sensor's previous reading.  Each micro-batch runs on the
    JVM with busy sensors split across tasks; each sensor's last
    temperature is carried between batches in a keyed table.  Every reading
    is printed under the label ``data`` by the tasks that hold it;
    ``show(rows, label)`` replaces the printing, and None leaves it out."""
    out = _out(spark, output_dir, "sensor_alert_job")
    root = os.path.join(out, "state")
    write = jobs.jump_alert_batches(root, threshold)
    if show:
        write = printing_batches(write, lambda batch, _: {"data": batch.select("id", "timestamp", "temperature")}, show)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.parsed_batches(write, ("seq",), root)), timeout)
    return jobs.jump_alert_result(spark, root)


def stream_sensor_alert_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                max_files: int | None = None, timeout: float | None = None) -> DataFrame:
    """Per sensor totals of readings, high and freezing readings and jump
    alerts, kept current batch by batch."""
    out = _out(spark, output_dir, "stream_sensor_alert_summary")
    root = os.path.join(out, "totals")
    writer = jobs.parsed_batches(jobs.sensor_total_batches(root), ("seq",), os.path.join(out, "state"))
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=writer), timeout)
    return tables.KeyedTable(root, jobs.SENSOR_TOTALS).latest(spark).drop("last")


def arrival_window_min_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           max_files: int | None = None, timeout: float | None = None,
                           size: str = "15 seconds") -> DataFrame:
    """Coldest reading per sensor in each window of arrival time, on the
    reading stream; windows are emitted once the arrival clock passes their
    end, and those still open at input end are included."""
    out = _out(spark, output_dir, "arrival_window_min_job")
    root = os.path.join(out, "state")
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        foreach_batch=jobs.parsed_batches(jobs.arrival_window_batches(root, size))),
             timeout)
    return jobs.arrival_window_result(spark, root)


def event_window_min_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files: int | None = None, timeout: float | None = None,
                         continuous: bool = False, interval: str = "60 seconds", show=print_rows) -> DataFrame:
    """Coldest reading per sensor and 15 s event-time window on the reading
    stream, with a 1 s watermark delay and 10 s lateness: each window fires
    when the watermark passes its end and again for every late row;
    too-late rows go to the side output (``<output_dir>/state/side``).
    Progress is checkpointed, so a restart neither loses nor repeats a
    firing.  Returns the firings, with windows still open at input end
    fired as a bounded input would fire them.

    Each batch's readings, firings and too-late rows are printed under the labels
    ``data``, ``mintemperature`` and ``side``; ``show(rows, label)`` replaces the
    printing, and None leaves it out.  By default the job processes the input
    present and stops; ``continuous`` runs it until ``timeout``, committing a
    checkpoint every ``interval``."""
    out = _out(spark, output_dir, "event_window_min_job")
    root = os.path.join(out, "state")

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        made = {label: spark.read.schema(schema).parquet(tables.version_path(os.path.join(root, name), batch_id))
                for label, name, schema in (("mintemperature", "firings", jobs.FIRING_SCHEMA), ("side", "side", jobs.TOO_LATE_SCHEMA))}
        columns = ["id", "timestamp", "temperature"]
        return {"data": batch.select(columns)} | {label: rows.select(columns) for label, rows in made.items()}

    write = jobs.window_firing_batches(root)
    if show:
        write = printing_batches(write, outputs, show)
    jobs.run(jobs.start(_feed(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                        trigger={"processingTime": interval} if continuous else None,
                        foreach_batch=jobs.parsed_batches(write, ("seq",), root)), timeout, continuous=continuous)
    return jobs.window_firing_result(spark, root)


def _messages(spark, tables_dir, max_files, source) -> DataFrame:
    if source is None:
        return stream_table(spark, tables_dir, "sensor_topic", schemas.SENSOR_TOPIC, max_files)
    return source if "message_id" in source.columns else source.withColumn("message_id", F.lit(None).cast("long"))


def topic_alert_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    max_files: int | None = None, timeout: float | None = None, threshold: float = 10.0,
                    source: DataFrame | None = None, publish=None) -> DataFrame:
    """Temperature jumps in the unread messages of a partitioned topic.

    The consumer group's offsets (``group_offsets``) tell where each partition was
    left; they are looked up once, on the first run.  Earlier messages are read as
    well, for the temperatures they leave behind.  ``source`` replaces the stored
    topic by any stream with its columns, such as one of ``read_kafka``, and
    ``publish`` sends each batch of alerts on, for example ``sinks.kafka.publish_alerts``.
    Committed offsets: ``streaming.topics.committed_offsets(spark, <output_dir>/state)``.
    """
    configure(spark)
    out = _out(spark, output_dir, "topic_alert_job")
    root, starts = os.path.join(out, "state"), os.path.join(out, "starts")
    if not tables.committed_versions(spark, starts):
        stored = read_table(spark, tables_dir, "sensor_topic*")
        tables.write_version(unread_positions(stored, read_table(spark, tables_dir, "group_offsets")), starts, 0)
    begun = tables.read_latest(spark, starts, "partition long, start long")
    messages = _messages(spark, tables_dir, max_files, source)
    jobs.run(jobs.start(messages, os.path.join(out, "checkpoint"),
                        foreach_batch=topics.alert_batches(root, begun, threshold, publish)), timeout)
    return tables.read_all(spark, os.path.join(root, "alerts"), topics.ALERTS)


def topic_window_min_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files: int | None = None, timeout: float | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Coldest reading per sensor and 15 s window of a partitioned topic.

    Each partition has a watermark of its own, so one that runs behind loses
    nothing to the others.  Too-late readings go to ``<output_dir>/state/side``.
    ``source`` is as in :func:`topic_alert_job`."""
    configure(spark)
    out = _out(spark, output_dir, "topic_window_min_job")
    root = os.path.join(out, "state")
    messages = _messages(spark, tables_dir, max_files, source)
    jobs.run(jobs.start(messages, os.path.join(out, "checkpoint"), foreach_batch=topics.window_batches(root)), timeout)
    return topics.window_result(spark, root)


def socket_landing_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       max_files: int | None = None, timeout: float | None = None,
                       source: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Store every line of a live feed, numbered in the order received.

    ``source`` is a stream of lines that cannot be read twice, such as one of
    ``read_socket``; each start goes on with the next number and a checkpoint of its
    own.  Without it the lines of ``text_lines`` are the feed, in line_id order.
    ``timeout`` ends a feed that has no end."""
    configure(spark)
    out = _out(spark, output_dir, "socket_landing_job")
    root = os.path.join(out, "store")
    if source is None:
        jobs.run(jobs.start(_lines(spark, tables_dir, max_files), os.path.join(out, "checkpoint"),
                            foreach_batch=landing.landing_batches(root, order="line_id")), timeout)
    else:
        writer = landing.landing_batches(root, landing.stored_batches(spark, root))
        jobs.run(jobs.start(source, os.path.join(out, f"checkpoint-{uuid.uuid4().hex}"), foreach_batch=writer,
                            trigger=trigger or {"processingTime": "1 second"}), timeout, continuous=trigger is None)
    return landing.stored_lines(spark, root)
