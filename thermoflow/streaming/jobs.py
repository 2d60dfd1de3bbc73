"""Streaming jobs over streams of readings and text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow import schemas
from thermoflow.functions.text import WORD_SEPARATOR
from thermoflow.operators import routing, watermarks as wmk, words
from thermoflow.operators.alerts import RISING_MESSAGE_SUFFIX
from thermoflow.operators.sequence import ordered_scan
from thermoflow.operators.windows import WINDOW_SECONDS, window_start
from thermoflow.sinks import hash as hash_sink, index as index_sink, jdbc
from thermoflow.streaming import tables
from thermoflow.streaming.processors import RisingProcessor

RUNNING_COUNT_SCHEMA = "line_id long, position int, word string, count long"
RISING_SCHEMA = "id string, fired_at timestamp, message string"
DOCUMENTS = "doc_id string, sensor_id string, temperature string, ts string"


# ------------------------------------------------------- per-key state (TWS)

def stream_rising_alerts(readings: DataFrame, delay_seconds: int = 10, initial: float = 0.0) -> DataFrame:
    """Rising alerts on wall-clock timers: fires as soon as the processing
    clock passes a deadline, without waiting for the sensor's next reading."""
    return (readings.select("id", "seq", "temperature").groupBy("id")
            .transformWithStateInPandas(
                RisingProcessor(delay_seconds * 1000, initial, suffix=RISING_MESSAGE_SUFFIX),
                RISING_SCHEMA, "Append", "ProcessingTime"))


# --------------------------------------------------- writers and batch state

def start(df: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "parquet",
          trigger: dict | None = None, foreach_batch=None, output_mode: str = "append",
          partition_by: tuple = ()):
    """Start a query with a checkpoint; ``availableNow`` by default, which
    processes what is there and stops, and resumes from the checkpoint."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).start(path)


def resumable_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                     trigger: dict | None = None, partition_by: tuple = ()):
    """Start ``df`` into a file sink with a checkpoint: stopped and started
    again at any point, every row is written exactly once overall (the sink
    commits each batch in its own log, and the source resumes from the
    checkpointed offsets)."""
    return start(df, checkpoint, path, fmt=fmt, trigger=trigger, partition_by=partition_by)


def parsed_batches(write, keep=("seq", "arrived_at"), in_order: str | None = None):
    """Wrap a foreachBatch writer of readings so it takes raw messages.

    ``in_order`` names a state folder for writers that carry state in arrival
    order: the greatest ``seq`` is carried with it, and a batch that starts
    below it fails before anything is written.  File streams order files by
    modification time, which need not follow arrival."""
    from thermoflow.operators.readings import parse_readings

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        span = Observation()
        if in_order:
            batch = batch.observe(span, F.min("seq").alias("low"), F.max("seq").alias("high"))
        # The writer runs several jobs over the batch; read and parse it once.
        readings = parse_readings(batch, keep=keep).persist()
        try:
            if in_order:
                readings.count()  # reads the whole batch, invalid messages too, before the writer starts
                _check_order(batch.sparkSession, batch_id, os.path.join(in_order, "order"), **span.get)
            write(readings, batch_id)
        finally:
            readings.unpersist()
    return run_batch


def _check_order(spark: SparkSession, batch_id: int, root: str, low: int | None, high: int | None,
                 order: str = "seq") -> None:
    reached = tables.value_before(spark, root, batch_id)
    if reached is not None and low is not None and low < reached:
        raise ValueError(f"batch {batch_id} starts at {order} {low}, but earlier batches reached {reached}; "
                         "give the files modification times in arrival order, or read them in one batch")
    seen = max((x for x in (reached, high) if x is not None), default=None)
    tables.write_value(spark, root, batch_id, seen)


def run(query, timeout_seconds: float | None = None, continuous: bool = False) -> None:
    """Wait for a query, then stop it.

    An ``availableNow`` query ends by itself; if ``timeout_seconds`` pass
    first, its result would be incomplete, so that is an error.  A
    ``continuous`` query runs until then."""
    try:
        ended = query.awaitTermination(timeout_seconds) if timeout_seconds is not None else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    if timeout_seconds is not None and not ended and not continuous:
        raise TimeoutError(f"the stream had input left after {timeout_seconds} s; run it again to resume")


def freezing_monitor_batches(freezing_path: str, main_path: str):
    """foreachBatch writer sending freezing warnings and healthy readings to
    two sinks from one pass over each micro-batch; each batch overwrites its
    own folder in both, so a replay is harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = routing.freezing_monitor(batch).persist()
        try:
            (routing.route(routed, "freezing-warning").write.mode("overwrite")
             .parquet(tables.version_path(freezing_path, batch_id)))
            (routing.route(routed, "main").write.mode("overwrite")
             .parquet(tables.version_path(main_path, batch_id)))
        finally:
            routed.unpersist()
    return write


def index_batches(path: str, client_factory=None):
    """foreachBatch writer of one document per reading, named by its arrival
    number.  With ``client_factory`` the batch goes to that index first; a
    document that it rejects fails the batch, which is then sent again under the
    same names."""
    def write(batch: DataFrame, batch_id: int) -> None:
        documents = index_sink.index_documents(batch, with_ids=True)
        if client_factory is not None:
            index_sink.write_index(documents, client_factory)
        tables.write_version(documents, path, batch_id)
    return write


def word_totals_batches(updates_path: str):
    """foreachBatch writer for update-mode word totals: each batch's changed
    totals land in that batch's folder; the current total of a word is the
    one from its latest batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            tables.version_path(updates_path, batch_id))
    return write


def word_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current totals from the update log."""
    log = tables.read_all(spark, updates_path, "word string, count long, batch_id long")
    return log.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def latest_reading_batches(root: str, database=None):
    """foreachBatch writer keeping each id's last reading; a batch writes those of
    its own ids.  Laid over the stored table they give the table after the upsert.
    ``database`` is a writer that applies the batch to a database table as well."""
    state = tables.KeyedTable(root, schemas.TEMPERATURE_TABLE)

    def write(batch: DataFrame, batch_id: int) -> None:
        if database is not None:
            database(batch, batch_id)
        state.write(jdbc.latest_per_id(batch), batch_id)
    return write


def upserted_table(initial: DataFrame, root: str) -> DataFrame:
    """``initial`` with the last readings kept under ``root`` upserted into it."""
    latest = tables.KeyedTable(root, schemas.TEMPERATURE_TABLE).latest(initial.sparkSession)
    return jdbc.upsert_result(initial, latest)


def hash_batches(root: str, client_factory=None):
    """foreachBatch writer keeping the entries written to the hash
    sensor_temperature (field = id, value = temperature text of the latest
    reading); a batch writes those of its own fields.  With ``client_factory``
    each batch's entries also go to that store."""
    state = tables.KeyedTable(root, schemas.HASH_ENTRIES, ["field"])

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = hash_sink.hash_entries(batch)
        if client_factory is not None:
            hash_sink.write_hash(entries, client_factory)
        state.write(entries, batch_id)
    return write


def written_hash(initial: DataFrame, root: str) -> DataFrame:
    """The hash ``initial`` after the writes kept under ``root``."""
    return hash_sink.merge_hash(initial, tables.KeyedTable(root, schemas.HASH_ENTRIES, ["field"]).latest(initial.sparkSession))


OPEN_WINDOWS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("best", T.StructType([
        T.StructField("temperature", T.DoubleType()), T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.LongType())])),
])


def _carried(spark: SparkSession, root: str, batch_id: int):
    return tables.value_before(spark, os.path.join(root, "progress"), batch_id)


def _stamp_batch(batch: DataFrame, advance, carried, delay: int) -> DataFrame:
    """Watermark before each row of a micro-batch: the greatest ``advance``
    of earlier rows of this batch or of earlier batches (``carried``)."""
    scan = ordered_scan(batch.withColumn("_adv", advance), [], ["seq"], max_of="_adv",
                        exclusive_max=True, copy_numbers=True)
    seen = F.when(F.col("_copy") > 1, F.greatest("_max", "_adv")).otherwise(F.col("_max"))
    if carried is not None:
        seen = F.greatest(seen, F.lit(carried))
    return (scan.withColumn("watermark", (seen - F.lit(delay)).cast("long"))
            .withColumnRenamed("_copy", "copy").drop("_max", "_n"))


def window_min_batches(root: str, size: int = WINDOW_SECONDS, delay: int = 1):
    """foreachBatch writer for the streaming coldest-reading window job.

    Each row is accepted when the watermark before it (over all sensors, in
    arrival order, carried across batches) is null or below its window's
    end; later rows are dropped.  Accepted rows merge into the open windows;
    a window is emitted once, when the watermark reaches its end."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, root, batch_id)
        stamped = _stamp_batch(batch, F.col("timestamp"), carried, delay)
        ws = window_start(F.col("timestamp"), size)
        accepted = stamped.filter(F.col("watermark").isNull()
                                  | (F.col("watermark") < ws + F.lit(size)))
        fresh = accepted.groupBy("id", ws.alias("window_start")).agg(
            F.min(F.struct("temperature", "seq", "timestamp")).alias("best"))
        opened = tables.read_before(spark, os.path.join(root, "open"), batch_id, OPEN_WINDOWS)
        merged = fresh if opened is None else fresh.unionByName(opened)
        merged = merged.groupBy("id", "window_start").agg(F.min("best").alias("best")).persist()
        try:
            seen = batch.agg(F.max("timestamp").alias("seen")).first()["seen"]
            seen = seen if carried is None else (carried if seen is None else max(seen, carried))
            wm = None if seen is None else seen - delay
            closed = (F.lit(False) if wm is None
                      else (F.col("window_start") + F.lit(size) <= F.lit(wm)))
            tables.write_version(merged.filter(closed), os.path.join(root, "emitted"), batch_id)
            tables.replace_version(merged.filter(~closed), os.path.join(root, "open"), batch_id)
            tables.write_value(spark, os.path.join(root, "progress"), batch_id, seen)
        finally:
            merged.unpersist()
    return write


def window_min_result(spark: SparkSession, root: str, size: int = WINDOW_SECONDS,
                      include_open: bool = True) -> DataFrame:
    """Emitted windows (plus, at input end, the windows still open)."""
    parts = [tables.read_all(spark, os.path.join(root, "emitted"), OPEN_WINDOWS)]
    if include_open:
        opened = tables.read_latest(spark, os.path.join(root, "open"), OPEN_WINDOWS)
        if opened is not None:
            parts.append(opened)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.select("id", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                       F.col("best.seq").alias("seq"), F.col("best.timestamp").alias("timestamp"),
                       F.col("best.temperature").alias("temperature"))


def marker_watermark_batches(root: str, marker: str = "sensor_1"):
    """foreachBatch writer stamping each row with the marker sensor's
    progress, carried across batches, and its lateness status."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, root, batch_id)
        advance = F.when(F.col("id") == F.lit(marker), F.col("timestamp"))
        stamped = wmk.with_status(_stamp_batch(batch, advance, carried, 0))
        tables.write_version(
            stamped.select("seq", F.col("copy").cast("int").alias("copy"), "id", "timestamp",
                           "watermark", "status"),
            os.path.join(root, "stamped"), batch_id)
        seen = batch.agg(F.max(advance).alias("seen")).first()["seen"]
        seen = seen if carried is None else (carried if seen is None else max(seen, carried))
        tables.write_value(spark, os.path.join(root, "progress"), batch_id, seen)
    return write


ARRIVAL_WINDOWS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("best", T.StructType([
        T.StructField("temperature", T.DoubleType()), T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.LongType())])),
])


def arrival_window_batches(root: str, size: str = "15 seconds", clock: str = "arrived_at"):
    """foreachBatch writer for coldest readings per window of arrival time.

    Arrival time never goes back, so every reading counts.  Each batch
    merges its per-window minima into the open windows and emits the
    windows whose end the latest arrival has passed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy("id", F.window(clock, size).alias("_w")).agg(
            F.min(F.struct("temperature", "seq", "timestamp")).alias("best")).select(
            "id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "best")
        opened = tables.read_before(spark, os.path.join(root, "open"), batch_id, ARRIVAL_WINDOWS)
        merged = fresh if opened is None else fresh.unionByName(opened)
        merged = merged.groupBy("id", "window_start", "window_end").agg(
            F.min("best").alias("best")).persist()
        try:
            carried = _carried(spark, root, batch_id)
            seen = batch.agg(F.unix_micros(F.max(clock)).alias("seen")).first()["seen"]
            seen = seen if carried is None else (carried if seen is None else max(seen, carried))
            closed = F.lit(False) if seen is None else (F.unix_micros("window_end") <= F.lit(seen))
            tables.write_version(merged.filter(closed), os.path.join(root, "emitted"), batch_id)
            tables.replace_version(merged.filter(~closed), os.path.join(root, "open"), batch_id)
            tables.write_value(spark, os.path.join(root, "progress"), batch_id, seen)
        finally:
            merged.unpersist()
    return write


def arrival_window_result(spark: SparkSession, root: str, include_open: bool = True) -> DataFrame:
    rows = tables.read_all(spark, os.path.join(root, "emitted"), ARRIVAL_WINDOWS)
    if include_open:
        opened = tables.read_latest(spark, os.path.join(root, "open"), ARRIVAL_WINDOWS)
        if opened is not None:
            rows = rows.unionByName(opened)
    return rows.select("id", "window_start", "window_end", F.col("best.seq").alias("seq"),
                       F.col("best.timestamp").alias("timestamp"),
                       F.col("best.temperature").alias("temperature"))


BEST = T.StructType([T.StructField("temperature", T.DoubleType()), T.StructField("seq", T.LongType()),
                     T.StructField("timestamp", T.LongType())])
FIRING_WINDOWS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("on_best", BEST), T.StructField("on_count", T.LongType()),
    T.StructField("late_best", BEST), T.StructField("fired", T.LongType()),
    T.StructField("closed", T.BooleanType()),
])
TOO_LATE_SCHEMA = "seq long, id string, timestamp long, temperature double"
FIRING_SCHEMA = ("id string, window_start long, window_end long, firing int, timestamp long, "
                 "temperature double, seq long")


def _firing_rows(df: DataFrame, best: str, firing, size: int) -> DataFrame:
    return df.select("id", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                     firing.cast("int").alias("firing"), F.col(best)["timestamp"].alias("timestamp"),
                     F.col(best)["temperature"].alias("temperature"), F.col(best)["seq"].alias("seq"))


def window_firing_batches(root: str, size: int = WINDOW_SECONDS, delay: int = 1, lateness: int = 10):
    """foreachBatch writer for the windowed job with allowed lateness.

    Per batch: stamp rows with the watermark before each (carried across
    batches), send too-late rows to the side output, fold on-time rows into
    their window, fire a window once when the watermark passes its end (over
    its on-time rows), and fire it again for every late row (over all rows
    accepted so far).  Windows whose lateness has expired leave the state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, root, batch_id)
        stamped = wmk.with_status(_stamp_batch(batch, F.col("timestamp"), carried, delay), size, lateness).select(
            "seq", "copy", "id", "timestamp", "temperature", "window_start", "status").persist()
        try:
            best = F.struct("temperature", "seq", "timestamp")
            # The first action on a cached table reads it once.  Two readers that
            # start together would both compute it on a cluster.
            seen = stamped.agg(F.max("timestamp").alias("seen")).first()["seen"]
            seen = seen if carried is None else (carried if seen is None else max(seen, carried))
            wm = None if seen is None else seen - delay

            on = stamped.filter(F.col("status") == "on_time").groupBy("id", "window_start").agg(
                F.min(best).alias("b_on"), F.count(F.lit(1)).alias("b_n"))
            late = stamped.filter(F.col("status") == "late")
            late_totals = late.groupBy("id", "window_start").agg(
                F.min(best).alias("b_late"), F.count(F.lit(1)).alias("b_late_n"))
            prev = tables.read_before(spark, os.path.join(root, "windows"), batch_id, FIRING_WINDOWS)
            if prev is None:
                prev = spark.createDataFrame([], FIRING_WINDOWS).limit(0)  # known to be empty when the join is planned
            touched = on.join(late_totals, ["id", "window_start"], "full")
            state = (prev.join(touched, ["id", "window_start"], "full")
                     .select("id", "window_start",
                             F.least("on_best", "b_on").alias("on_best"),
                             (F.coalesce("on_count", F.lit(0)) + F.coalesce("b_n", F.lit(0))).alias("on_count"),
                             "late_best", "b_late", F.coalesce("b_late_n", F.lit(0)).alias("b_late_n"),
                             F.coalesce("fired", F.lit(0)).alias("fired"),
                             F.coalesce("closed", F.lit(False)).alias("closed")))
            end = F.col("window_start") + F.lit(size)
            crossing = (F.lit(False) if wm is None else (~F.col("closed") & (F.lit(wm) >= end)))
            state = state.withColumn("_fire_now", crossing & (F.col("on_count") > 0)).persist()
            nxt = state.select("id", "window_start", "on_best", "on_count",
                               F.least("late_best", "b_late").alias("late_best"),
                               (F.col("fired") + F.col("_fire_now").cast("long") + F.col("b_late_n")).alias("fired"),
                               (F.col("closed") | (F.lit(False) if wm is None else F.lit(wm) >= end)).alias("closed"))
            if wm is not None:
                nxt = nxt.filter(F.lit(wm) < end + F.lit(lateness))
            tables.replace_version(nxt, os.path.join(root, "windows"), batch_id)

            on_time_firings = _firing_rows(state.filter("_fire_now"), "on_best",
                                           F.col("fired") + 1, size)

            # Only windows with late rows fire again, so the others stay out of the join.
            base = state.filter("b_late_n > 0").select(
                "id", "window_start", "on_best", "late_best",
                (F.col("fired") + F.col("_fire_now").cast("long")).alias("_base"))
            lw = Window.partitionBy("id", "window_start").orderBy("seq", "copy")
            ranked = late.select("id", "window_start", "seq", "copy",
                                 F.min(best).over(lw.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
                                 F.row_number().over(lw).alias("_k"))
            late_firings = ranked.join(base, ["id", "window_start"]).select(
                "id", "window_start", (F.col("_base") + F.col("_k")).alias("_firing"),
                F.least("_run", "on_best", "late_best").alias("_best"))
            firings = on_time_firings.unionByName(
                _firing_rows(late_firings, "_best", F.col("_firing"), size))
            tables.write_version(firings, os.path.join(root, "firings"), batch_id)
            tables.write_version(
                stamped.filter(F.col("status") == "too_late").select("seq", "id", "timestamp", "temperature"),
                os.path.join(root, "side"), batch_id)
            tables.write_value(spark, os.path.join(root, "progress"), batch_id, seen)
            state.unpersist()
        finally:
            stamped.unpersist()
    return write


def window_firing_result(spark: SparkSession, root: str, size: int = WINDOW_SECONDS,
                         at_input_end: bool = True) -> DataFrame:
    """All firings so far; with ``at_input_end``, also the on-time firing of
    every window the watermark has not yet passed, as when a bounded input
    ends."""
    fired = tables.read_all(spark, os.path.join(root, "firings"), FIRING_SCHEMA)
    if at_input_end:
        state = tables.read_latest(spark, os.path.join(root, "windows"), FIRING_WINDOWS)
        if state is not None:
            pending = state.filter(~F.col("closed") & (F.col("on_count") > 0))
            fired = fired.unionByName(_firing_rows(pending, "on_best", F.col("fired") + 1, size))
    return fired


def too_late_result(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_all(spark, os.path.join(root, "side"), TOO_LATE_SCHEMA)


LAST_TEMPERATURES = T.StructType([T.StructField("id", T.StringType()),
                                  T.StructField("temperature", T.DoubleType())])
STRICT_JUMP_SCHEMA = "seq long, id string, previous double, temperature double, message string"


def jump_alert_batches(root: str, threshold: float = 10.0, inclusive: bool = False,
                       initial: float | None = None):
    """foreachBatch writer for jump alerts with state kept on the JVM.

    Each micro-batch is walked per sensor by the batch ordered scan (busy
    sensors cut into seq ranges); a sensor's first reading in the batch is
    compared with its last temperature from earlier batches, which lives in
    a keyed table that takes the batch's own sensors.  A sensor's first
    reading ever is compared with ``initial`` (None: silent); ``inclusive``
    alerts at the threshold itself; a NaN difference never alerts."""
    from thermoflow.functions.compare import ge_abs_diff, gt_abs_diff
    from thermoflow.operators.alerts import JUMP_MESSAGE

    differs = ge_abs_diff if inclusive else gt_abs_diff
    state = tables.KeyedTable(os.path.join(root, "last"), LAST_TEMPERATURES)

    def write(batch: DataFrame, batch_id: int) -> None:
        last = state.before(batch.sparkSession, batch_id, batch).withColumnRenamed("temperature", "_carried")
        scan = ordered_scan(batch.select("seq", "id", "temperature"), ["id"], ["seq"],
                            lag_of="temperature")
        scan = scan.join(last, "id", "left")
        previous = F.when(F.col("_n") == 1, F.col("_carried")).otherwise(F.col("_prev"))
        if initial is not None:
            previous = F.coalesce(previous, F.lit(float(initial)))
        alerts = (scan.withColumn("previous", previous)
                  .filter(F.col("previous").isNotNull()
                          & differs(F.col("temperature"), F.col("previous"), threshold))
                  .select("seq", "id", "previous", "temperature", F.lit(JUMP_MESSAGE).alias("message")))
        tables.write_version(alerts, os.path.join(root, "alerts"), batch_id)
        state.write(batch.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature")), batch_id)
    return write


def jump_alert_result(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_all(spark, os.path.join(root, "alerts"), STRICT_JUMP_SCHEMA)


SENSOR_TOTALS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("readings", T.LongType()),
    T.StructField("high", T.LongType()), T.StructField("freezing", T.LongType()),
    T.StructField("jumps", T.LongType()), T.StructField("min_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()), T.StructField("last", T.DoubleType()),
])


def sensor_total_batches(root: str, threshold: float = 10.0):
    """foreachBatch writer keeping per-sensor totals of readings and alerts.

    Each batch is summed up like a bounded table; its totals and a jump from
    the sensor's last earlier temperature to its first one here are added to
    those of its sensors so far."""
    from thermoflow.functions.compare import gt_abs_diff
    from thermoflow.operators.reports import sensor_alert_summary

    state = tables.KeyedTable(root, SENSOR_TOTALS)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch.sparkSession, batch_id, batch)
        new, old = sensor_alert_summary(batch, jump=threshold, ends=True).alias("new"), before.alias("old")
        border = F.coalesce(gt_abs_diff(F.col("new.first"), F.col("old.last"), threshold), F.lit(False)).cast("long")

        def total(name: str) -> F.Column:
            return F.coalesce(f"new.{name}", F.lit(0)) + F.coalesce(f"old.{name}", F.lit(0))

        state.write(new.join(old, "id", "left").select(
            "id", *(total(c).alias(c) for c in ("readings", "high", "freezing")), (total("jumps") + border).alias("jumps"),
            F.least("new.min_temperature", "old.min_temperature").alias("min_temperature"),
            F.greatest("new.max_temperature", "old.max_temperature").alias("max_temperature"),
            F.col("new.last").alias("last")), batch_id)
    return write


STAMPED = "seq long, copy int, id string, timestamp long, watermark long, status string"

ROLLING_STATE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("first_ts", T.LongType()), T.StructField("run_max", T.DoubleType()),
])
ROLLING_OUTPUT = "id string, n long, seq long, timestamp long, temperature double"


def rolling_batches(root: str, mode: str = "max", step_ts: int = 1, step_temp: float = 10.0):
    """foreachBatch writer for the rolling aggregates with state on the JVM.

    Each micro-batch is numbered and maximised per sensor by the batch
    ordered scan (busy sensors cut into seq ranges) and offset by the
    sensor's carried count, first timestamp and running maximum, kept in a
    keyed table that takes the batch's own sensors.  ``mode='max'`` emits
    running maxima, ``mode='reduce'`` the fold (id, first + n - 1,
    temperature + 10)."""
    carried = tables.KeyedTable(os.path.join(root, "state"), ROLLING_STATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = carried.before(batch.sparkSession, batch_id, batch)
        scan = ordered_scan(batch.select("seq", "id", "timestamp", "temperature"), ["id"], ["seq"],
                            max_of="temperature", first_of=["timestamp"])
        joined = scan.join(state, "id", "left")
        n = F.coalesce(F.col("n"), F.lit(0)) + F.col("_n")
        first = F.coalesce(F.col("first_ts"), F.col("_first_timestamp"))
        running = F.greatest(F.col("_max"), F.col("run_max"))
        rows = joined.select("id", n.alias("_tn"), "seq", "timestamp", "temperature",
                             first.alias("_first"), running.alias("_run"))
        if mode == "max":
            out = rows.select("id", F.col("_tn").alias("n"), "seq", F.col("_first").alias("timestamp"),
                              F.col("_run").alias("temperature"))
        else:
            head = F.col("_tn") == 1
            out = rows.select(
                "id", F.col("_tn").alias("n"), "seq",
                F.when(head, F.col("timestamp"))
                 .otherwise(F.col("_first") + (F.col("_tn") - 1) * F.lit(step_ts)).alias("timestamp"),
                F.when(head, F.col("temperature"))
                 .otherwise(F.col("temperature") + F.lit(step_temp)).alias("temperature"))
        tables.write_version(out, os.path.join(root, "rows"), batch_id)
        counts = batch.groupBy("id").agg(
            F.count(F.lit(1)).alias("_bn"), F.min_by("timestamp", "seq").alias("_bfirst"),
            F.max("temperature").alias("_bmax"))
        nxt = counts.join(state, "id", "left").select(
            "id", (F.coalesce("n", F.lit(0)) + F.col("_bn")).alias("n"),
            F.coalesce("first_ts", "_bfirst").alias("first_ts"),
            F.greatest("run_max", "_bmax").alias("run_max"))
        carried.write(nxt, batch_id)
    return write


def rolling_result(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_all(spark, os.path.join(root, "rows"), ROLLING_OUTPUT)


COUNT_GROUPS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("group_no", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("best", T.StructType([
        T.StructField("temperature", T.DoubleType()), T.StructField("at", T.LongType()),
        T.StructField("seq", T.LongType()), T.StructField("timestamp", T.LongType())])),
])


def count_window_batches(root: str, n: int = 2):
    """foreachBatch writer for the coldest of every ``n`` consecutive arrivals.

    Rows are numbered per sensor by the batch ordered scan and continue the
    sensor's carried count.  The carried table holds each sensor's latest group
    (its number, size and coldest member), which gives both the count and the
    part of an open group seen so far."""
    state = tables.KeyedTable(os.path.join(root, "last"), COUNT_GROUPS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = state.before(spark, batch_id, batch)
        done = last.select("id", (F.col("group_no") * n + F.col("size")).alias("_done"))
        fresh = (ordered_scan(batch.select("id", "seq", "timestamp", "temperature"), ["id"], ["seq"])
                 .join(done, "id", "left")
                 .withColumn("at", F.coalesce("_done", F.lit(0)) + F.col("_n"))
                 .groupBy("id", F.expr(f"(at - 1) div {int(n)}").alias("group_no"))
                 .agg(F.count(F.lit(1)).alias("size"),
                      F.min(F.struct("temperature", "at", "seq", "timestamp")).alias("best")))
        groups = fresh.unionByName(last.filter(F.col("size") < n)).groupBy("id", "group_no").agg(
            F.sum("size").alias("size"), F.min("best").alias("best"))
        tables.write_version(groups, os.path.join(root, "groups"), batch_id)
        written = spark.read.schema(COUNT_GROUPS).parquet(
            tables.version_path(os.path.join(root, "groups"), batch_id))
        newest = written.groupBy("id").agg(F.max(F.struct("group_no", "size", "best")).alias("_g")).select("id", "_g.*")
        state.write(newest, batch_id)
    return write


def count_window_result(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The full groups; open ones are written again by later batches."""
    return (tables.read_all(spark, os.path.join(root, "groups"), COUNT_GROUPS)
            .filter(F.col("size") == n)
            .select("id", "group_no", "best.seq", "best.timestamp", "best.temperature"))


WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def running_count_batches(root: str, pattern: str = WORD_SEPARATOR):
    """foreachBatch writer giving every non-empty token its word's count so
    far: the batch ordered scan, so frequent words are split across tasks, plus
    the counts carried from earlier batches."""
    state = tables.KeyedTable(os.path.join(root, "counts"), WORD_COUNTS, ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("line_id"), F.max("line_id")).first()
        _check_order(batch.sparkSession, batch_id, os.path.join(root, "order"), low, high, "line_id")
        fresh = words.word_count(batch, pattern, keep_empty=False)
        before = state.before(batch.sparkSession, batch_id, fresh)
        counted = words.running_word_count(batch, pattern)
        rows = counted.join(before.withColumnRenamed("count", "_before"), "word", "left").select(
            "line_id", "position", "word", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count"))
        tables.write_version(rows, os.path.join(root, "rows"), batch_id)
        totals = fresh.unionByName(before).groupBy("word").agg(F.sum("count").alias("count"))
        state.write(totals, batch_id)
    return write


def running_count_result(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_all(spark, os.path.join(root, "rows"), RUNNING_COUNT_SCHEMA)
