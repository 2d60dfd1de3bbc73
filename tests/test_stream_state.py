"""State that streams carry from batch to batch."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import feed_frame
from thermoflow import schemas
from thermoflow.operators.reports import sensor_alert_summary
from thermoflow.streaming import jobs, tables

TOTALS = "id string, total long"


def test_keyed_table_equals_a_dict_and_stays_small_over_many_batches(spark, scratch):
    state, want = tables.KeyedTable(scratch, TOTALS), {}
    parts, folders = [], []
    for batch_id in range(50):
        changes = {f"s{(batch_id * k) % 23}": batch_id * 100 + k for k in range(1, 5)}
        if batch_id % 10 == 7:  # the batch is run again, as after a restart
            state.write(spark.createDataFrame([("s1", -1)], TOTALS), batch_id)
        before = state.before(spark, batch_id)
        if batch_id % 16 == 15:
            assert {r.id: r.total for r in before.collect()} == want
            wanted = spark.createDataFrame([("s1",), ("none",)], "id string")
            assert {r.id: r.total for r in state.before(spark, batch_id, wanted).collect()} == {"s1": want["s1"]}
        state.write(spark.createDataFrame(list(changes.items()), TOTALS), batch_id)
        want |= changes
        written = tables.value_before(spark, scratch, batch_id + 1)
        parts.append(len(written))
        folders.append(len(os.listdir(scratch)))
        assert dict(written).get(f"changes-{batch_id:012d}", len(changes)) == len(changes)
    assert {r.id: r.total for r in state.latest(spark).collect()} == want
    assert max(parts) <= 8 and max(folders[25:]) <= max(folders[:25])


def test_values_are_those_of_the_batch_before(spark, scratch):
    assert tables.value_before(spark, scratch, 0) is None
    for batch_id in range(4):
        tables.write_value(spark, scratch, batch_id, {"at": batch_id})
        tables.write_value(spark, scratch, batch_id, {"at": batch_id})
        assert tables.value_before(spark, scratch, batch_id + 1) == {"at": batch_id}
    assert tables.value_before(spark, scratch, 3) == {"at": 2}
    assert len(glob.glob(f"{scratch}/value-*")) == 2


@pytest.mark.parametrize("writer", [jobs.jump_alert_batches, jobs.latest_reading_batches])
def test_a_batch_leaves_as_many_state_files_as_the_one_before(spark, scratch, writer):
    write = writer(scratch)
    readings = spark.range(6).select(F.concat(F.lit("sensor_"), (F.col("id") % 2).cast("string")).alias("id"), F.col("id").alias("seq"),
                                     F.col("id").alias("timestamp"), (F.col("id") * 7 % 5).cast("double").alias("temperature"))
    found = []
    for batch_id in range(14):
        write(readings.withColumn("seq", F.col("seq") + 6 * batch_id), batch_id)
        found.append(sum(1 for d, _, _ in os.walk(scratch) if os.path.basename(d).startswith(("changes-", "merged-"))))
    assert max(found) <= 12


def test_a_batch_in_order_is_read_once_and_checked_before_it_is_written(spark, scratch):
    read, written = spark.sparkContext.accumulator(0), []

    def batch(start, lines):
        feed = feed_frame(spark, lines, start)
        return spark.createDataFrame(feed.rdd.map(lambda row: (read.add(1), row)[1]), feed.schema)

    write = jobs.parsed_batches(lambda readings, _: written.append((readings.count(), readings.distinct().count())), ("seq",), scratch)
    write(batch(5, ["a, 1, 2.5", "a, 2", "a, 3, 4.5", None]), 0)
    assert read.value == 4 and written == [(2, 2)]
    write(spark.createDataFrame([], schemas.SENSOR_FEED), 1)
    # The invalid message is older than the last one of the first batch, which was invalid too.
    with pytest.raises(ValueError, match="starts at seq 7, but earlier batches reached 8"):
        write(batch(7, ["a, 4", "a, 5, 1.5"]), 2)
    assert written == [(2, 2), (0, 0)]


def test_late_rows_are_joined_with_their_windows_only_once(spark, scratch, monkeypatch):
    plans, replace = [], tables.replace_version

    def noted(rows, *where):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        replace(rows, *where)

    monkeypatch.setattr(tables, "replace_version", noted)
    write = jobs.parsed_batches(jobs.window_firing_batches(scratch), ("seq",), scratch)
    # The first window gets a late NaN, a late copy and a late row in the next batch; the second has late rows only.
    write(feed_frame(spark, ["a, 1, 5", "b, 20, 1", "a, 2, NaN", "c, 3, 7", "c, 3, 6"]), 0)
    write(feed_frame(spark, ["a, 4, 2", "b, 50, 3", "a, 5, 1"], 6), 1)
    fired = jobs.window_firing_result(spark, scratch).where("window_start = 0").select("id", "firing", "seq").collect()
    assert sorted(map(tuple, fired)) == [("a", 1, 1), ("a", 2, 1), ("a", 3, 6), ("c", 1, 4), ("c", 2, 5)]
    assert [r.seq for r in jobs.too_late_result(spark, scratch).collect()] == [8]
    assert all("Join" not in plan.partition("InMemoryRelation")[0] for plan in plans)


def test_sensor_totals_read_a_batch_no_more_than_its_summary_and_the_state(spark, scratch, monkeypatch):
    extra, keep = [], tables.KeyedTable.write
    scans = lambda rows: rows._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation")
    totals = jobs.sensor_total_batches(scratch)

    def write(batch, batch_id):
        monkeypatch.setattr(tables.KeyedTable, "write", lambda table, changes, at: (
            extra.append(scans(changes) - scans(sensor_alert_summary(batch))), keep(table, changes, at)))
        totals(batch, batch_id)

    feed = jobs.parsed_batches(write, ("seq",), scratch)
    feed(feed_frame(spark, ["a, 1, 5", "a, 2, 40", "b, 3, NaN", "c, 4, 20"]), 0)
    # A jump from the last batch counts, one from or to NaN doesn't, Infinity does.
    feed(feed_frame(spark, ["a, 5, 20", "b, 6, 50", "a, 7, 21", "c, 8, Infinity", "d, 9, NaN"], 5), 1)
    got = tables.KeyedTable(scratch, jobs.SENSOR_TOTALS).latest(spark).select("id", "readings", "jumps", "min_temperature", "max_temperature")
    assert sorted(map(tuple, got.collect())) == [("a", 4, 2, 5.0, 40.0), ("b", 2, 0, 50.0, 50.0),
                                                 ("c", 2, 1, 20.0, float("inf")), ("d", 1, 0, None, None)]
    assert extra == [0, 1]
