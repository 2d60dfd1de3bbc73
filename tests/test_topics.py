"""Jobs on a partitioned topic, batch by batch."""

import json
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from thermoflow.plans import streams
from thermoflow.sinks import kafka
from thermoflow.sources.network import starting_positions
from thermoflow.streaming import topics


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def topic_parts(small_tables, tmp_path_factory):
    """The topic in four files, each with the next offsets of every partition."""
    root = tmp_path_factory.mktemp("topic")
    table = pq.read_table(os.path.join(small_tables, "sensor_topic.parquet")).sort_by("offset")
    cuts = {}
    for p in set(table["partition"].to_pylist()):
        offsets = table.filter(pc.equal(table["partition"], p))["offset"].to_pylist()
        cuts[p] = [offsets[len(offsets) * i // 4] for i in range(4)] + [offsets[-1] + 1]
    for i in range(4):
        inside = [cuts[p][i] <= o < cuts[p][i + 1] for p, o in zip(table["partition"].to_pylist(), table["offset"].to_pylist())]
        path = str(root / f"sensor_topic-{i}.parquet")
        pq.write_table(table.filter(inside), path)
        os.utime(path, (time.time() - 100 + i,) * 2)
    pq.write_table(pq.read_table(os.path.join(small_tables, "group_offsets.parquet")), str(root / "group_offsets.parquet"))
    return str(root)


def test_alerts_and_windows_do_not_depend_on_batches(spark, small_tables, topic_parts, scratch):
    alerts = streams.topic_alert_job(spark, topic_parts, output_dir=f"{scratch}/a", max_files=1)
    assert rows(alerts) == rows(streams.topic_alert_job(spark, small_tables)) != []
    again = streams.topic_alert_job(spark, topic_parts, output_dir=f"{scratch}/a", max_files=1)
    assert rows(again) == rows(alerts)
    committed = {r.partition: r.next_offset for r in topics.committed_offsets(spark, f"{scratch}/a/state").collect()}
    last = spark.read.parquet(f"{small_tables}/sensor_topic.parquet").groupBy("partition").agg({"offset": "max"})
    assert committed == {p: offset + 1 for p, offset in last.collect()}
    windows = streams.topic_window_min_job(spark, topic_parts, output_dir=f"{scratch}/w", max_files=1)
    assert sorted(map(str, windows.collect())) == sorted(map(str, streams.topic_window_min_job(spark, small_tables).collect()))
    late = topics.too_late_readings(spark, f"{scratch}/w/state")
    assert late.count() == windows.agg({"too_late": "sum"}).first()[0]


def test_partitions_out_of_order_are_refused(spark, topic_parts, tmp_path):
    for name in os.listdir(topic_parts):
        os.symlink(os.path.join(topic_parts, name), tmp_path / (name if "-" not in name else name.replace("-", "-x")))
    first = pq.read_table(os.path.join(topic_parts, "sensor_topic-0.parquet"))
    pq.write_table(first, str(tmp_path / "sensor_topic-late.parquet"))  # newest file, oldest offsets
    with pytest.raises(Exception, match="earlier batches reached"):
        streams.topic_window_min_job(spark, str(tmp_path), max_files=1)


def test_starting_positions_and_message_ids(spark):
    assert json.loads(starting_positions("readings", {1: None, 0: 5})) == {"readings": {"0": 5, "1": -1}}
    texts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "seq long, value string")
    sent = kafka.with_message_id(texts, "seq")
    assert sent.columns == ["value", "headers"]
    twice = sent.unionByName(sent)  # as after a batch that was run again
    assert sorted(r.value for r in kafka.read_once(twice).collect()) == ["a", "a", "b"]
