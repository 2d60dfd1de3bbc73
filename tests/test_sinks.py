"""Sink payloads and writers, with recording clients in place of stores."""

import pytest

from tests.conftest import readings_frame
from thermoflow.plans import batch, streams
from thermoflow.sinks import hash as hash_sink, index as index_sink, jdbc


def test_upsert_result_keeps_unmatched_and_duplicates(spark):
    table = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 1.0), ("b", None, None), ("old", 5, 5.0)],
        "id string, timestamp long, temperature double")
    readings = readings_frame(spark, [(1, "a", 10, 2.0), (3, "a", 9, 3.0), (2, "a", 11, 4.0),
                                      (4, "new", 7, 7.0), (5, "A", 8, 8.0)])
    got = sorted(tuple(r) for r in jdbc.upsert_result(table, jdbc.latest_per_id(readings)).collect())
    assert got == sorted([("a", 9, 3.0), ("a", 9, 3.0), ("b", None, None), ("old", 5, 5.0),
                          ("new", 7, 7.0), ("A", 8, 8.0)])
    twice = jdbc.upsert_result(jdbc.upsert_result(table, jdbc.latest_per_id(readings)),
                               jdbc.latest_per_id(readings))
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_hash_entries_both_mappings(spark):
    df = readings_frame(spark, [(1, "sensor_1", 1, 35.8), (2, "sensor_6", 1, 15.4),
                                (3, "sensor_1", 1, 32.0), (4, "sensor_7", 1, 32.0)])
    by_id = {r["field"]: r["value"] for r in hash_sink.hash_entries(df).collect()}
    assert by_id == {"sensor_1": "32.0", "sensor_6": "15.4", "sensor_7": "32.0"}
    from pyspark.sql import functions as F

    by_temp = {r["field"]: r["value"] for r in hash_sink.hash_entries(
        df, field=F.col("temperature").cast("string"), value=F.col("id")).collect()}
    assert by_temp == {"35.8": "sensor_1", "15.4": "sensor_6", "32.0": "sensor_7"}
    current = spark.createDataFrame([("sensor_1", "1.0"), ("gone", "")], "field string, value string")
    merged = {r["field"]: r["value"] for r in hash_sink.merge_hash(current, hash_sink.hash_entries(df)).collect()}
    assert merged == {"sensor_1": "32.0", "sensor_6": "15.4", "sensor_7": "32.0", "gone": ""}


class RecordingRedis:
    """Stands in for a Redis client; appends HSET calls to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, key, field, value):
        with open(self.path, "a") as f:
            f.write(f"{key}\t{field}\t{value}\n")

    def execute(self):
        pass


def test_write_hash_calls_hset(spark, tmp_path):
    path = str(tmp_path / "calls.tsv")
    entries = spark.createDataFrame([("sensor_1", "32.0"), ("sensor_6", "15.4")], "field string, value string")
    hash_sink.write_hash(entries, lambda: RecordingRedis(path))
    with open(path) as f:
        calls = sorted(line.rstrip("\n").split("\t") for line in f)
    assert calls == [["sensor_temperature", "sensor_1", "32.0"], ["sensor_temperature", "sensor_6", "15.4"]]


class RejectingIndex:
    """Stands in for a search-index client that rejects every document."""

    def bulk(self, actions):
        return {"errors": True, "items": [{"index": {"error": "mapping"}} for _ in actions]}


def test_index_documents_and_rejection(spark, small_tables):
    df = readings_frame(spark, [(1, "sensor_1", 1547718199, 32.0), (1, "sensor_1", 1547718199, 32.0)])
    docs = index_sink.index_documents(df).collect()
    assert [tuple(d) for d in docs] == [("sensor_1", "32.0", "1547718199")] * 2
    assert index_sink.index_documents(df, with_ids=True).count() == 1
    with pytest.raises(Exception, match="rejected"):
        index_sink.write_index(index_sink.index_documents(df), RejectingIndex)
    with pytest.raises(Exception, match="rejected"):
        batch.es_reading_index(spark, small_tables, client_factory=RejectingIndex)


def test_hash_jobs_write_to_a_given_store(spark, small_tables, tmp_path):
    for job in (batch.latest_temperature_hash, streams.stream_hash_write):
        path = str(tmp_path / f"{job.__name__}.tsv")
        stored = {r["field"]: r["value"] for r in job(
            spark, small_tables, client_factory=lambda: RecordingRedis(path)).collect()}
        with open(path) as f:
            calls = [line.rstrip("\n").split("\t") for line in f]
        sent = {field: value for _, field, value in calls}
        assert len(sent) == len(calls) > 0 and sent.items() <= stored.items()


def test_upsert_statements_quote_by_dialect():
    for url, column in (("jdbc:mysql://db/x", "`timestamp`"), ("jdbc:postgresql://db/x", '"timestamp"')):
        update, insert = jdbc.upsert_statements(url, "temperature", "staging")
        assert column in update and column in insert
        assert ("BINARY s.id" in update) == ("BINARY s.id" in insert) == ("mysql" in url)


class BusyIndex:
    """Stands in for a search index that turns away odd documents once, and some for good."""

    def __init__(self, path, refused=()):
        self.path, self.refused = path, refused

    def bulk(self, actions):
        with open(self.path, "a+") as f:
            f.seek(0)
            seen = f.read().split()
            items = []
            for meta, _ in actions:
                name = meta["index"]["_id"]
                f.write(f"{name}\n")
                status = 400 if name in self.refused else 503 if int(name) % 2 and name not in seen else 200
                items.append({"index": {"status": status} | ({"error": "no"} if status > 200 else {})})
        return {"errors": any("error" in i["index"] for i in items), "items": items}


def test_rejected_documents_alone_are_sent_again(spark, tmp_path):
    docs = spark.createDataFrame([(str(i), "sensor_1") for i in range(6)], "doc_id string, sensor_id string").coalesce(1)
    path = str(tmp_path / "sent")
    index_sink.write_index(docs, lambda: BusyIndex(path), wait_seconds=0)
    with open(path) as f:
        assert f.read().split() == ["0", "1", "2", "3", "4", "5", "1", "3", "5"]
    with pytest.raises(Exception, match="rejected"):
        index_sink.write_index(docs, lambda: BusyIndex(str(tmp_path / "more"), {"2"}), wait_seconds=0)


def test_index_load_fails_on_a_rejection_and_resumes(spark, small_tables, tmp_path):
    out, bad, good = (str(tmp_path / name) for name in ("out", "bad", "good"))
    with pytest.raises(Exception, match="rejected"):
        streams.resumable_index_load(spark, small_tables, output_dir=out, client_factory=RejectingIndex)
    names = {r.doc_id for r in streams.resumable_index_load(
        spark, small_tables, output_dir=out, client_factory=lambda: RecordingIndex(good)).collect()}
    streams.resumable_index_load(spark, small_tables, output_dir=out, client_factory=lambda: RecordingIndex(good))
    with open(good) as f:
        sent = f.read().split()
    assert len(sent) == len(names) and set(sent) == names


class RecordingIndex:
    """Stands in for a search index that takes everything; appends document ids to a file."""

    def __init__(self, path):
        self.path = path

    def bulk(self, actions):
        with open(self.path, "a") as f:
            f.write("".join(f"{meta['index']['_id']}\n" for meta, _ in actions))
        return {"errors": False}


class Ledger:
    """Stands in for a JDBC connection to a database with a ledger table; keeps what was committed."""

    def __init__(self):
        self.batches, self.done, self.pending = {}, [], None

    def setAutoCommit(self, on):
        self.pending = ([], dict(self.batches))

    def createStatement(self):
        return self

    def executeUpdate(self, text):
        said, batches = self.pending
        said.append(text)
        if text == "FAIL":
            raise RuntimeError("statement failed")
        number = int("".join(c for c in text.split("(job, batch)")[-1].split(" WHERE ")[0] if c.isdigit()) or 0)
        if text.startswith("UPDATE seen"):
            if batches.get("job", number) >= number:
                return 0
            batches["job"] = number
        elif text.startswith("INSERT INTO seen"):
            batches["job"] = number
        return 1

    def executeQuery(self, text):
        self.found = "job" in self.pending[1]
        return self

    def next(self):
        return self.found

    def commit(self):
        said, self.batches = self.pending
        self.done += [x for x in said if "seen" not in x]

    def rollback(self):
        self.pending = None

    def close(self):
        pass


def test_an_old_batch_never_overwrites_a_newer_one():
    database = Ledger()
    apply = lambda batch, *said: jdbc.apply_upsert(database, said, ledger="seen", job="job", batch_id=batch)
    assert apply(0, "a0", "b0") and apply(1, "a1", "b1")
    assert not apply(1, "a1", "b1") and not apply(0, "a0", "b0")
    with pytest.raises(RuntimeError):
        apply(2, "a2", "FAIL")
    assert apply(2, "a2", "b2")
    assert database.done == ["a0", "b0", "a1", "b1", "a2", "b2"] and database.batches == {"job": 2}


def test_jobs_print_their_labelled_outputs(spark, small_tables, tmp_path):
    shown = {}

    def show(rows, label):
        shown.setdefault(label, []).extend(map(tuple, rows.collect()))

    out = str(tmp_path / "out")
    streams.event_window_min_job(spark, small_tables, output_dir=out, show=show)
    readings = batch.readings(spark, small_tables).select("id", "timestamp", "temperature")
    late = spark.read.parquet(f"{out}/state/side")
    fired = spark.read.parquet(f"{out}/state/firings")
    for label, table in (("data", readings), ("mintemperature", fired), ("side", late)):
        assert sorted(map(str, shown[label])) == sorted(str(tuple(r)) for r in table.select("id", "timestamp", "temperature").collect())
    shown.clear()
    streams.sensor_alert_job(spark, small_tables, show=show)
    assert set(shown) == {"data"} and len(shown["data"]) == readings.count()


def test_rows_are_printed_by_batch(capsys):
    import pyarrow as pa

    from thermoflow.sinks.console import _printer

    batch = pa.RecordBatch.from_pydict({"id": ["a", None], "temperature": [20.0, 1e-5]})
    assert sum(b.num_rows for b in _printer("data")([batch])) == 0
    assert capsys.readouterr().out == "data> (a,20.0)\ndata> (,1e-05)\n"
