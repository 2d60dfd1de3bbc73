"""Tables written from ``foreachBatch``: outputs by batch and carried state.

An output has one folder per batch id, written with overwrite, so a batch
replayed after a restart rewrites the same rows.  State that a batch carries to
the next is found by the number of the batch before, without listing what
earlier ones left:

* a small value, such as the arrival number reached, is a one-line file;
* a whole table that is replaced each time has a folder per batch;
* a keyed table (:class:`KeyedTable`) takes only the rows that a batch changed.

Versions that no replay can need are deleted if this process wrote them.  Paths
go through the Hadoop file system API, so any shared store the cluster can reach
works.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders and files that this process wrote and may therefore delete again.
_written: set[str] = set()


def version_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"v={int(batch_id):012d}")


def value_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"value-{int(batch_id):012d}.json")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, found, _ = _fs(spark, path)
    return fs.exists(found)


def _drop(spark: SparkSession, path: str) -> None:
    """Delete a folder or file if this process wrote it."""
    if path in _written:
        fs, found, _ = _fs(spark, path)
        fs.delete(found, True)
        _written.discard(path)


# ------------------------------------------------------------- small values

def write_value(spark: SparkSession, root: str, batch_id: int, value) -> None:
    """Store a JSON value for ``batch_id``; the one before stays for a replay."""
    path = value_path(root, batch_id)
    fs, target, _ = _fs(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(json.dumps(value).encode()))
    finally:
        out.close()
    _written.add(path)
    _drop(spark, value_path(root, batch_id - 2))


def _read_value(spark: SparkSession, path: str):
    fs, found, jvm = _fs(spark, path)
    stream = fs.open(found)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _value_ids(spark: SparkSession, root: str) -> list[int]:
    fs, path, _ = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[6:-5]) for n in names if n.startswith("value-") and n.endswith(".json"))


def value_before(spark: SparkSession, root: str, batch_id: int):
    """What the latest batch before ``batch_id`` stored; None if there is none."""
    if batch_id and _exists(spark, value_path(root, batch_id - 1)):
        return _read_value(spark, value_path(root, batch_id - 1))
    earlier = [v for v in _value_ids(spark, root) if v < batch_id] if batch_id else []
    return _read_value(spark, value_path(root, earlier[-1])) if earlier else None


def latest_batch(spark: SparkSession, root: str) -> int:
    """The last batch that stored a value; -1 if none did."""
    return max(_value_ids(spark, root), default=-1)


def latest_value(spark: SparkSession, root: str):
    found = _value_ids(spark, root)
    return _read_value(spark, value_path(root, found[-1])) if found else None


# ---------------------------------------------------- outputs, whole tables

def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completely written version under ``root``."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def read_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The latest version written by a batch before ``batch_id`` (None if none)."""
    if not batch_id:
        return None
    last = batch_id - 1
    if not _exists(spark, os.path.join(version_path(root, last), "_SUCCESS")):
        last = max((v for v in committed_versions(spark, root) if v < batch_id), default=None)
    return None if last is None else spark.read.schema(schema).parquet(version_path(root, last))


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of every version; none where no batch has been written."""
    if not committed_versions(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, "v=*"))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """An output: the rows of ``batch_id`` beside those of other batches."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def replace_version(df: DataFrame, root: str, batch_id: int) -> None:
    """A carried table: the rows of ``batch_id`` instead of those of other batches."""
    write_version(df, root, batch_id)
    _written.add(version_path(root, batch_id))
    _drop(df.sparkSession, version_path(root, batch_id - 2))


# ------------------------------------------------------------ keyed tables

class KeyedTable:
    """A carried table with one row per key, of which a batch writes only the
    rows it changed.

    The table is a short list of parts, older first; a key's row is the one in
    its newest part.  Each batch adds a part.  Beyond ``most_parts`` the newest
    ones are merged, together with older ones no larger than they are, so a row
    is rewritten a few times in all however many batches there are, and reading
    opens a bounded number of folders.  Keys must not be null.
    """

    def __init__(self, root: str, schema, keys: Sequence[str] = ("id",), most_parts: int = 8):
        self.root, self.schema, self.keys, self.most_parts = root, schema, list(keys), most_parts

    def _read(self, spark: SparkSession, parts: list, wanted: DataFrame | None = None) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = None
        for age, (name, _) in enumerate(parts):
            part = spark.read.schema(self.schema).parquet(os.path.join(self.root, name)).withColumn("_age", F.lit(age))
            rows = part if rows is None else rows.unionByName(part)
        if wanted is not None:
            rows = rows.join(wanted.select(self.keys).distinct(), self.keys, "left_semi")
        others = [c for c in rows.columns if c not in (*self.keys, "_age")]
        if len(parts) > 1:
            rows = rows.groupBy(self.keys).agg(F.max_by(F.struct(*others), "_age").alias("_row")).select(*self.keys, "_row.*")
        return rows.select(*self.keys, *others)

    def before(self, spark: SparkSession, batch_id: int, wanted: DataFrame | None = None) -> DataFrame:
        """The table before ``batch_id``; with ``wanted``, only rows of its keys."""
        return self._read(spark, value_before(spark, self.root, batch_id) or [], wanted)

    def latest(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, latest_value(spark, self.root) or [])

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows that ``batch_id`` changed, one per key."""
        spark = changes.sparkSession
        before = value_before(spark, self.root, batch_id) or []
        parts = [*before, self._write(changes, f"changes-{batch_id:012d}")]
        if len(parts) > self.most_parts:
            first = len(parts) - self.most_parts // 2
            while first and parts[first - 1][1] <= sum(rows for _, rows in parts[first:]):
                first -= 1
            parts[first:] = [self._write(self._read(spark, parts[first:]), f"merged-{batch_id:012d}")]
        write_value(spark, self.root, batch_id, parts)
        # The parts before this batch stay for its replay; older ones can go.
        needed = {name for name, _ in (*before, *parts)}
        for path in [p for p in _written if os.path.dirname(p) == self.root and not p.endswith(".json")]:
            if os.path.basename(path) not in needed:
                _drop(spark, path)

    def _write(self, rows: DataFrame, name: str) -> list:
        path = os.path.join(self.root, name)
        rows.write.mode("overwrite").parquet(path)
        _written.add(path)
        return [name, rows.sparkSession.read.schema(self.schema).parquet(path).count()]
