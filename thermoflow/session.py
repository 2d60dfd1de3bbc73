"""Session settings the operators rely on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: event times are UTC epoch seconds, adaptive
# execution re-plans joins and coalesces small shuffles at run time, and the
# RocksDB store keeps streaming state off the JVM heap.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ship_package() -> None:
    """Make this package's functions usable by the session's Python workers.

    Operators that run Python on executors (per-task maps, stateful stream
    processors, store writers) pickle their functions; registering the
    package with cloudpickle sends their code by value, so workers need not
    have the package installed."""
    from pyspark import cloudpickle

    import thermoflow

    try:
        cloudpickle.register_pickle_by_value(thermoflow)
    except ValueError:
        pass


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session created elsewhere, and ship the
    package to its Python workers."""
    ship_package()
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            try:
                spark.conf.set(key, value)
            except Exception:
                # A running streaming query may pin the state store provider;
                # the other settings still apply.
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "job output and lineage cuts survive the loss of an executor")
    local = tempfile.mkdtemp(prefix="thermoflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "thermoflow-runs", f"{job}-{uuid.uuid4().hex}")
