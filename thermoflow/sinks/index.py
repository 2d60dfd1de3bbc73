"""Indexing readings as documents with string fields.

Without document ids every delivery adds a document, so a replay
duplicates; with ids (the arrival number) a replay overwrites.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import double_text

INDEX = "sensor"
DOC_TYPE = "readingData"


def index_documents(readings: DataFrame, with_ids: bool = False, order: str = "seq") -> DataFrame:
    """Documents: sensor_id, temperature (JVM text) and ts, all strings;
    with ``with_ids``, also doc_id = arrival number (one per message)."""
    fields = [F.col("id").alias("sensor_id"),
              double_text(F.col("temperature")).alias("temperature"),
              F.col("timestamp").cast("string").alias("ts")]
    if not with_ids:
        return readings.select(*fields)
    docs = readings.select(F.col(order).cast("string").alias("doc_id"), *fields)
    # Identical copies share their arrival number and so their document.
    return docs.dropDuplicates(["doc_id"])


BUSY = (429, 503)  # statuses of documents that may be accepted a moment later


class IndexRejected(RuntimeError):
    """The store rejected at least one document of a bulk request."""


def write_index(docs: DataFrame, client_factory: Callable[[], object], index: str = INDEX,
                doc_type: str = DOC_TYPE, batch_size: int = 1000, retries: int = 3, wait_seconds: float = 1.0) -> None:
    """Send documents in bulk requests from the executors.

    ``client_factory`` builds a client with ``bulk(actions)`` returning a
    response dict with ``errors`` and ``items`` (the Elasticsearch bulk API).
    Documents that a busy store turned away are sent again up to ``retries``
    times, without those it took.  Any other rejected document fails the task, so
    nothing is reported stored that was not."""
    def send(client, actions, left=retries):
        response = client.bulk(actions)
        if not response.get("errors"):
            return
        items = [i.get("index", {}) for i in response.get("items", [])]
        failed = [(action, i) for action, i in zip(actions, items) if i.get("error")]
        if not failed or not left or any(i.get("status") not in BUSY for _, i in failed):
            raise IndexRejected(f"{len(failed)} documents rejected, first: {[i for _, i in failed][:1]}")
        time.sleep(wait_seconds)
        send(client, [action for action, _ in failed], left - 1)

    def write_partition(rows):
        client = client_factory()
        actions = []
        for row in rows:
            doc = row.asDict()
            meta = {"_index": index, "_type": doc_type}
            if "doc_id" in doc:
                meta["_id"] = doc.pop("doc_id")
            actions.append(({"index": meta}, doc))
            if len(actions) >= batch_size:
                send(client, actions)
                actions = []
        if actions:
            send(client, actions)

    docs.foreachPartition(write_partition)
