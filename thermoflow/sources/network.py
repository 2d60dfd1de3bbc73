"""Unbounded line sources: a TCP socket and a Kafka topic.

Both return a streaming DataFrame with a ``value`` string column.  The Kafka
reader also keeps ``partition`` and ``offset``, the only arrival order a
topic offers; a key stays ordered only while it stays in one partition.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent to ``host:port``.  Not replayable, so not for resumable jobs."""
    return (spark.readStream.format("socket")
            .option("host", host).option("port", str(port)).load())


def starting_positions(topic: str, offsets: dict[int, int | None]) -> str:
    """The ``startingOffsets`` setting for reading each partition of ``topic`` from
    its own offset; a partition without one starts after its last message."""
    return json.dumps({topic: {str(p): -1 if offset is None else offset for p, offset in sorted(offsets.items())}})


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str | dict[int, int | None] = "latest",
               options: dict | None = None) -> DataFrame:
    """Message values of ``topic`` as strings, with their place and time.

    A first run starts at ``starting_offsets``: ``"latest"``, ``"earliest"`` or one
    offset per partition, such as a consumer group's; later runs go on from the
    checkpoint.  Needs the spark-sql-kafka package on the classpath."""
    if isinstance(starting_offsets, dict):
        starting_offsets = starting_positions(topic, starting_offsets)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("value").cast("string").alias("value"), F.col("partition").cast("long").alias("partition"),
                                "offset", F.col("timestamp").alias("published_at"))
