"""Publishing string values to a Kafka topic (needs spark-sql-kafka).

Delivery is at least once: a batch that is run again sends its messages again.
:func:`with_message_id` gives each message an id that a replay repeats, and
:func:`read_once` drops the copies on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = "message-id"


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str,
                checkpoint: str | None = None, trigger: dict | None = None):
    """Publish the ``value`` column, and ``headers`` if there are any, without a
    key.  Batch frames are written at once; streaming frames start a query."""
    payload = df.select(*[c for c in ("value", "headers") if c in df.columns])
    if not df.isStreaming:
        (payload.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return None
    writer = (payload.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def with_message_id(df: DataFrame, *columns: str) -> DataFrame:
    """``value`` and ``headers`` with an id made of ``columns``, which must name a
    row and stay the same when it is sent again, such as partition and offset."""
    name = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    return df.select("value", F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), name.cast("binary").alias("value"))).alias("headers"))


def read_once(messages: DataFrame, clock: str = "timestamp", within: str = "1 hour") -> DataFrame:
    """``messages`` (value, headers and more) without repeats of a message id.  On a
    stream, ids are remembered for ``within`` of ``clock``; messages without an id stay apart
    from each other only if their values differ."""
    sent = F.expr(f"CAST(get(filter(headers, h -> h.key = '{MESSAGE_ID}'), 0).value AS STRING)")
    named = messages.withColumn("message_id", F.coalesce(sent, F.sha2("value", 256)))
    if messages.isStreaming:
        return named.withWatermark(clock, within).dropDuplicatesWithinWatermark(["message_id"])
    return named.dropDuplicates(["message_id"])


def publish_alerts(bootstrap_servers: str, topic: str):
    """Sends a table of topic alerts to ``topic`` as JSON text, named by their place."""
    def publish(alerts: DataFrame) -> None:
        text = alerts.withColumn("value", F.to_json(F.struct(*alerts.columns)))
        write_kafka(with_message_id(text, "partition", "offset", "message_id"), bootstrap_servers, topic)
    return publish
