"""Fixed schemas of the records the jobs read and write."""

from pyspark.sql import types as T

SENSOR_FEED = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), True),
])

READING = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("temperature", T.DoubleType(), False),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TEMPERATURE_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("temperature", T.DoubleType(), True),
])

HASH_ENTRIES = T.StructType([
    T.StructField("field", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
])

SENSOR_TOPIC = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("partition", T.LongType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("published_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])
