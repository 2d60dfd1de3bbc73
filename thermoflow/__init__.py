"""thermoflow: sensor-reading and word-count jobs as Spark DataFrame operators.

The library turns raw sensor messages and text lines into typed readings,
routes and tags them, keeps per-sensor rolling state, computes event-time,
arrival-time and count windows with explicit watermarks and late-data
handling, raises jump and rising-temperature alerts, and delivers results to
files, topics, JDBC tables, key-value hashes and search indexes.  Every
operator is a function from DataFrame to DataFrame; the same logic runs on
tables and, where noted, on Structured Streaming queries.
"""

__version__ = "0.1.0"
