"""Readers for the jobs' inputs: tables, text files, sockets and topics."""

from thermoflow.sources.tables import read_table, read_sensor_feed, read_text_lines, stream_table
from thermoflow.sources.text import read_text, from_rows
from thermoflow.sources.network import read_socket, read_kafka

__all__ = [
    "read_table", "read_sensor_feed", "read_text_lines", "stream_table",
    "read_text", "from_rows", "read_socket", "read_kafka",
]
