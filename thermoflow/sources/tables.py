"""Parquet tables in a folder, read as tables or as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermoflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_sensor_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor messages: seq, arrived_at, line."""
    return spark.read.schema(schemas.SENSOR_FEED).parquet(table_path(tables_dir, "sensor_feed"))


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text files: line_id, path, line_no, line."""
    return spark.read.schema(schemas.TEXT_LINES).parquet(table_path(tables_dir, "text_lines"))


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` in ``folder`` as an unbounded stream: every file or
    folder of part files called ``name*.parquet``; files added later are picked
    up by later batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))
