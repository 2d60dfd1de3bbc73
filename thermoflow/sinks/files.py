"""File sinks: text lines and parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(df: DataFrame, path: str) -> None:
    """One line per row of the single string column; a previous run's
    folder at ``path`` is replaced."""
    df.write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)
