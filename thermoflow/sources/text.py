"""Text files and literal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow import schemas


def read_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema=schemas.READING) -> DataFrame:
    """A bounded table of literal records, such as a handful of readings."""
    return spark.createDataFrame(list(rows), schema)


def numbered_lines(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """Every line of the text files below ``folder``: line_id, path (relative to
    it), line_no and line.

    Lines end at a line feed, a carriage return or both, and stay as they are
    otherwise.  Large files are read in parts.  The lines are first stored under
    ``staging`` with their part and a number that rises within it; the parts'
    line counts, put end to end, then give the numbers without moving any text.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    inside = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "^[a-z0-9]+:(//[^/]*)?", "")
    (spark.read.option("recursiveFileLookup", "true").text(folder)
     .select(F.substr(inside, F.lit(len(root) + 2)).alias("path"), F.col("_metadata.file_block_start").alias("part"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(staging))
    lines = spark.read.parquet(staging)
    parts = lines.groupBy("path", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    # One row for each part of a file.
    in_file, in_all = Window.partitionBy("path").orderBy("part"), Window.orderBy("path", "part")
    parts = parts.select("path", "part", "first", (F.sum("lines").over(in_file) - F.col("lines")).alias("in_file"),
                         (F.sum("lines").over(in_all) - F.col("lines")).alias("in_all"))
    number = F.col("place") - F.col("first") + 1
    return lines.join(parts, ["path", "part"]).select(
        (F.col("in_all") + number).alias("line_id"), "path", (F.col("in_file") + number).alias("line_no"), "line")
