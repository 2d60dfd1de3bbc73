"""Training corpus from raw documents: keep good texts, one of each group of
near-duplicates, nothing that repeats the benchmark, no personal data; then
token ids.

Each stage takes (spark, docs, tables_dir) and returns a table; ``run`` writes
it to the shared checkpoint folder and the next stage reads it from there, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import byte_bpe, decontaminate, near_duplicates, personal_data, quality
from thermoflow.llm.components import kept
from thermoflow.session import run_folder
from thermoflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the pairwise quality ranking accepts."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, tables_dir, "labels")))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of each row's own, as ids can be null or repeated, and
    the key's column name.  A row read from Parquet is named by its file and place
    in it, which no later scan changes; other rows are numbered and stored once."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    try:
        place = F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index"))
        return docs.select("*", place.alias(key)), key
    except AnalysisException:
        return kept(docs.withColumn(key, F.monotonically_increasing_id())), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or
    more: the one of least doc_id, or one without a doc_id if none has any.
    Different texts under one doc_id all stay."""
    keyed, key = with_row_key(docs)
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    ids = keyed.select(F.col(key).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("row")).alias("first"))
    stays = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
             .groupBy("component_id").agg(F.min("first").alias("first")).select(F.col("first.row").alias(key)))
    return keyed.join(stays, key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten-word window with a benchmark item."""
    keyed, key = with_row_key(docs)
    hits = decontaminate.benchmark_hits(keyed.select(F.col(key).alias("doc_id"), "text"),
                                        read_table(spark, tables_dir, "benchmark"))
    return keyed.join(hits.where("n_hit > 0").select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, packed token ids and the digest of the text they decode
    to, of every document.  The ids are stored before they are decoded, so that a
    task never runs two Python workers."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(kept(byte_bpe.encode(docs, ranks)), ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's table."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
