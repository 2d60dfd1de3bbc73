"""Text-preparation jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import (byte_bpe, decontaminate, importance, interpolated_lm, language_id, near_duplicates,
                              perplexity_rules, personal_data, quality, sharding, toxicity)
from thermoflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=2)


def fold(doc_id: str, parts: int):
    """The part, of ``parts``, that a document id falls into."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three folds of four."""
    documents, labels = (read_table(spark, tables_dir, x) for x in ("documents", "labels"))
    ranker = quality.fit(documents, labels.where(fold("doc_id", 4) != 2))
    return quality.score(documents, ranker).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of benchmark items."""
    documents, benchmark = (read_table(spark, tables_dir, x) for x in ("documents", "benchmark"))
    return decontaminate.benchmark_hits(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer)
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts of the basic kinds."""
    named = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    basic = ", ".join(f"'{name}'" for name in personal_data.BASE)
    found = personal_data.find_spans(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{name}')) AS LONG)").alias(f"n_{name}")
              for name in personal_data.BASE]
    return found.select("doc_id", *counts,
                        F.sha2(F.expr(named.format(f"filter(spans, s -> s.kind IN ({basic}))")), 256).alias("base_sha256"),
                        F.expr(named.format("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from two folds of three."""
    documents = read_table(spark, tables_dir, "documents")
    counts = language_id.learn(documents.where(fold("doc_id", 3) != 1))
    return language_id.identify(documents, counts).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts and the perplexity verdict of every document."""
    return perplexity_rules.judge(read_table(spark, tables_dir, "documents"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six folds of seven;
    a tenth of these is held out while the mixture's weights are learned."""
    held_out = fold("doc_id", 7) == 2
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    return interpolated_lm.score(read_table(spark, tables_dir, "documents"), ~held_out, tuning).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels of three folds of four."""
    documents, labels = (read_table(spark, tables_dir, x) for x in ("documents", "labels"))
    model = toxicity.fit(documents, labels.where(fold("doc_id", 4) != 2))
    return toxicity.score(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
