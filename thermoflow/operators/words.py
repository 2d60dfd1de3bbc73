"""Tokenizing text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.text import WORD_SEPARATOR, split_tokens
from thermoflow.operators.sequence import DEFAULT_ROWS_PER_SPLIT, ordered_scan

# The project's literal split pattern: runs of capital W.
LITERAL_W_PATTERN = "W+"


def tokenize(lines: DataFrame, pattern: str = WORD_SEPARATOR, keep_empty: bool = True,
             line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based, before
    any dropping) and ``word`` exactly as written."""
    tokens = lines.select(*keep, F.posexplode(split_tokens(F.col(line_col), pattern))
                          .alias("position", "word"))
    if not keep_empty:
        tokens = tokens.filter(F.col("word") != F.lit(""))
    return tokens


def word_count(lines: DataFrame, pattern: str = WORD_SEPARATOR, keep_empty: bool = True,
               line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct token over all lines.

    A partial count per task runs before the shuffle, so even the most
    frequent word sends one row per task across the network."""
    tokens = tokenize(lines, pattern, keep_empty, line_col, keep=())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_text(counts: DataFrame) -> DataFrame:
    """Each pair as the text line ``(word,count)``."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","),
                                  F.col("count").cast("string"), F.lit(")")).alias("value"))


def running_word_count(lines: DataFrame, pattern: str = WORD_SEPARATOR,
                       line_col: str = "line", order: str = "line_id",
                       rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per non-empty token occurrence with the word's count so far,
    in line order then token position.  Frequent words are scanned in
    line ranges, so no word is counted by a single task."""
    tokens = tokenize(lines, pattern, keep_empty=False, line_col=line_col, keep=(order,))
    scan = ordered_scan(tokens, ["word"], [order, "position"], rows_per_split=rows_per_split)
    return scan.select(order, F.col("position").cast("int").alias("position"), "word",
                       F.col("_n").alias("count"))


def word_index(lines: DataFrame, pattern: str = WORD_SEPARATOR, line_col: str = "line") -> DataFrame:
    """Per non-empty word and file: its occurrences there and the distinct
    numbers of the lines that hold it, ascending."""
    tokens = tokenize(lines, pattern, keep_empty=False, line_col=line_col, keep=("path", "line_no"))
    return tokens.groupBy("word", "path").agg(F.count(F.lit(1)).alias("count"),
                                              F.array_sort(F.collect_set("line_no")).alias("lines"))


def top_words(lines: DataFrame, k: int = 100, pattern: str = WORD_SEPARATOR,
              line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent non-empty words, ties broken by word, ranked.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    k rows per task; no global sort of the vocabulary happens."""
    counts = word_count(lines, pattern, keep_empty=False, line_col=line_col)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_top_words(lines: DataFrame, k: int = 100, pattern: str = WORD_SEPARATOR,
                     line_col: str = "line") -> DataFrame:
    """Estimated top-``k`` words with estimated counts.

    Counting is distributed and exact (partial counts per task, merged after
    one shuffle), which is already the cheapest correct plan for a
    vocabulary that fits the cluster; the estimate therefore has zero error.
    """
    top = top_words(lines, k, pattern, line_col)
    return top.select("word", F.col("count").cast("double").alias("count"))


def file_keywords(lines: DataFrame, k: int = 10, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """Per file, the ``k`` words that set it apart, ranked by score, then word.

    The score is the word's count in the file times the logarithm of how many
    files there are for each that holds it, rounded to 6 decimals; words that all
    files hold score 0 and are left out."""
    counts = (tokenize(lines, pattern, keep_empty=False, keep=("path",)).groupBy("path", "word")
              .agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("path").alias("total"))  # one row
    scored = (counts.join(spread, "word").crossJoin(F.broadcast(total))
              .withColumn("score", F.round(F.col("count") * F.log(F.col("total") / F.col("files")), 6)).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("path", "rank", "word", "count", "files", "score"))
