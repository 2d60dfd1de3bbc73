"""Resampling of documents towards a target text by hashed word runs.

Runs of one to three words are hashed into a fixed number of buckets.  A bucket
gains what its log share in the target exceeds that in the documents; a
document weighs the sum of its runs' gains.  Weight plus Gumbel noise, cut at
the highest scores, draws documents without replacement in proportion to how
likely the target would have produced them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.llm.textscan import (SLICE_BYTES, WordHasher, letters_and_digits, lower_ascii, no_overflow,
                                     text_slices, word_spans)
from thermoflow.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
MATRIX_WIDTH = 128  # longer features are few and are hashed one by one
SCALE = 1000        # weights and noise are whole thousandths


def _crc_table() -> np.ndarray:
    """The 256 steps of CRC-32 (reversed polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_STEPS = _crc_table()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte span.  Spans of one length are the rows of a matrix,
    whose columns update all their checksums at once."""
    found = np.empty(len(starts), np.uint32)
    order = np.argsort(ends - starts, kind="stable")
    lengths = (ends - starts)[order]
    short = int(np.searchsorted(lengths, MATRIX_WIDTH, "right"))
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(lengths[:short])) + 1, [short]])
    for first, last in zip(cuts[:-1], cuts[1:]):
        if first == last:
            continue
        rows = order[first:last]
        columns = data[starts[rows] + np.arange(lengths[first])[:, None]]  # one row per column of the matrix
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _STEPS[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    for row in order[short:]:
        found[row] = zlib.crc32(data[starts[row]:ends[row]])
    return found


def _one_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words alone, each followed by one space, with their new starts and ends."""
    lengths = ends - starts
    after = np.cumsum(lengths + 1)
    shift = np.repeat(starts - (after - lengths - 1), lengths + 1)
    at = np.arange(len(shift)) + shift
    text = data[np.minimum(at, max(0, len(data) - 1))] if len(at) else np.zeros(0, np.uint8)
    text[after - 1] = 32
    return text, after - lengths - 1, after - 1


class RunBuckets:
    """Buckets of the word runs of a slice."""

    def __init__(self, buckets: int):
        self.buckets, self.hasher, self.table = buckets, WordHasher(), letters_and_digits()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words of each document, document of each run, bucket of each run)."""
        starts, ends, bounds = word_spans(data, offsets, self.table)
        counts = np.diff(bounds)
        document = np.repeat(np.arange(len(counts)), counts)
        text, starts, ends = _one_spaced(lower_ascii(data), starts, ends)
        owners, buckets = [], []
        for n in range(1, LONGEST_RUN + 1):
            first = np.flatnonzero(document[:len(document) - n + 1] == document[n - 1:])
            a, b = starts[first], ends[first + n - 1]
            # Equal runs are hashed once: they agree in two independent hashes and in length.
            keys = self.hasher(text, a, b) if n < 2 else self.hasher(text, a, b) + np.uint64(n)
            _, one, where = np.unique(keys, return_index=True, return_inverse=True)
            owners.append(document[first])
            buckets.append((crc32_of_spans(text, a[one], b[one]) % np.uint32(self.buckets)).astype(np.int64)[where])
        return counts, np.concatenate(owners), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""
    ship_package()

    @no_overflow
    def count(batches):
        runs, total = RunBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(runs(data, offsets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row per bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log share, rounded down, that each bucket gains in the target; counts start at one."""
    s, t, buckets = documents.astype(float), target.astype(float), len(documents)
    ratio = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row; null texts have no words."""
    ship_package()

    @no_overflow
    def weigh(batches):
        runs = RunBuckets(len(gains))
        before = lambda values: np.concatenate([[0], np.cumsum(values)])
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                words, owner, bucket = runs(data, offsets)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(end - first + 1))
                total = before(gains[bucket[order]])
                columns = [words, np.diff(cuts), total[cuts[1:]] - total[cuts[:-1]]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *map(pa.array, columns)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    Of the documents with ``least_words`` or more, ``percent`` (rounded down) are
    drawn: those of highest score, ties to the smaller doc_id.  ``rank`` numbers
    them from 1 and is null elsewhere.  The noise depends on ``seed`` and doc_id
    alone, so a run can be repeated, and rows that share a doc_id share it.  Null
    texts have no words.  A null doc_id comes last among ties.  Without a target
    text, frequent buckets lose and rare ones gain.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("long")
    rows = kept(document_weights(documents, gains)
                .withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log((noise + 0.5) / 4294967296))))
                .withColumn("small", F.col("n_words") < least_words))
    drawn = rows.where("NOT small").count() * percent // 100
    # Ranges of the ranking are sorted apart; their sizes then number all rows.
    ranking = [F.col("small"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = kept(rows.repartitionByRange(*ranking).sortWithinPartitions(*ranking)
                  .withColumn("place", F.monotonically_increasing_id())
                  .withColumns({"part": F.shiftright("place", 33), "place": F.expr("place & 8589934591L")}))
    sizes = sorted((r.part, r["count"]) for r in placed.groupBy("part").count().collect())
    before, total = [], 0
    for part, size in sizes:
        before.append((part, total))
        total += size
    starts = documents.sparkSession.createDataFrame(before, "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return (placed.join(F.broadcast(starts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
