"""Benchmark decontamination by winnowed fingerprints.

A window is ``window`` consecutive words of a benchmark item.  Documents and
items keep the least k-gram hash of every run of ``window - k + 1`` k-grams,
so two texts that share a whole window always keep a common fingerprint
inside it.  Fingerprints are joined, and each hit is extended word by word to
both sides; it counts when the equal stretch spans a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.llm.textscan import (WordHasher, letters_and_digits, lower_ascii, no_overflow,
                                     owners, shingles, text_slices, word_spans)
from thermoflow.session import ship_package

FILTER_BITS = 24


def winnowed(hashes: np.ndarray, owner: np.ndarray, k: int, window: int) -> np.ndarray:
    """Positions of the k-grams that are least (leftmost on ties) in some
    window of one document.  ``owner`` has the document of every word."""
    count = len(owner) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least, position = hashes[:count].copy(), np.arange(count)
    for i in range(1, window - k + 1):
        lower = hashes[i:i + count] < least
        least[lower] = hashes[i:i + count][lower]
        position[lower] = np.flatnonzero(lower) + i
    return np.unique(position[owner[:count] == owner[window - 1:]])


def _scanner(k: int, window: int, lengths: list[int], known: np.ndarray | None, side: int):
    """Task function: (id, text) rows to a count row for each text and a row for
    each fingerprint, with the words around it.

    ``lengths`` are the sizes of items shorter than a window; each is looked
    for as a whole.  ``known`` is a bitmap of fingerprints worth keeping.
    ``side`` marks places outside a text, differently for either side."""
    reach = window - k

    @no_overflow
    def scan(batches):
        hasher, table = WordHasher(), letters_and_digits()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, bounds = word_spans(data, offsets, table)
                words = hasher(data, starts, ends)
                owner = owners(bounds, len(words))
                sizes = np.diff(bounds)
                marks = []
                for span in [window, *lengths]:
                    hashes = shingles(words, min(k, span) if span == window else span)
                    if span == window:
                        at = winnowed(hashes, owner, k, window)
                    else:
                        at = np.flatnonzero(owner[:len(hashes)] == owner[span - 1:])
                        if known is None:  # an item is looked for as a whole
                            at = at[sizes[owner[at]] == span]
                    if known is not None:
                        bit = hashes[at] >> np.uint64(64 - FILTER_BITS)
                        at = at[(known[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                    marks.append((np.full(len(at), span), at, hashes[at]))
                span, at, keys = (np.concatenate(x) for x in zip(*marks))
                around = np.full((len(at), 2 * reach), side, np.int64)
                for i in range(reach):
                    for column, place in ((i, at - 1 - i), (reach + i, at + k + i)):
                        inside = (place >= 0) & (place < len(words))
                        inside[inside] = owner[place[inside]] == owner[at[inside]]
                        around[inside, column] = words[place[inside]].view(np.int64)
                ids = batch.column(0).slice(first, end - first)
                n, m = end - first, len(at)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([ids, ids.take(pa.array(owner[at]))]) if m else ids,
                    pa.array(np.concatenate([sizes, np.zeros(m, np.int64)]), pa.int64()),
                    pa.array(np.concatenate([np.zeros(n, np.int64), span]), pa.int32()),
                    pa.array(np.concatenate([np.zeros(n, np.int64), at - bounds[owner[at]]]), pa.int64()),
                    pa.array(np.concatenate([np.zeros(n, np.int64), keys.view(np.int64)])),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([np.zeros(n, np.int64), np.arange(m + 1) * 2 * reach]), pa.int32()),
                        pa.array(around.reshape(-1)))],
                    ["id", "n_words", "span", "at", "key", "around"])

    return scan


def _bitmap(marks: DataFrame) -> np.ndarray:
    """2**FILTER_BITS bits, set for the leading bits of every fingerprint.  Its
    size is fixed; a larger benchmark only lets more documents' marks through."""
    cells = (marks.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("bit"))
             .groupBy(F.shiftright("bit", 5).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 31 AS INT)))").alias("bits")).toPandas())
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    words[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)
    return words.view(np.uint8)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters.  ``n_hit`` counts the words inside any stretch equal to
    ``window`` consecutive words of an item, or to a whole shorter item;
    ``items`` lists those items' ids as sorted strings.  Null texts have no
    words; items without words or without an id never match.
    """
    ship_package()
    spark = documents.sparkSession
    schema = "id {}, n_words long, span int, at long, key long, around array<long>"
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("id"), "text")
    item_marks = kept(items.mapInArrow(_scanner(k, window, list(range(1, window)), None, -1), schema.format("string"))
                      .where("span > 0"))
    lengths = sorted(r.span for r in item_marks.select("span").distinct().collect() if r.span != window)
    known = spark.sparkContext.broadcast(_bitmap(item_marks))

    def scan(batches):
        yield from _scanner(k, window, lengths, known.value, -2)(batches)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = kept(documents.select("doc_id", "text").mapInArrow(scan, schema.format(id_type)))
    reach = window - k

    def equal(first: int) -> str:
        """Length of the equal stretch among ``reach`` neighbours."""
        part = f"zip_with(slice(around, {first}, {reach}), slice(other, {first}, {reach}), (x, y) -> x = y)"
        return f"coalesce(nullif(array_position({part}, false), 0) - 1, {reach})"

    hits = (scanned.where("span > 0")
            .join(item_marks.selectExpr("id AS item", "span", "key", "around AS other").distinct(), ["span", "key"])
            .select("id", "item", "span", "at", F.expr(equal(1)).alias("left"), F.expr(equal(reach + 1)).alias("right"))
            .where(f"span < {window} OR left + right + {k} >= {window}")
            .selectExpr("id", "item", f"IF(span < {window}, at, at - left) AS low",
                        f"IF(span < {window}, at + span, at + {k} + right) AS high"))
    merged = """aggregate(array_sort(collect_set(IF(low IS NULL, NULL, struct(low, high)))),
                          struct(0L AS reached, 0L AS total),
                          (s, x) -> struct(greatest(s.reached, x.high) AS reached,
                                           s.total + greatest(0L, x.high - greatest(x.low, s.reached)) AS total)).total"""
    return (scanned.where("span = 0").selectExpr("id", "n_words", "CAST(NULL AS STRING) AS item",
                                                 "CAST(NULL AS LONG) AS low", "CAST(NULL AS LONG) AS high")
            .unionByName(hits.selectExpr("id", "0L AS n_words", "item", "low", "high"))
            .groupBy("id").agg(F.sum("n_words").alias("n_words"), F.expr(merged).alias("n_hit"),
                               F.array_sort(F.collect_set("item")).alias("items"))
            .withColumnRenamed("id", "doc_id"))
