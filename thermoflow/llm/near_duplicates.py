"""Near-duplicate documents by one-permutation MinHash.

Every document becomes a set of word shingles.  One hash per shingle fills the
bins of a signature; empty bins borrow from full ones chosen by a hash of the
bin (optimal densification), so short documents keep unbiased signatures.
Bands of the signature are buckets, which are compared in small random parts: a
few bands first, then the others where several components still meet.  Every
link is confirmed on the full sets, and a part keeps just enough of them to join
what they join, a forest of stars around its components, instead of all pairs.
What stays apart even then in a large bucket meets the other components around
it by shared shingles, so no link is lost to the choice of the parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import components, kept
from thermoflow.llm.textscan import (WordHasher, blank_separated, lower_ascii, mix, no_overflow,
                                     shingles, text_slices, word_spans)
from thermoflow.session import ship_package

BANDS = 32
ROWS = 6
PART = 16
FIRST_BANDS = 4


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of every distinct shingle, ordered by document.  A
    document with fewer words than ``width`` has its whole sequence as one."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = shingles(words, width)
    inside = owner[:len(found)] == owner[width - 1:][:len(found)]
    docs, values = [owner[:len(found)][inside]], [found[inside]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for i in range(n):
            whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + words[bounds[short] + i])
        docs.append(short)
        values.append(whole)
    docs, values = np.concatenate(docs), np.concatenate(values)
    order = np.lexsort((values, docs))
    docs, values = docs[order], values[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (values[1:] != values[:-1])
    return docs[new], values[new]


def signatures(docs: np.ndarray, values: np.ndarray, count: int, bins: int) -> np.ndarray:
    """One-permutation signatures, one row of ``bins`` per document with shingles."""
    spread = mix(values)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(count * bins, empty, np.uint64)
    slot = docs * bins + (spread % np.uint64(bins)).astype(np.int64)
    order = np.lexsort((spread, slot))
    first = np.ones(len(order), bool)
    first[1:] = slot[order][1:] != slot[order][:-1]
    table[slot[order][first]] = spread[order][first]
    table = table.reshape(count, bins)
    full = table != empty
    row, column = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 1
    while len(row):
        donor = (mix((column + bins * attempt).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        good = full[row, donor]
        table[row[good], column[good]] = table[row[good], donor[good]]
        row, column, attempt = row[~good], column[~good], attempt + 1
    return table


def _scanner(width: int, bands: int, rows: int, sets: bool):
    """Task function: documents to set digests and band keys, or to their sets.
    Sets hold half of each hash, which halves what is moved.  Two shingles that
    are not the same then count as shared once in 4 billion."""
    @no_overflow
    def scan(batches):
        hasher, table = WordHasher(), blank_separated()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, bounds = word_spans(data, offsets, table)
                docs, values = shingle_sets(hasher(data, starts, ends), bounds, width)
                n = end - first
                sizes = np.bincount(docs, minlength=n)
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                ids = batch.column(0).slice(first, n)
                if sets:
                    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values.astype(np.uint32).view(np.int32)))
                    yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "shingles"])
                    continue
                totals = [np.concatenate([[0], np.cumsum(x)]).astype(np.uint64)
                          for x in (mix(values + np.uint64(1)), mix(values ^ np.uint64(0x5555555555555555)))]
                digests = [(x[cuts[1:]] - x[cuts[:-1]]).view(np.int64) for x in totals]
                signature = signatures(docs, values, n, bands * rows).reshape(n, bands, rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
                for i in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, i])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands, pa.int32()),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(digests[0]), pa.array(digests[1]), lists],
                    ["doc_id", "n_shingles", "d1", "d2", "bands"])

    return scan


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b and more) whose full sets share ``percent`` of their union."""
    left = sets.selectExpr("doc_id AS a", "shingles AS sa")
    right = sets.selectExpr("doc_id AS b", "shingles AS sb")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.least(F.size("sa"), F.size("sb")) * 100 >= F.greatest(F.size("sa"), F.size("sb")) * percent)
            .select(*pairs.columns, F.size("sa").alias("na"), F.size("sb").alias("nb"), shared.alias("both"))
            .where(f"100L * both >= {percent}L * (na + nb - both)").select(pairs.columns))


def joining_links(links: DataFrame) -> DataFrame:
    """The fewest links (a, b) that join what ``links`` (at, a, b) join at each ``at``:
    a star around the least member of each component.  An ``at`` must have few links."""
    from pyspark.sql.types import ArrayType, StructField, StructType

    id_type = links.schema["a"].dataType
    stars = ArrayType(StructType([StructField("a", id_type), StructField("b", id_type)]))

    @F.udf(stars)
    def joined(pairs):
        root = {}

        def find(x):
            while root.setdefault(x, x) != x:
                x = root[x]
            return x

        for a, b in pairs:
            low, high = sorted((find(a), find(b)))
            root[high] = low
        return [(x, find(x)) for x in root if find(x) != x]

    return (links.groupBy("at").agg(F.collect_set(F.struct("a", "b")).alias("pairs"))
            .select(F.explode(joined("pairs")).alias("link")).select("link.a", "link.b"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80,
                          bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``width``-word shingles
    (A-Z lower-cased) share at least ``percent`` of their union.
    ``component_id`` is the least doc_id reachable over links; that document
    is the one kept.  Documents without words, null texts included, have no
    shingles and are linked with nothing.  Rows with equal sets are one class
    and never form pairs.  Rows that share a doc_id are one document with several
    texts.  A null doc_id forms a component of its own.
    """
    ship_package()
    texts = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = kept(texts.mapInArrow(
        _scanner(width, bands, rows, False),
        f"doc_id {id_type}, n_shingles long, d1 long, d2 long, bands array<long>"))
    classes = kept(scanned.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "d1", "d2")
                   .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id")))
    members = classes.select("doc_id", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = kept(members.join(shared, "bucket"))
    sets = kept(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                .mapInArrow(_scanner(width, bands, rows, True), f"doc_id {id_type}, shingles array<int>"))
    found = kept(buckets.select("doc_id", F.col("doc_id").alias("component")).distinct())

    def apart(held: DataFrame) -> DataFrame:
        """Members of the buckets that still hold several components, with the
        component that has most of them and the number of parts to compare."""
        named = held.join(found, "doc_id")
        several = (named.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
                   .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("of"))
                   .where("of > 1").selectExpr("bucket", "top.component AS top", f"greatest(1L, n div {PART}) AS parts"))
        return kept(named.join(several, "bucket"))

    def alike(low: str) -> str:
        """Fewest shared shingles that link sets of sizes a_size and b_size."""
        return f"ceil({percent} * (a_size + b_size) / {100 + percent}D - 1e-9) {low}"

    def merged(links: DataFrame) -> DataFrame:
        """``found`` with the components that ``links`` (a, b) connect made one."""
        renamed = components(links).withColumnRenamed("component", "into")
        return kept(found.join(renamed, F.col("component") == F.col("node"), "left")
                    .select("doc_id", F.coalesce("into", "component").alias("component")))

    # Small parts of the first bands join most copies, so that few are compared in the others.
    for chosen in (f"band < {FIRST_BANDS}", f"band >= {FIRST_BANDS}"):
        mixed = apart(buckets.where(chosen)).withColumn("at", F.expr("xxhash64(bucket, pmod(xxhash64(doc_id, bucket), parts))"))
        left, right = (mixed.selectExpr("at", f"doc_id AS {n}", f"size AS {n}_size", f"component AS {n}_part") for n in "ab")
        pairs = (left.join(right, "at").where(f"a > b AND a_part != b_part AND {alike('<= least(a_size, b_size)')}")
                 .groupBy("a", "b", "a_part", "b_part").agg(F.min("at").alias("at")))
        found = merged(joining_links(confirmed(pairs, sets, percent).selectExpr("at", "a_part AS a", "b_part AS b")))

    # What is apart in a larger bucket even now is compared with all documents
    # around the same component by prefixes: with shingles in one order, linked
    # sets share one among the first of each.  Shingles that many hold come
    # last in that order, so copies that differ too much to be linked never meet.
    mixed = kept(apart(buckets).where("parts > 1").select("top", "doc_id", "size", "component").distinct())
    held = mixed.join(sets, "doc_id")
    totals = mixed.groupBy("top").agg((F.count("*") / 8).alias("many"))
    common = (held.select("top", F.explode("shingles").alias("shingle")).groupBy("top", "shingle").count()
              .join(totals, "top").where("count > many").groupBy("top").agg(F.collect_list("shingle").alias("common")))
    first = kept(held.join(common, "top", "left").withColumn("common", F.expr("coalesce(common, array())"))
                 .selectExpr("top", "doc_id", "size", "component", f"""posexplode(slice(concat(
                     array_sort(array_except(shingles, common)), array_sort(array_intersect(shingles, common))),
                     1, CAST(size - ceil(size * {percent} / 100D - 1e-9) + 1 AS INT))) AS (at, shingle)"""))
    left, right = (first.selectExpr("top", "shingle", f"doc_id AS {n}", f"size AS {n}_size", f"component AS {n}_part", f"at AS {n}_at")
                   for n in "ab")
    pairs = (left.where("a_part != top").join(right, ["top", "shingle"])
             .where(f"a_part != b_part AND (b_part = top OR a > b) AND {alike('<= least(a_size - a_at, b_size - b_at)')}"))
    pairs = pairs.select("a", "b", "a_part", "b_part").distinct()
    found = merged(confirmed(pairs, sets, percent).selectExpr("a_part AS a", "b_part AS b"))

    named = (classes.join(found, "doc_id", "left")
             .select("n_shingles", "d1", "d2", F.coalesce("component", "doc_id").alias("component_id")))
    return (scanned.drop("bands").join(named, ["n_shingles", "d1", "d2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
