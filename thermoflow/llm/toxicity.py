"""Toxicity by gradient-boosted trees over dense features.

Labelled documents teach a lexicon first: words and word beginnings that are
surely more frequent in toxic texts than in others.  Features of a text are how
densely such entries occur, how near they stand to a second-person pronoun, and
its rates of capitals, punctuation and obfuscated words.  Boosted trees learn
from them, and isotonic regression turns the trees' margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.llm.textscan import (WordHasher, letters_and_digits, lower_ascii, mix, no_overflow,
                                     owners, text_slices, word_spans)
from thermoflow.session import ship_package

# Signs written in place of a letter.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch "
                 "tu te toi ton vous votre tú ti usted ustedes vosotros").split()
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that are entries of their own
NEAR = 5
LEXICON_SIZE = 50_000
FALSE_SHARE = 0.2
FLUSH = 4_000_000


def _lookalikes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter)
    return table


class Words:
    """The words of a slice: lower-cased, with look-alike signs read as letters."""

    def __init__(self):
        self.hasher, self.plain = WordHasher(), _lookalikes()
        self.table = letters_and_digits()
        self.table[[ord("@"), ord("$")]] = True
        joined = " ".join(SECOND_PERSON).encode()
        self.second_person = np.sort(self._whole(*self._spans(joined)))

    def _spans(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]), self.table)
        return data, starts, ends

    def _whole(self, data, starts, ends) -> np.ndarray:
        return self.hasher(self.plain[data], starts, ends)

    def entries(self, data: np.ndarray, offsets: np.ndarray):
        """(word starts, word ends, words before each document, one array of keys
        for whole words and one for each beginning; a short word has 0 there)."""
        lower = self.plain[lower_ascii(data)]
        starts, ends, bounds = word_spans(data, offsets, self.table)
        levels = [self.hasher(lower, starts, ends)]
        for n in BEGINNINGS:
            keys = np.zeros(len(starts), np.uint64)
            long = ends - starts > n
            keys[long] = mix(self.hasher(lower, starts[long], starts[long] + n) + np.uint64(n))
            levels.append(keys)
        return starts, ends, bounds, levels


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted ``table``, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def features(data: np.ndarray, offsets: np.ndarray, words: Words,
             lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of features per document of a slice."""
    n = len(offsets) - 1
    starts, ends, bounds, levels = words.entries(data, offsets)
    owner, count = owners(bounds, len(starts)), np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(offsets), 1)

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    def per_word(mask: np.ndarray) -> np.ndarray:
        return np.bincount(owner[mask], minlength=n)

    weight = np.zeros(len(starts))
    whole = np.zeros(len(starts), bool)
    for level, keys in enumerate(levels):
        inside, at = _found(keys, lexicon[0])
        weight[inside] = np.maximum(weight[inside], lexicon[1][at[inside]])
        if level == 0:
            whole = inside
    hit = weight > 0
    addressed = np.flatnonzero(_found(levels[0], words.second_person)[0])
    close = np.zeros(len(starts), bool)
    if len(addressed):
        at = np.flatnonzero(hit)
        after = np.searchsorted(addressed, at)
        for side in (np.minimum(after, len(addressed) - 1), np.maximum(after - 1, 0)):
            close[at] |= (np.abs(addressed[side] - at) <= NEAR) & (owner[addressed[side]] == owner[at])
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    before = np.concatenate([[0], np.cumsum(letter)])
    letters = before[ends] - before[starts]
    lone = ends - starts == 1
    hits = per_word(hit)
    return np.column_stack([
        per_word(whole) / count, hits / count, np.log1p(hits),
        np.bincount(owner, weight, minlength=n) / count,
        per_word(close) / np.maximum(hits, 1), np.bincount(owner[addressed], minlength=n) / count,
        per_text((data >= 65) & (data <= 90)) / np.maximum(per_text(letter), 1),
        per_text((data == 33) | (data == 63)) / size,
        per_text((data > 32) & (data < 128) & ~letter) / size,
        per_word((letters > 0) & (letters < ends - starts)) / count,
        per_word(lone) / count, np.log1p(np.diff(bounds)),
    ])


def _feature_lists(lexicon: tuple[np.ndarray, np.ndarray]):
    """Task function: rows that end with a text to rows that end with its features."""
    @no_overflow
    def scan(batches):
        words = Words()
        for batch in batches:
            last = batch.num_columns - 1
            for first, end, data, offsets in text_slices(batch.column(last)):
                rows = features(data, offsets, words, lexicon)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                                 pa.array(rows.reshape(-1)))
                keep = [batch.column(i).slice(first, end - first) for i in range(last)]
                yield pa.RecordBatch.from_arrays([*keep, lists], [*batch.schema.names[:-1], "features"])

    return scan


@no_overflow
def _count_entries(batches):
    """(toxic, text) rows to entries with the toxic and other texts that hold
    them, added up for as many texts as fit in bounded memory."""
    words, waiting, size = Words(), {0: [], 1: []}, 0

    def counted():
        toxic, other = (np.unique(np.concatenate(waiting[c] or [np.zeros(0, np.uint64)]), return_counts=True) for c in (1, 0))
        keys = np.union1d(toxic[0], other[0])
        columns = [keys.view(np.int64)]
        for seen, times in (toxic, other):
            column = np.zeros(len(keys), np.int64)
            column[np.searchsorted(keys, seen)] = times
            columns.append(column)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "toxic", "other"])

    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column(1)):
            _, _, bounds, levels = words.entries(data, offsets)
            for row in range(end - first):
                held = np.unique(np.concatenate([keys[bounds[row]:bounds[row + 1]] for keys in levels]))
                waiting[int(labels[first + row])].append(held[held != 0])
                size += len(held)
            if size > FLUSH:
                yield counted()
                waiting, size = {0: [], 1: []}, 0
    if size:
        yield counted()


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and weights (log odds) of the entries that toxic texts surely
    hold more often.  ``sample`` has toxic (0 or 1) and text.

    Entries stay as long as chance alone would give at most ``FALSE_SHARE`` as
    many with so uneven a split, among all that occur in three texts or more.
    At most ``LEXICON_SIZE`` of the surest are kept.
    """
    counts = kept(sample.select("toxic", "text").mapInArrow(_count_entries, "entry long, toxic long, other long")
                  .groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum("other").alias("n")).where("t + n >= 3"))
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    tried = counts.count()
    share = texts[1] / (texts[1] + texts[0])
    surprise = f"""t * ln(t / (t + n) / {share!r}D)
                   + IF(n = 0, 0D, n * ln(n / (t + n) / {1 - share!r}D))"""
    rows = (counts.where("t > 0").selectExpr(
        "entry", f"ln((t + 0.5D) / {texts[1] + 1} / ((n + 0.5D) / {texts[0] + 1})) AS weight", f"{surprise} AS surprise")
        .where("weight > 2").orderBy(F.desc("surprise"), "entry").limit(LEXICON_SIZE).toPandas())
    expected = tried * np.exp(-rows["surprise"].to_numpy(float))
    sure = np.flatnonzero(expected <= FALSE_SHARE * np.arange(1, len(rows) + 1))
    rows = rows[:sure[-1] + 1] if len(sure) else rows[:0]
    keys = rows["entry"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["weight"].to_numpy(float)[order]


@dataclass
class ToxicityModel:
    """A learned lexicon, trees and calibration; without trees every text scores ``share``."""

    share: float
    lexicon: tuple[np.ndarray, np.ndarray] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def margins(self, rows: DataFrame) -> DataFrame:
        """``rows`` with array ``features`` replaced by the trees' ``margin``."""
        found = self.trees.transform(rows.withColumn("features", array_to_vector("features")))
        return found.withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")


def labelled_texts(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, toxic) of at most ``per_class`` different texts of each class,
    taken by a hash of their id; equal texts count once, as toxic if any is."""
    marked = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    texts = (documents.select("doc_id", F.xxhash64("text", F.length("text")).alias("digest")).join(marked, "doc_id")
             .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    texts = kept(texts.select("doc_id", "toxic"))
    parts = [texts.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return parts[0].unionByName(parts[1])


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 20_000, trees: int = 15) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of each class.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are skipped.
    Without labelled documents of both classes there is nothing to tell apart,
    and every text gets the share of toxic labels (0 without labels) as score.
    """
    ship_package()
    chosen = kept(labelled_texts(documents, labels, per_class))
    counts = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    totals = {r.toxic: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(counts) < 2:
        return ToxicityModel(share)
    # ``chosen`` has two numbers for each of at most 2 * per_class rows.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = ToxicityModel(share, learn_lexicon(sample))
    # A sampled text stands for its class's share of all labels.
    weight = F.when(F.col("toxic") == 1, share / counts[1]).otherwise((1 - share) / counts[0]) * sum(counts.values())
    rows = kept(sample.select("doc_id", "toxic", "text")
                .mapInArrow(_feature_lists(model.lexicon), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, toxic int, features array<double>")
                .withColumn("weight", weight)).coalesce(4)
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    learner = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=trees, maxDepth=3, stepSize=0.3, seed=7)
    learned = rows.where(~aside)
    if learned.select("toxic").distinct().count() < 2 or rows.where(aside).select("toxic").distinct().count() < 2:
        aside, learned = F.lit(True), rows  # too few texts to set some aside
    model.trees = learner.fit(learned.withColumn("features", array_to_vector("features")))
    calibrator = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="weight", predictionCol="score")
    model.calibration = calibrator.fit(model.margins(rows.where(aside)).withColumn("toxic", F.col("toxic").cast("double")))
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability (0 to 1) that the text is toxic, of every
    row.  Null texts score as empty ones; repeated ids and texts are scored row by row."""
    ship_package()
    if model.trees is None:
        return documents.select("doc_id", F.lit(float(model.share)).alias("score"))
    rows = documents.select("doc_id", "text").mapInArrow(
        _feature_lists(model.lexicon), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, features array<double>")
    return model.calibration.transform(model.margins(rows)).select("doc_id", "score")
