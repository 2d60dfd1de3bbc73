"""Text quality by pairwise ranking.

Every pair of a preferred and a rejected labelled document teaches a linear score,
by the exponential loss of its difference.  The mean of that loss over all pairs is
the product of a mean over the preferred and one over the rejected documents, so a
learning step is one pass over the documents.  The score at the quantile that
separates the rejected share becomes the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.llm.textscan import (WordHasher, blank_separated, lower_ascii, no_overflow, owners,
                                     shingles, text_slices, word_spans)
from thermoflow.session import ship_package

SYMBOLS = b"#*$%&|<>"
THRESHOLD = 0.7


def _share(part: np.ndarray, whole: np.ndarray) -> list[np.ndarray]:
    """A share, with its logarithm so that small parts of long texts show."""
    share = part / np.maximum(whole, 1)
    return [share, np.log1p(1000 * share)]


def features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, table: np.ndarray) -> np.ndarray:
    """One row of features per document of a slice."""
    n = len(offsets) - 1

    def per_document(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    size = np.diff(offsets)
    lower = lower_ascii(data)
    starts, ends, bounds = word_spans(data, offsets, table)
    words = hasher(lower, starts, ends)
    owner, count = owners(bounds, len(words)), np.diff(bounds)
    upper = (data >= 65) & (data <= 90)
    letters = ((lower >= 97) & (lower <= 122)) | (data >= 128)
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    def repeated(width: int) -> np.ndarray:
        """Share of runs of ``width`` words already seen in the document."""
        runs = shingles(words, width)
        who = owner[:len(runs)]
        inside = who == owner[width - 1:][:len(runs)]
        runs, who = runs[inside], who[inside]
        order = np.lexsort((runs, who))
        again = np.zeros(len(runs), bool)
        again[1:] = (runs[order][1:] == runs[order][:-1]) & (who[order][1:] == who[order][:-1])
        return np.bincount(who[order][again], minlength=n)

    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    columns = [
        *_share(per_document(upper), per_document(letters)),
        *_share(per_document(symbol), size),
        *_share(per_document(data == 33), size),
        *_share(per_document((data >= 48) & (data <= 57)), size),
        *_share(per_document(data == 10), size),
        *_share(np.bincount(owner[same], minlength=n), count),
        *_share(repeated(1), count),
        *_share(repeated(3), count),
        per_document(letters) / np.maximum(count, 1),
        np.log1p(count),
        np.log1p(size),
        (count == 0).astype(float),
    ]
    return np.column_stack(columns)


N_FEATURES = 20


def _scanner(finish):
    """Task function: id, label and text rows to what ``finish`` makes of the features."""
    @no_overflow
    def scan(batches):
        hasher, table = WordHasher(), blank_separated()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                found = finish(features(data, offsets, hasher, table))
                keep = [batch.column(i).slice(first, end - first) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(keep + [found], [*batch.schema.names[:-1], "found"])

    return scan


def _as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                    pa.array(rows.reshape(-1)))


class PairwiseRanker:
    """Linear score learned from preference pairs; ``scores`` maps features to
    0..1 with ``THRESHOLD`` at the separating quantile."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, np.zeros(len(mean))
        self.threshold, self.spread = 0.0, 1.0

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        raw = (self.standard(rows) @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


class Undecided:
    """Scores of a ranking that had nothing to learn from: every text is just accepted."""

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), THRESHOLD)


def _sums(rows: DataFrame, standard=lambda table: table, weights: np.ndarray | None = None) -> np.ndarray:
    """For the bad and the good rows, the sum of (1, x) times its transpose, where x are
    the standard features.  With ``weights`` a good row counts exp(-score), a bad one exp(score)."""
    def add(batches):
        totals = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
        for batch in batches:
            quality = batch.column(0).to_numpy(zero_copy_only=False)
            table = standard(batch.column(1).flatten().to_numpy().reshape(-1, N_FEATURES))
            sign = np.where(quality == 1, -1, 1)
            factor = np.ones(len(table)) if weights is None else np.exp(np.clip(sign * (table @ weights), -300, 300))
            table = np.column_stack([np.ones(len(table)), table])
            for i in (0, 1):
                mine = quality == i
                totals[i] += (table[mine] * factor[mine, None]).T @ table[mine]
        yield pa.RecordBatch.from_arrays([_as_lists(totals.reshape(1, -1))], ["sums"])

    parts = rows.mapInArrow(add, "sums array<double>").collect()  # one small row of each task
    return np.sum([r.sums for r in parts], axis=0).reshape(2, N_FEATURES + 1, N_FEATURES + 1) if parts else np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))


def _between(rows: DataFrame, ranker: PairwiseRanker, below: int, total: int) -> float:
    """The middle between the ``below`` least raw scores and the others.  Rough
    quantiles bound the few scores among which the two at the border are looked up."""
    def raw(batches):
        for batch in batches:
            table = batch.column(1).flatten().to_numpy().reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(ranker.standard(table) @ ranker.weights)], ["raw"])

    found = rows.mapInArrow(raw, "raw double")
    shares = [max(0.0, (below - 1) / total - 2e-4), min(1.0, (below + 1) / total + 2e-4)]
    low, high = found.agg(F.percentile_approx("raw", shares, 10_000)).first()[0]
    at = found.where(F.col("raw") < low).count()
    border = []
    for value, count in sorted(found.where(F.col("raw").between(low, high)).groupBy("raw").count().collect()):
        border += [value for rank in (below - 1, below) if at <= rank < at + count]
        at += count
    return float(np.mean(border))


def fit(documents: DataFrame, labels: DataFrame, ridge: float = 1e-3, steps: int = 30) -> PairwiseRanker | Undecided:
    """Learn from all labelled documents.  ``labels`` has doc_id and quality (1 good,
    0 bad); rows with nulls are skipped.  Unless labelled documents of both classes are
    found there are no pairs to learn from, and every text is accepted."""
    ship_package()
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").selectExpr("doc_id", "CAST(quality AS INT) AS quality").distinct()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    # Features meet the labels, so that no text is shuffled.
    rows = kept(documents.select("doc_id", "text").mapInArrow(_scanner(_as_lists), f"doc_id {id_type}, found array<double>")
                .join(marked, "doc_id").select("quality", "found"))
    plain = _sums(rows)
    bad, good = plain[:, 0, 0]
    if not bad or not good:
        return Undecided()
    both = plain.sum(axis=0) / (bad + good)
    mean = both[0, 1:]
    ranker = PairwiseRanker(mean, np.sqrt(np.maximum(np.diag(both)[1:] - mean ** 2, 0)) + 1e-9)
    for _ in range(steps):  # Newton steps on the mean loss of all pairs
        sums = _sums(rows, ranker.standard, ranker.weights)
        loss = sums[0, 0, 0] / bad * sums[1, 0, 0] / good
        sums /= sums[:, :1, :1]
        centres = sums[:, 0, 1:]
        gap = centres[0] - centres[1]
        bend = sum(sums[i, 1:, 1:] - np.outer(centres[i], centres[i]) for i in (0, 1)) + np.outer(gap, gap)
        move = np.linalg.solve(loss * bend + ridge * np.eye(N_FEATURES), loss * gap + ridge * ranker.weights)
        ranker.weights = ranker.weights - move
        if np.abs(move).max() < 1e-4:
            break
    ranker.threshold = _between(rows, ranker, int(bad), int(bad + good))
    centres = _sums(rows, ranker.standard)
    centres = centres[:, 0, 1:] / centres[:, :1, 0]
    ranker.spread = max(1e-9, abs((centres[1] - centres[0]) @ ranker.weights)) / 8
    return ranker


def score(documents: DataFrame, ranker: PairwiseRanker | Undecided) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null texts score as empty."""
    ship_package()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text")
            .mapInArrow(_scanner(lambda rows: pa.array(ranker.scores(rows))), f"doc_id {id_type}, found double")
            .withColumnRenamed("found", "score"))


def keep_good(documents: DataFrame, ranker: PairwiseRanker | Undecided) -> DataFrame:
    """The rows of ``documents`` that score at least ``THRESHOLD``, with all their columns."""
    ship_package()
    at = documents.columns.index("text")

    @no_overflow
    def keep(batches):
        hasher, table = WordHasher(), blank_separated()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(at)):
                good = ranker.scores(features(data, offsets, hasher, table)) >= THRESHOLD
                yield batch.slice(first, end - first).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)
