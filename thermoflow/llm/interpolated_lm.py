"""Log-probabilities of texts under an interpolated bigram model.

The probability of a word after another mixes three estimates: how often the
pair, the word alone, and any word at all was seen.  The mixture's weights
depend on how often the first word was seen, in buckets, and are learned by
expectation-maximisation from texts that the counts behind them leave out.

Blocks of documents ask for the counts of their distinct words and pairs, so
no word is a hot key and no count is ever approximate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm import blocks
from thermoflow.llm.components import kept
from thermoflow.llm.textscan import WordHasher, blank_separated, lower_ascii, mix, no_overflow, text_slices, word_spans
from thermoflow.session import ship_package

BLOCK_BYTES = 16 << 20
END = np.uint64(0x2545F4914F6CDD1D)
BINS_PER_DOUBLING = 4
BUCKETS = 24
# Which texts a row belongs to: scored only, counted, or counted and left out
# while the weights are learned.
SCORED, COUNTED, TUNING = 0, 1, 2


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


class _Keys:
    """The distinct words and pairs of a block in the order of its questions."""

    def __init__(self, known: np.ndarray, number: np.ndarray, buckets: int):
        words = known[number]
        before = np.concatenate([[END], words[:-1]])  # a text starts after the end of the one before
        pairs, pair = np.unique(pair_keys(before, words), return_inverse=True)
        keys = np.concatenate([known, pairs])
        home = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((keys, home))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ordered, self.home, self.single = keys[order], home[order], order < len(known)
        self.word, self.pair = place[number], place[len(known) + pair]

    def tally(self, mine: np.ndarray) -> np.ndarray:
        """How often each key occurs among the chosen tokens."""
        size = len(self.ordered)
        return (np.bincount(self.word[mine], minlength=size) + np.bincount(self.pair[mine], minlength=size)).astype(np.uint32)

    def parts(self) -> list[tuple[int, int, int]]:
        """(bucket, from, to) of each bucket's keys."""
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(self.home)) + 1, [len(self.home)]]).tolist()
        return [(int(self.home[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def _scanner(buckets: int):
    """Task function: (doc_id, role, text) rows to blocks.  A text's tokens are
    its words and one end; the end also stands before its first word."""
    @no_overflow
    def scan(batches):
        hasher, table, task, ordinal = WordHasher(), blank_separated(), TaskContext.get().partitionId(), 0
        ids, roles, sizes, tokens, held = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            words, role, size = np.concatenate(tokens), np.concatenate(roles), np.concatenate(sizes)
            known, number = np.unique(words, return_inverse=True)
            rank, number = blocks.by_use(number, len(known))
            known = known[rank]
            keys = _Keys(known, number, buckets)
            who = np.repeat(role, size)
            counts = [keys.tally(who == r) for r in (COUNTED, TUNING)]
            # All keys of a bucket leave the same remainder, so the quotient names them.
            asks = [(home, blocks.pack(np.diff(keys.ordered[a:b] // np.uint64(buckets), prepend=np.uint64(0)), keys.single[a:b],
                                       *(c[a:b] for c in counts)))
                    for home, a, b in keys.parts()]
            sink = pa.BufferOutputStream()
            column = pa.RecordBatch.from_arrays([pa.concat_arrays(ids)], ["doc_id"])
            with pa.ipc.new_stream(sink, column.schema) as out:
                out.write_batch(column)
            layout = blocks.pack(role, size, known, np.frombuffer(sink.getvalue(), np.uint8), *blocks.short_codes(number))
            return blocks.rows_of(f"{task}-{ordinal}", buckets, layout, asks)

        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                data = lower_ascii(data)
                starts, ends, bounds = word_spans(data, offsets, table)
                tokens.append(np.insert(hasher(data, starts, ends), bounds[1:], END))
                sizes.append(np.diff(bounds) + 1)
                roles.append(batch.column(1).slice(first, end - first).to_numpy(zero_copy_only=False).astype(np.int8))
                ids.append(batch.column(0).slice(first, end - first))
                held += len(data) + end - first
                if held >= BLOCK_BYTES:
                    yield block()
                    ids, roles, sizes, tokens, held, ordinal = [], [], [], [], 0, ordinal + 1
        if ids:
            yield block()

    return scan


def _count(asks: list[bytes]) -> list[bytes]:
    """Total counts of each key over all blocks, returned in each block's order.
    The first reply of a bucket also carries its number of distinct words."""
    parts = [blocks.unpack(ask) for ask in asks]
    if not parts:
        return []
    asked = [np.cumsum(p[0], dtype=np.uint64) for p in parts]
    keys, where = np.unique(np.concatenate(asked), return_inverse=True)
    sums = [np.bincount(where, np.concatenate([p[i] for p in parts]), len(keys)).astype(np.int64) for i in (2, 3)]
    single = np.zeros(len(keys), bool)
    single[where] = np.concatenate([p[1] for p in parts])
    words, replies, at = int((sums[0] + sums[1] > 0)[single].sum()), [], 0
    for p in parts:
        mine = where[at:at + len(p[0])]
        replies.append(blocks.pack(np.array([0 if at else words], np.int64), sums[0][mine], sums[1][mine]))
        at += len(p[0])
    return replies


def _gather(table: pa.Table) -> pa.Table:
    """One row per block: what it adds to the corpus totals, and its texts and counts."""
    layout, replies = blocks.gathered(table)
    parts = [blocks.unpack(reply) for _, reply in replies]
    role, size = blocks.unpack(layout)[:2]
    counts = blocks.pack(*(np.concatenate([p[i] for p in parts]) for i in (1, 2)))
    return pa.table({"words": [int(sum(p[0][0] for p in parts))],
                     **{f"{name}_{r}": [int(x)] for r in (COUNTED, TUNING)
                        for name, x in (("texts", (role == r).sum()), ("tokens", size[role == r].sum()))},
                     "layout": pa.array([layout], pa.binary()), "counts": pa.array([counts], pa.binary())})


class _Block:
    """A block's documents with the counts of every token."""

    def __init__(self, layout: bytes, counts: bytes, buckets: int):
        self.role, self.size, known, ids, *codes = blocks.unpack(layout)
        self.ids = pa.ipc.open_stream(pa.py_buffer(ids)).read_all().column(0).combine_chunks()
        self.keys = _Keys(known, blocks.long_numbers(*codes), buckets)
        self.rest, self.tuning = blocks.unpack(counts)
        self.starts = np.cumsum(self.size) - self.size

    def estimates(self, counts: np.ndarray, tokens: int, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bucket, pair estimate, word estimate) of every token under ``counts``;
        a text's first token follows the end, seen once for each text."""
        word = counts[self.keys.word]
        before = np.concatenate([[0], word[:-1]])
        before[self.starts] = texts
        bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)
        return np.minimum(bucket, BUCKETS - 1), counts[self.keys.pair] / np.maximum(before, 1), word / max(1, tokens)


def _bins(values: np.ndarray) -> np.ndarray:
    """Fine logarithmic bins; -1 for zero."""
    return np.where(values > 0, np.round(-np.log2(np.maximum(values, 1e-30)) * BINS_PER_DOUBLING), -1).astype(np.int64)


def learn_weights(cells: np.ndarray, weight: np.ndarray, words: int, steps: int = 200) -> np.ndarray:
    """Mixture weights (bucket x pair, word, any) by expectation-maximisation
    over cells of (bucket, pair bin, word bin).  A bucket without events takes the
    weights of the nearest one with some; contexts never seen keep their own."""
    value = np.where(cells[:, 1:] < 0, 0.0, 2.0 ** (-cells[:, 1:] / BINS_PER_DOUBLING))
    each = np.column_stack([value, np.full(len(cells), 1 / (words + 1))])
    shares = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    for _ in range(steps):
        part = shares[cells[:, 0]] * each
        part *= (weight / part.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(cells[:, 0], p, BUCKETS) for p in part.T])
        # A little of the start value keeps every event possible.
        new = (sums + [0.3e-3, 0.6e-3, 0.1]) / (sums.sum(axis=1, keepdims=True) + 0.1009)
        done = np.abs(new - shares).max() < 1e-7
        shares = new
        if done:
            break
    seen = np.setdiff1d(cells[:, 0], [0])
    if len(seen):
        for bucket in np.setdiff1d(np.arange(1, BUCKETS), seen):
            shares[bucket] = shares[seen[np.abs(seen - bucket).argmin()]]
    return shares


def score(documents: DataFrame, training, tuning) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``training`` is a condition for documents to count, ``tuning`` one for the
    training documents whose counts are held out while the weights are learned
    (they count in the final model).  Words are lower-cased (A-Z) and separated
    by blanks; every text ends with one more token, so null and empty texts have
    one.  Scores are log10 probabilities of the whole text, ``base_score`` that
    of single words with one added to every count.
    """
    ship_package()
    role = F.when(~F.coalesce(training, F.lit(False)), SCORED).when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(COUNTED)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    buckets = blocks.bucket_count(documents)
    asked = documents.select("doc_id", role.alias("role"), "text").mapInArrow(_scanner(buckets), blocks.SCHEMA)
    fields = [f"{name}_{r}" for r in (COUNTED, TUNING) for name in ("texts", "tokens")]
    counted = kept(blocks.answered(asked, _count).groupBy("block").applyInArrow(
        _gather, f"words long, {', '.join(f'{f} long' for f in fields)}, layout binary, counts binary"))
    total = {k: v or 0 for k, v in counted.agg(*(F.sum(c).alias(c) for c in ("words", *fields))).first().asDict().items()}
    words = total["words"]

    def each(work):
        @no_overflow
        def run(batches):
            for batch in batches:
                for layout, counts in zip(batch.column(0), batch.column(1)):
                    yield work(_Block(layout.as_py(), counts.as_py(), buckets))

        return run

    def events(block: _Block) -> pa.RecordBatch:
        bucket, pair, word = block.estimates(block.rest, total[f"tokens_{COUNTED}"], total[f"texts_{COUNTED}"])
        mine = np.repeat(block.role, block.size) == TUNING
        cells, n = np.unique(np.column_stack([bucket, _bins(pair), _bins(word)])[mine], axis=0, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in cells.reshape(-1, 3).T), pa.array(n, pa.int64())],
                                          ["bucket", "pair", "word", "n"])

    # At most BUCKETS x bins x bins rows, however large the corpus.
    packed = counted.select("layout", "counts")
    seen = (packed.mapInArrow(each(events), "bucket int, pair int, word int, n long")
            .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    shares = learn_weights(seen[["bucket", "pair", "word"]].to_numpy(np.int64), seen["n"].to_numpy(float), words)
    tokens, texts = (sum(total[f"{name}_{r}"] for r in (COUNTED, TUNING)) for name in ("tokens", "texts"))

    def scores(block: _Block) -> pa.RecordBatch:
        counts = block.rest + block.tuning
        bucket, pair, word = block.estimates(counts, tokens, texts)
        mixed = shares[bucket, 0] * pair + shares[bucket, 1] * word + shares[bucket, 2] / (words + 1)
        mine = counts[block.keys.word]
        columns = [np.add.reduceat(x, block.starts) for x in
                   ((mine > 0).astype(np.int64), np.log10((mine + 1) / (tokens + words + 1)), np.log10(mixed))]
        return pa.RecordBatch.from_arrays(
            [block.ids, pa.array(block.size, pa.int64()), pa.array(columns[0]),
             pa.array(np.full(len(block.size), tokens, np.int64)), *map(pa.array, columns[1:])],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return packed.mapInArrow(each(scores), f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
                                           "base_score double, score double")
