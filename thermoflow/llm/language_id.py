"""Languages of a text as a mixture.

Every word is likely to some degree in each language, by the letter n-grams
that the language's documents taught.  Expectation-maximisation finds the
proportions of languages that explain a document's words best.  A language
stays in the document's set only if it raises the likelihood by more than a
penalty for one more proportion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.textscan import letters_and_digits, lower_ascii, mix, no_overflow, owners, text_slices, word_spans
from thermoflow.session import ship_package

CELLS = 1 << 16
MOST_LANGUAGES = 1000
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    table = letters_and_digits()
    table[48:58] = False
    return table


def gram_cells(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cell of each trigram, trigrams before each word).  Words are padded with
    a blank on both sides, and Latin-1 capitals count as small letters."""
    sizes = ends - starts
    padded = np.zeros(int(sizes.sum()) + 2 * len(sizes), np.uint8)
    first = np.cumsum(sizes + 2) - sizes - 1  # place of each word's first byte
    source = np.repeat(starts - first, sizes)
    place = np.flatnonzero(np.repeat(np.tile([False, True, False], len(sizes)),
                                     np.column_stack([np.ones_like(sizes), sizes, np.ones_like(sizes)]).reshape(-1)))
    padded[place] = data[place + source]
    capital = (padded[1:] >= 0x80) & (padded[1:] <= 0x9E) & (padded[:-1] == 0xC3)
    padded[1:][capital] += 0x20
    codes = padded.astype(np.uint64)
    grams = mix(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) & np.uint64(CELLS - 1)
    inside = np.ones(len(padded), bool)
    last = first + sizes  # a word of n bytes has n trigrams, which start at its leading blank
    inside[last] = False
    inside[last - 1] = False
    return grams[inside[:-2]].astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def learn(documents: DataFrame) -> DataFrame:
    """(lang, cell, n): trigram counts of every language in ``documents``
    (text, lang).  Rows without a text or language teach nothing."""
    ship_package()

    @no_overflow
    def count(batches):
        table, totals = letter_table(), {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, end, data, offsets in text_slices(batch.column(0)):
                data = lower_ascii(data)
                starts, ends, bounds = word_spans(data, offsets, table)
                if not len(starts):
                    continue
                cells, before = gram_cells(data, starts, ends)
                edges = before[bounds]
                for i, name in enumerate(names[first:end]):
                    if edges[i] < edges[i + 1]:
                        if name not in totals:
                            totals[name] = np.zeros(CELLS, np.int64)
                        np.add.at(totals[name], cells[edges[i]:edges[i + 1]], 1)
            if len(totals) > 64:
                yield from flushed(totals)
                totals = {}
        yield from flushed(totals)

    def flushed(totals):
        for name, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells), pa.string()), pa.array(cells, pa.int32()),
                                              pa.array(counts[cells])], ["lang", "cell", "n"])

    return (documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
            .mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")))


def log_likelihoods(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each cell in each; the table holds
    at most ``CELLS`` rows a language."""
    names = sorted(r.lang for r in counts.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages; check the lang column")
    table = np.full((CELLS, len(names)), 0.5)
    rows = counts.toPandas()
    table[rows["cell"].to_numpy(), np.searchsorted(names, rows["lang"].to_numpy().astype(str))] += rows["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0))


def mixtures(likely: np.ndarray, bounds: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per document and log-likelihood, by expectation-maximisation
    over the likelihoods (words x languages) of each document's words."""
    n, count = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
    owner = owners(bounds, len(likely))
    shares = np.full((n, likely.shape[1]), 1 / likely.shape[1])

    def sums(rows: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)])[bounds], axis=0)

    for _ in range(steps):
        each = likely * shares[owner]
        each /= each.sum(axis=1, keepdims=True)
        shares = np.maximum(sums(each) / count[:, None], 1e-12)
    return shares, sums(np.log((likely * shares[owner]).sum(axis=1, keepdims=True)))[:, 0]


def identify(documents: DataFrame, counts: DataFrame, penalty: float = 3.0, steps: int = 12) -> DataFrame:
    """One row per document: doc_id, lang, score, languages.

    Languages join a document's set in order of their share for as long as the
    penalised likelihood rises.  ``languages`` lists the set with its proportions,
    largest first; ``lang`` is the first and ``score`` its proportion.  Texts
    that are null or have no letter, and all texts if nothing was learned, are
    ``und`` with score 0.  Equal proportions go to the language first in order.
    """
    ship_package()
    names, table = log_likelihoods(counts)
    shared = documents.sparkSession.sparkContext.broadcast(table)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @no_overflow
    def scan(batches):
        letters, size = letter_table(), max(1 << 14, (1 << 21) // max(4, len(names)))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2), size):
                data = lower_ascii(data)
                starts, ends, bounds = word_spans(data, offsets, letters)
                lettered = np.array(batch.column(1).slice(first, end - first).to_pylist(), bool)
                found = [None] * (end - first)
                if len(starts) and names:
                    cells, before = gram_cells(data, starts, ends)
                    words = np.add.reduceat(shared.value[cells], before[:-1], axis=0)
                    words = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -30))
                    shares, _ = mixtures(words, bounds, steps)
                    order = np.argsort(-shares, axis=1, kind="stable")
                    owner, count, best = owners(bounds, len(words)), np.diff(bounds), np.full(end - first, -np.inf)
                    rising = np.flatnonzero(lettered & (count > 0))
                    for k in range(1, len(names) + 1):
                        if not len(rising):
                            break
                        held = np.flatnonzero(np.isin(owner, rising))
                        inside = np.concatenate([[0], np.cumsum(count[rising])])
                        shares, fit = mixtures(words[held[:, None], order[owner[held], :k]], inside, steps if k > 1 else 1)
                        fit -= penalty * k * np.log(np.maximum(count[rising], 2)) / 2
                        for at in np.flatnonzero(fit > best[rising]):
                            i = rising[at]
                            best[i], found[i] = fit[at], sorted(zip((-shares[at]).tolist(), order[i, :k].tolist()))
                        rising = rising[fit >= best[rising]]
                sets = [[{"lang": names[j], "share": min(1.0, -s)} for s, j in x] if x else [] for x in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sets, kind)],
                                                 ["doc_id", "languages"])

    return (documents.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"), "text")
            .mapInArrow(scan, f"doc_id {id_type}, languages array<struct<lang:string,share:double>>")
            .selectExpr("doc_id", f"coalesce(get(languages, 0).lang, '{UNKNOWN}') AS lang",
                        "coalesce(get(languages, 0).share, 0D) AS score", "languages"))
