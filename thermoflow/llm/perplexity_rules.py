"""Text quality rules with a perplexity band for each language.

Plain counts reject texts that are too short or repeat themselves.  The rest
must read like their language: Spark counts the n-grams of each language's
texts, modified Kneser-Ney models are built from the counts part by part, and
texts whose perplexity lies outside the language's band are rejected, the too
predictable ones as well as the too strange.  Texts full of symbols are judged
but not learned from, or junk would make itself probable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.llm.textscan import (WordHasher, blank_separated, no_overflow, owners, shingles,
                                     text_slices, word_spans)
from thermoflow.session import ship_package

SYMBOLS = b"#*$%&|<>"
# What tasks hold of the models at once: so many languages and n-grams, of 8 bytes each.
LANGUAGES_AT_ONCE = 256
GRAMS_AT_ONCE = 1 << 23
ORDER = 4
SIGN_BITS = 8
BLANK = 0x20
UNIT = 1e-6  # of log-probabilities kept as whole numbers, whose sums do not depend on their order
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def sign_table() -> np.ndarray:
    """The sign of each byte: itself, but the blanks between words are one sign."""
    table = np.arange(256, dtype=np.uint32)
    table[~blank_separated()] = BLANK
    return table


def base_counts(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, table: np.ndarray) -> np.ndarray:
    """One row of ``BASE`` per document of a slice."""
    n = len(offsets) - 1
    per_document = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    starts, ends, bounds = word_spans(data, offsets, table)
    words, owner = hasher(data, starts, ends), owners(bounds, len(starts))
    within = table[data]

    # Lines with a word that equal an earlier line of their document.
    is_break = data == 10
    line_starts, line_ends, line_bounds = word_spans(data, offsets, np.arange(256) != 10)
    filled = np.diff(np.concatenate([[0], np.cumsum(within & ~is_break)])[np.column_stack([line_starts, line_ends])])[:, 0] > 0
    line_owner = owners(line_bounds, len(line_starts))[filled]
    lines = hasher(data, line_starts[filled], line_ends[filled])

    def seen(values: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by document and value, and where a value equals the one before."""
        order = np.lexsort((values, who))
        same = np.zeros(len(order), bool)
        same[1:] = (values[order][1:] == values[order][:-1]) & (who[order][1:] == who[order][:-1])
        return order, same

    order, same = seen(lines, line_owner)
    n_dup_lines = np.bincount(line_owner[order][same], minlength=n)

    # Words inside three-word windows that occur twice or more.
    runs = shingles(words, 3)
    whole = np.flatnonzero(owner[:len(runs)] == owner[2:][:len(runs)])
    order, same = seen(runs[whole], owner[whole])
    twice = same.copy()
    twice[:-1] |= same[1:]
    covered = np.zeros(len(words) + 3, bool)
    at = whole[order][twice]
    covered[at] = covered[at + 1] = covered[at + 2] = True
    return np.column_stack([
        np.diff(bounds), per_document(within & ((data & 0xC0) != 0x80)),
        per_document(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))), n_dup_lines,
        np.bincount(owner[covered[:len(words)]], minlength=n)])


def failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def plain(counts: np.ndarray) -> np.ndarray:
    """At most one of ``SYMBOLS`` for every ten words."""
    return 10 * counts[:, 2] <= counts[:, 0]


def grams(data: np.ndarray, offsets: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram key at each place, places before each document); a document's
    n-grams stay inside it, and runs of blanks count as one."""
    marks = signs[data]
    keep = np.ones(len(marks), bool)
    keep[1:] = (marks[1:] != BLANK) | (marks[:-1] != BLANK)
    keep[offsets[:-1][offsets[:-1] < len(marks)]] = True
    marks, edges = marks[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
    count = max(0, len(marks) - ORDER + 1)
    keys = np.zeros(count, np.uint32)
    for i in range(ORDER):
        keys = keys << np.uint32(SIGN_BITS) | marks[i:i + count]
    starts, sizes = edges[:-1], np.maximum(np.diff(edges) - ORDER + 1, 0)
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return keys[places], np.concatenate([[0], np.cumsum(sizes)])


def grouped(names: list, keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[object, list[int], np.ndarray]]:
    """(name, its documents, their n-grams in turn) for each name but None."""
    members: dict[object, list[int]] = {}
    for i, name in enumerate(names):
        if name is not None:
            members.setdefault(name, []).append(i)
    for name, mine in members.items():
        yield name, mine, np.concatenate([keys[bounds[i]:bounds[i + 1]] for i in mine])


def count_grams(documents: DataFrame) -> DataFrame:
    """(lang, gram, n, n_plain) over the texts that pass the plain rules: how often an
    n-gram occurs in all of them and in the ``plain`` ones."""
    @no_overflow
    def count(batches):
        hasher, table, signs, found, size = WordHasher(), blank_separated(), sign_table(), {}, 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(1)):
                counts = base_counts(data, offsets, hasher, table)
                groups = [None if bad else (name, few) for name, bad, few in
                          zip(names[first:end], failed(counts).tolist(), plain(counts).tolist())]
                for name, _, keys in grouped(groups, *grams(data, offsets, signs)):
                    found.setdefault(name, []).append(keys)
                    size += len(keys)
                if size > GRAMS_AT_ONCE:
                    yield from flushed(found)
                    found, size = {}, 0
        yield from flushed(found)

    def flushed(found):
        for (name, is_plain), parts in found.items():
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.string()).take(pa.array(np.zeros(len(keys), np.int32))),
                 pa.array(keys.astype(np.int64)), pa.array(n), pa.array(n * is_plain)], ["lang", "gram", "n", "n_plain"])

    return (documents.mapInArrow(count, "lang string, gram long, n long, n_plain long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("n_plain").alias("n_plain")))


def kneser_ney(keys: np.ndarray, counts: np.ndarray, singles: tuple[np.ndarray, np.ndarray] | None = None) -> list[tuple]:
    """Modified Kneser-Ney model: for each order from 1, sorted n-gram keys with
    their discounted probability, and sorted contexts with the weight each leaves
    to the order below.  ``singles`` gives the signs and counts of order 1 where
    ``keys`` are only a part of the language's n-grams."""
    levels = [(keys, counts)]
    for _ in range(ORDER - 1):  # below the top, an n-gram counts the signs seen before it
        bits = SIGN_BITS * (ORDER - len(levels))
        levels.append(np.unique(levels[-1][0] & ((1 << bits) - 1), return_counts=True))
    if singles is not None:
        levels[-1] = singles
    model = []
    for keys, counts in reversed(levels):
        few = [max(1, int((counts == i).sum())) for i in (1, 2, 3, 4)]
        y = few[0] / (few[0] + 2 * few[1])
        discount = np.clip([0] + [i - (i + 1) * y * few[i] / few[i - 1] for i in (1, 2, 3)], 0.05, [1, 0.95, 1.9, 2.9])
        cut = np.where(counts > 0, discount[np.minimum(counts, 3)], 0)
        contexts, where = np.unique(keys >> SIGN_BITS, return_inverse=True)
        total = np.bincount(where, counts)
        model.append((keys, (counts - cut) / total[where], contexts, np.bincount(where, cut) / total))
    return model


def log_probabilities(model, keys: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last sign of each n-gram after the others."""
    chance = np.full(len(keys), 2.0 ** -SIGN_BITS)
    for order, (known, direct, contexts, left) in enumerate(model, 1):
        part = keys & ((1 << (SIGN_BITS * order)) - 1)

        def look_up(table, values, wanted, missing):
            if len(table) == 0:
                return np.full(len(wanted), missing)
            at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            return np.where(table[at] == wanted, values[at], missing)

        chance = look_up(known, direct, part, 0.0) + look_up(contexts, left, part >> SIGN_BITS, 1.0) * chance
    return np.log(chance)


def language_models(counts: DataFrame) -> DataFrame:
    """(lang, part, size, grams, surprises): every n-gram of ``counts`` with its
    negative log-probability, as arrays.

    A part holds the n-grams with the same sign before the last.  All longer
    contexts and shorter n-grams that its probabilities need lie in it too, so
    parts are built on their own and discounts are estimated for each; only the
    counts of single signs come from the whole language.  A model is learned from
    the plain texts, or from all where these are the smaller part, as with code.
    """
    sources = counts.groupBy("lang").agg((2 * F.sum("n_plain") < F.sum("n")).alias("from_all"))
    learned = kept(counts.join(F.broadcast(sources), "lang")
                   .select("lang", F.expr("gram DIV 256 % 256").alias("part"), "gram",
                           F.when(F.col("from_all"), F.col("n")).otherwise(F.col("n_plain")).alias("n")))
    singles: dict[str, list[tuple[int, int]]] = {}
    for r in (learned.where("n > 0").select("lang", "part", F.expr("gram % 256").alias("sign")).distinct()
              .groupBy("lang", "sign").count().orderBy("lang", "sign").collect()):
        singles.setdefault(r[0], []).append((r[1], r[2]))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        keys, n = (rows.column(c).to_numpy() for c in ("gram", "n"))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        with np.errstate(divide="ignore", invalid="ignore"):
            model = kneser_ney(keys[n > 0], n[n > 0], tuple(np.array(singles[key[0].as_py()]).T))
            surprises = np.rint(-log_probabilities(model, keys) / UNIT)
        return pa.table({"lang": [key[0].as_py()], "part": [key[1].as_py()], "size": [len(keys)],
                         "grams": [keys.astype("u4").tobytes()], "surprises": [surprises.astype("i4").tobytes()]})

    return learned.groupBy("lang", "part").applyInArrow(build, "lang string, part long, size long, grams binary, surprises binary")


def model_groups(models: DataFrame) -> list[list[tuple[str, int]]]:
    """The (lang, part) of ``models`` in groups that a task can hold."""
    groups, languages, size = [[]], set(), 0
    for r in sorted(models.select("lang", "part", "size").collect()):
        full = r.lang not in languages and len(languages) == LANGUAGES_AT_ONCE
        if groups[-1] and (full or size + r.size > GRAMS_AT_ONCE):
            groups.append([])
            languages, size = set(), 0
        groups[-1].append((r.lang, r.part))
        languages.add(r.lang)
        size += r.size
    return groups


def look_up_tables(models: DataFrame, group: list[tuple[str, int]]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their surprises for each language of a group."""
    if not group:
        return {}
    place, ends = F.struct("lang", "part"), [F.struct(F.lit(lang), F.lit(part).cast("long")) for lang, part in (group[0], group[-1])]
    parts: dict[str, list] = {}
    for r in models.where(place.between(*ends)).select("lang", "grams", "surprises").collect():
        parts.setdefault(r.lang, []).append((np.frombuffer(r.grams, "u4"), np.frombuffer(r.surprises, "i4")))
    tables = {}
    for lang, found in parts.items():
        keys, surprises = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(keys)
        tables[lang] = keys[order], surprises[order]
    return tables


def surprise_sums(names: list, keys: np.ndarray, bounds: np.ndarray, tables: dict) -> np.ndarray:
    """Sum over each document's n-grams that ``tables`` hold for its language."""
    sums, sizes = np.zeros(len(names), np.int64), np.diff(bounds)
    for name, mine, found in grouped([name if name in tables else None for name in names], keys, bounds):
        known, surprises = tables[name]
        distinct, where = np.unique(found, return_inverse=True)
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        each = np.where(known[at] == distinct, surprises[at], 0)[where]
        sums[mine] = np.bincount(np.repeat(np.arange(len(mine)), sizes[mine]), each, len(mine))
    return sums


def judge(documents: DataFrame, below: float = 12.0, above: float = 10.0,
          least_below: float = 0.05, least_above: float = 0.7) -> DataFrame:
    """One row per document: doc_id, the ``BASE`` counts, base_failed, perplexity, kept.

    A language's band reaches from ``below`` to ``above`` median absolute
    deviations (at least ``least_below`` and ``least_above``) around its median
    log-perplexity.  ``least_above`` leaves room for good texts with names, numbers
    and passages in other languages.  Null texts have no words and fail; documents
    without a language form one of their own.
    """
    ship_package()
    texts = documents.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    models = kept(language_models(kept(count_grams(texts.select("lang", "text")))))
    scored = _perplexities(texts, models)
    middle = scored.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    bands = (scored.join(middle, "lang")
             .groupBy("lang", "middle").agg(F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10_000).alias("spread"))
             .select("lang", (F.col("middle") - F.greatest(F.col("spread") * below, F.lit(least_below))).alias("low"),
                     (F.col("middle") + F.greatest(F.col("spread") * above, F.lit(least_above))).alias("high")))
    return (scored.join(bands, "lang", "left")
            .select("doc_id", *BASE, "base_failed", F.exp("log_perplexity").alias("perplexity"),
                    F.coalesce(~F.col("base_failed") & F.col("log_perplexity").between(F.col("low"), F.col("high")),
                               F.lit(False)).alias("kept")))


def _perplexities(texts: DataFrame, models: DataFrame) -> DataFrame:
    """doc_id, lang, the ``BASE`` counts, base_failed and log_perplexity of (doc_id, lang, text).

    The first group of models is looked up along with the plain rules.  Each further
    one adds its n-grams' share to the texts of its languages, found by their digests.
    """
    first, *others = model_groups(models)
    texts = texts.withColumn("digest", F.md5("text") if others else F.lit(None).cast("string"))

    def looked_up(group, scan):
        tables = texts.sparkSession.sparkContext.broadcast(look_up_tables(models, group))
        found = kept(scan(tables))
        tables.unpersist()
        return found

    scored = looked_up(first, lambda tables: _judged(texts, tables))
    if others:
        shares = None
        for group in others:
            inside = texts.where(F.col("lang").isin(sorted({lang for lang, _ in group})))
            share = looked_up(group, lambda tables: _shares(inside, tables).dropDuplicates(["lang", "digest"]))
            shares = share if shares is None else shares.unionByName(share)
        shares = shares.groupBy("lang", "digest").agg(F.sum("share").alias("share"))
        scored = kept(scored.join(shares, ["lang", "digest"], "left")
                      .withColumn("surprise", F.col("surprise") + F.coalesce("share", F.lit(0))))
    return scored.select("doc_id", "lang", *BASE, "base_failed",
                         F.when(~F.col("base_failed") & (F.col("n_grams") > 0), F.col("surprise") * UNIT / F.col("n_grams"))
                         .alias("log_perplexity"))


def _judged(texts: DataFrame, tables) -> DataFrame:
    """Plain rules, number of n-grams and the sum of their surprises for each text."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    @no_overflow
    def scan(batches):
        hasher, table, signs = WordHasher(), blank_separated(), sign_table()
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for first, end, data, offsets in text_slices(batch.column("text")):
                counts = base_counts(data, offsets, hasher, table)
                bad = failed(counts)
                keys, bounds = grams(data, offsets, signs)
                sums = surprise_sums([None if b else name for name, b in zip(names[first:end], bad.tolist())], keys, bounds, tables.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, end - first) for c in ("doc_id", "lang", "digest")),
                     *(pa.array(c, pa.int64()) for c in counts.T), pa.array(bad), pa.array(np.diff(bounds)), pa.array(sums)],
                    ["doc_id", "lang", "digest", *BASE, "base_failed", "n_grams", "surprise"])

    return texts.mapInArrow(scan, f"doc_id {id_type}, lang string, digest string, {', '.join(f'{c} long' for c in BASE)}, "
                                  "base_failed boolean, n_grams long, surprise long")


def _shares(texts: DataFrame, tables) -> DataFrame:
    """(lang, digest, share): the sum of surprises that ``tables`` add to each text."""
    def scan(batches):
        signs = sign_table()
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(2)):
                sums = surprise_sums(names[first:end], *grams(data, offsets, signs), tables.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, end - first) for i in (0, 1)), pa.array(sums)], ["lang", "digest", "share"])

    return texts.select("lang", "digest", "text").mapInArrow(scan, "lang string, digest string, share long")
