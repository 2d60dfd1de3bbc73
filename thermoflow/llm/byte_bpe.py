"""Byte-level BPE over a corpus: each distinct word is encoded once.

Texts are split into words by the vocabulary's pattern and kept as positions
of distinct words.  The distinct words of all documents are shuffled, encoded
once, and their ids joined back and put together by position.  Decoding looks
ids up in the token table, whose size the vocabulary fixes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from thermoflow.llm import blocks
from thermoflow.llm.textscan import WordHasher, no_overflow
from thermoflow.session import ship_package

# The split pattern of the vocabulary, with white space as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_CHARS = 8_000_000
PIECE_CHARS = 1_000_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file; by default the 50k
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pieces(text: str, cut) -> list[str]:
    """A long text in pieces that split like the whole: a word always ends
    between a letter and a space."""
    if len(text) <= PIECE_CHARS:
        return [text]
    found, start = [], 0
    while place := cut.search(text, start + PIECE_CHARS):
        found.append(text[start:place.end()])
        start = place.end()
    return [*found, text[start:]]


def _splitter(buckets: int):
    """Task function: (doc_id, text) rows to blocks of word positions and distinct words."""
    @no_overflow
    def split(batches):
        import regex

        words_of, cut = regex.compile(PATTERN).findall, regex.compile(r"\p{L}(?= )")
        hasher, task, ordinal = WordHasher(), TaskContext.get().partitionId(), 0
        ids, lengths, places, chars = [], [], array("I"), 0
        number = defaultdict(count().__next__)

        def block() -> pa.RecordBatch:
            order, numbers = blocks.by_use(np.frombuffer(places, np.uint32), len(number))
            words = pa.array(number, pa.string()).take(pa.array(order))
            ends = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
            data = np.frombuffer(words.buffers()[2], np.uint8) if ends[-1] else np.zeros(0, np.uint8)
            home = (hasher(data, ends[:-1], ends[1:]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(home, kind="stable")  # keeps numbers rising in each bucket
            cuts = np.flatnonzero(np.diff(home[order])) + 1
            asks = []
            for chosen in np.split(order, cuts) if len(order) else []:
                part = words.take(pa.array(chosen))
                offsets = np.frombuffer(part.buffers()[1], np.int32)[:len(part) + 1]
                asks.append((int(home[chosen[0]]), blocks.pack(
                    np.diff(offsets).astype(np.uint32), np.frombuffer(part.buffers()[2], np.uint8)[:offsets[-1]],
                    *blocks.short_codes(np.diff(chosen, prepend=0)))))
            sink = pa.BufferOutputStream()
            keys = pa.RecordBatch.from_arrays([pa.concat_arrays(ids)], ["doc_id"])
            with pa.ipc.new_stream(sink, keys.schema) as out:
                out.write_batch(keys)
            layout = blocks.pack(np.array([len(words)], np.int64), np.array(lengths, np.int64),
                                 np.frombuffer(sink.getvalue(), np.uint8), *blocks.short_codes(numbers))
            return blocks.rows_of(f"{task}-{ordinal}", buckets, layout, asks)

        for batch in batches:
            first = 0
            for row, text in enumerate(batch.column(1)):
                text, before = text.as_py() or "", len(places)
                for piece in _pieces(text, cut):
                    places.extend(map(number.__getitem__, words_of(piece)))
                lengths.append(len(places) - before)
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    ids.append(batch.column(0).slice(first, row + 1 - first))
                    yield block()
                    ids, lengths, places, chars, first = [], [], array("I"), 0, row + 1
                    number = defaultdict(count().__next__)
                    ordinal += 1
            if first < batch.num_rows:
                ids.append(batch.column(0).slice(first))
        if lengths:
            yield block()

    return split


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form in which training shards store them.  Null texts are empty and have
    no tokens.  Special tokens in a text are ordinary text.
    """
    ship_package()
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode_words(asks: list[bytes]) -> list[bytes]:
        import tiktoken

        merge = tiktoken.Encoding("words", pat_str=r"\s+", mergeable_ranks=shared.value,
                                  special_tokens={})._core_bpe.encode_single_piece
        known: dict[bytes, array] = {}
        replies = []
        for ask in asks:
            sizes, data, *steps = blocks.unpack(ask)
            data, ends = data.tobytes(), np.cumsum(sizes, dtype=np.int64).tolist()
            counts, found, start = [], array("I"), 0
            for end in ends:
                word = data[start:end]
                tokens = known.get(word)
                if tokens is None:
                    tokens = known[word] = array("I", merge(word))
                counts.append(len(tokens))
                found.extend(tokens)
                start = end
            replies.append(blocks.pack(np.array(counts, np.uint32), np.frombuffer(found, np.uint32), *steps))
        return replies

    def assemble(table: pa.Table) -> pa.Table:
        layout, replies = blocks.gathered(table)
        total, lengths, keys, *codes = blocks.unpack(layout)
        places = blocks.long_numbers(*codes)
        words = np.full(int(total[0]), None, object)
        for _, reply in replies:
            counts, found, *steps = blocks.unpack(reply)
            numbers = np.cumsum(blocks.long_numbers(*steps))
            cuts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * 4
            flat = found.tobytes()
            for i, start, end in zip(numbers.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                words[i] = flat[start:end]
        texts, at = [], 0
        for length in lengths.tolist():
            texts.append(b"".join(words[places[at:at + length]]))
            at += length
        ids = pa.ipc.open_stream(pa.py_buffer(keys)).read_all().column(0).combine_chunks()
        return pa.table([ids, pa.array([len(x) // 4 for x in texts], pa.int64()), pa.array(texts, pa.binary())],
                        ["doc_id", "n_tokens", "ids"])

    split = documents.select("doc_id", "text").mapInArrow(_splitter(blocks.bucket_count(documents)), blocks.SCHEMA)
    return blocks.answered(split, encode_words).groupBy("block").applyInArrow(
        assemble, f"doc_id {id_type}, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for, as ``decoded``."""
    ship_package()
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def look_up(batches):
        token = shared.value.__getitem__
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            texts = [b"".join(map(token, np.frombuffer(x.as_buffer(), np.uint32).tolist())) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{fields}, decoded binary")


def vocabulary(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The token table: id and bytes of every token."""
    return spark.createDataFrame([(i, bytearray(t)) for t, i in read_ranks(path).items()], "id int, token binary")
