"""Looking up every distinct key of a corpus once.

Documents are read in blocks.  A block keeps its layout (what stands where, as
numbers of its own distinct keys) and asks about each distinct key once; the
questions of all blocks about a key meet in one bucket, and the answers go
back to the blocks.  A key that fills half the corpus is still one question
per block, so buckets stay even.  Everything travels as compressed arrays.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "block string, bucket int, part int, payload binary"
NAMES = ["block", "bucket", "part", "payload"]
LAYOUT = -1


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed string.  Bytes of equal weight lie together,
    which makes small and sorted numbers small."""
    out, codec = io.BytesIO(), pa.Codec("zstd", compression_level=3)
    for a in arrays:
        a = np.ascontiguousarray(a)
        planes = a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()
        squeezed = codec.compress(planes, asbytes=True)
        out.write(np.array([len(a), len(squeezed)], np.int64).tobytes() + a.dtype.str.encode().ljust(4) + squeezed)
    return out.getvalue()


def unpack(data: bytes) -> list[np.ndarray]:
    arrays, at = [], 0
    while at < len(data):
        count, size = np.frombuffer(data, np.int64, 2, at)
        kind = np.dtype(data[at + 16:at + 20].decode().strip())
        at += 20 + int(size)
        planes = pa.decompress(data[at - int(size):at], int(count) * kind.itemsize, codec="zstd", asbytes=True)
        rows = np.frombuffer(planes, np.uint8).reshape(kind.itemsize, int(count)).T
        arrays.append(np.ascontiguousarray(rows).view(kind).reshape(-1))
    return arrays


def short_codes(numbers: np.ndarray) -> list[np.ndarray]:
    """Numbers in one to three bytes each, small ones shortest, as streams for
    ``pack``; rare large ones take five."""
    n = numbers.astype(np.int64)
    steps = [(n >= 192) & (n < 14_528), (n >= 14_528) & (n < 473_280), n >= 473_280]
    heads = np.select(steps, [192 + (n - 192) // 256, 248 + (n - 14_528) // 65_536, 255], n)
    return [heads.astype(np.uint8), ((n[steps[0]] - 192) % 256).astype(np.uint8),
            ((n[steps[1]] - 14_528) % 65_536).astype(np.uint16), n[steps[2]].astype(np.uint32)]


def long_numbers(heads: np.ndarray, *tails: np.ndarray) -> np.ndarray:
    """The numbers that ``short_codes`` was given."""
    n = heads.astype(np.int64)
    steps = [(heads >= 192) & (heads < 248), (heads >= 248) & (heads < 255), heads == 255]
    n[steps[0]] = 192 + (n[steps[0]] - 192) * 256 + tails[0]
    n[steps[1]] = 14_528 + (n[steps[1]] - 248) * 65_536 + tails[1]
    n[steps[2]] = tails[2]
    return n


def by_use(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Old numbers in order of use, most used first, and ``numbers`` renumbered so."""
    order = np.argsort(-np.bincount(numbers, minlength=size), kind="stable")
    new = np.empty(size, np.int64)
    new[order] = np.arange(size)
    return order, new[numbers]


def rows_of(block: str, buckets: int, layout: bytes, asks: list[tuple[int, bytes]]) -> pa.RecordBatch:
    """A block's rows: its layout, then its question to each bucket."""
    home = zlib.crc32(block.encode()) % buckets
    return pa.RecordBatch.from_arrays([
        pa.array([block] * (len(asks) + 1)), pa.array([home, *(b for b, _ in asks)], pa.int32()),
        pa.array([LAYOUT, *(b for b, _ in asks)], pa.int32()), pa.array([layout, *(p for _, p in asks)], pa.binary())], NAMES)


def answered(blocks: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Give each bucket's questions to ``answer`` together; layouts pass through."""
    def serve(table: pa.Table) -> pa.Table:
        parts, payloads = table.column("part").to_pylist(), table.column("payload").to_pylist()
        asking = [i for i, part in enumerate(parts) if part != LAYOUT]
        for i, reply in zip(asking, answer([payloads[i] for i in asking])):
            payloads[i] = reply
        return table.set_column(3, "payload", pa.array(payloads, pa.binary()))

    return blocks.groupBy("bucket").applyInArrow(serve, SCHEMA)


def gathered(table: pa.Table) -> tuple[bytes, list[tuple[int, bytes]]]:
    """(layout, replies by bucket) of one block, complete or an error."""
    rows = sorted(zip(table.column("part").to_pylist(), table.column("payload").to_pylist()), key=lambda r: r[0])
    if not rows or rows[0][0] != LAYOUT:
        raise ValueError("a block came back without its layout")
    return rows[0][1], rows[1:]


def bucket_count(df: DataFrame) -> int:
    """One bucket for each shuffle partition the session plans with."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
