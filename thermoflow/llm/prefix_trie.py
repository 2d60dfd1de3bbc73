"""The prefix trie of conversations, as a table of its nodes.

A node is a distinct sequence of first turns.  Equal conversations are grouped
into one weighted sequence with a list of those that end there; sequences that
only begin others are told apart from leaves; and what a node says about the
conversations below it is a sum over the prefixes of weighted sequences.  Every
step is linear in the number of turns, however deep the trie.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.session import ship_package

TURNS = "array<struct<role:string,text:string>>"
WORD = r"[^\x20\x09-\x0D]+"


def conversations(messages: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` in order.  ``messages`` has conv_id,
    turn, role and text.  Null roles and texts are empty; a null turn comes
    first, and rows of one turn are ordered by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.expr("transform(turns, t -> struct(t.role, t.text))").cast(TURNS)))


PREFIX = "struct<key:binary,parent:binary,before:long,own:long>"
_PREFIX = pa.struct([("key", pa.binary()), ("parent", pa.binary()), ("before", pa.int64()), ("own", pa.int64())])


def _paths(batches):
    """Conversations with the digests and words of their turns to all their
    prefixes, the empty one first: its key, its parent's key, the words before
    its last turn and in it.  A key is a digest of turn digests, so equal keys
    mean equal turns."""
    for batch in batches:
        prefixes, sequences, totals, cuts = [], [], [], [0]
        turns = batch.column(1)
        ends, digests, words = turns.offsets.to_pylist(), turns.values.field(0).to_pylist(), turns.values.field(1).to_pylist()
        for first, last in zip(ends[:-1], ends[1:]):
            state, before = hashlib.sha256(), 0
            key = state.digest()[:16]
            prefixes.append((key, None, 0, 0))
            for digest, own in zip(digests[first:last], words[first:last]):
                state.update(digest)
                parent, key = key, state.digest()[:16]
                prefixes.append((key, parent, before, own))
                before += own
            sequences.append(key)
            totals.append(before)
            cuts.append(len(prefixes))
        columns = [pa.array(column, field.type) for column, field in zip(zip(*prefixes), _PREFIX)] if prefixes else [
            pa.array([], field.type) for field in _PREFIX]
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PREFIX)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequences, pa.binary()), pa.array(totals, pa.int64()), lists],
                                         ["conv_id", "sequence", "total", "prefixes"])


@dataclass
class PrefixTrie:
    """``nodes``: key, depth, conv_id (least member), parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens.  ``ends``: key of the node at which
    each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def _exploded(sequences: DataFrame, *columns: str) -> DataFrame:
    """One row per prefix of each sequence."""
    return sequences.select("sequence", "total", *columns, F.posexplode("prefixes").alias("depth", "prefix")).select(
        "sequence", "total", *columns, "depth", "prefix.*")


def build(convs: DataFrame) -> PrefixTrie:
    """The trie of all ``convs`` (conv_id, turns); each conversation is one row.

    Null turns, roles and texts count as empty.  Conversations without turns end
    at the root; repeated rows are members of their own.  ``saved_tokens`` of a
    node sums, over it and all nodes below, the words of the last turn that all
    members but one need not compute again.  An empty table has no nodes, not
    even a root.
    """
    ship_package()
    # A turn's digest covers the digests of its role and text, so no two turns run together.
    turn = f"""struct(unhex(sha2(concat(sha2(coalesce(t.role, ''), 256), sha2(coalesce(t.text, ''), 256)), 256)) AS digest,
                      CAST(regexp_count(coalesce(t.text, ''), r'{WORD}') AS BIGINT) AS words)"""
    scanned = kept(convs.selectExpr("conv_id", f"transform(coalesce(turns, array()), t -> {turn}) AS turns").mapInArrow(
        _paths, f"conv_id {convs.schema['conv_id'].dataType.simpleString()}, sequence binary, total long, prefixes array<{PREFIX}>"))

    # Equal conversations are one weighted sequence from here on.
    sequences = kept(scanned.groupBy("sequence", "total").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("prefixes").alias("prefixes")))
    begun = _exploded(sequences).where("key != sequence").select(F.col("key").alias("sequence")).distinct()
    leaves = kept(sequences.join(begun, "sequence", "left_anti").select("sequence", "total", "prefixes"))

    # Words of different nodes below a node: each node counts for one leaf below
    # it, so a leaf answers for the lower end of its path, from ``start`` words on.
    starts = (_exploded(leaves).groupBy("key", "before").agg(F.min("sequence").alias("sequence"))
              .groupBy("sequence").agg(F.min("before").alias("start")))
    below = _exploded(leaves.join(starts, "sequence"), "start").groupBy("key").agg(
        F.count("*").alias("n_leaves"), F.sum(F.expr("total - greatest(before, start)")).alias("once"))
    nodes = kept(_exploded(sequences, "weight", "conv_id").groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum(F.expr("weight * (total - before)")).alias("all"))
        .join(below, "key"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return PrefixTrie(
        nodes.join(children, "key", "left").join(above, "parent", "left").select(
            "key", F.col("depth").cast("long").alias("depth"), "conv_id", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", F.expr("`all` - once").alias("saved_tokens")),
        scanned.select(F.col("sequence").alias("key"), "conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of the conv_ids that end at each node, ascending
    and comma-joined.  A node's ids stream through one task in order, in bounded
    memory however many there are."""
    ship_package()

    def digest(batches):
        last, state = None, None
        for batch in batches:
            keys, digests = [], []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != last:
                    if state:
                        keys.append(last)
                        digests.append(state.hexdigest())
                    last, state = key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return (ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def node_report(convs: DataFrame) -> DataFrame:
    """All nodes of the trie of ``convs``, with the digest of the conversations that end there."""
    trie = build(convs)
    return (trie.nodes.join(end_digests(trie.ends), "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
