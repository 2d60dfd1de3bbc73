"""Conversations packed as prefix trees for training.

Conversations that begin with the same turns share them: a pack holds each
shared turn once, depth first.  Every turn knows its position in its
conversation and the stretches of the pack it may attend to, its ancestors, so
one pass over a pack trains all its conversations as if they stood alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import kept
from thermoflow.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
PACK_TOKENS = 1 << 18

SPAN = "struct<start:int,end:int>"
PACK = (f"tokens array<int>, turns array<struct<start:int,end:int,position:int,loss:{SPAN},attends:array<{SPAN}>>>, "
        "ends array<struct<key:string,turn:int>>")


def escape(text: str) -> str:
    """No control string can stand in an escaped text: ``<|`` gets a backslash,
    and one more if it has some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text and what stands after it."""
    role = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{role}\n", escape(text), END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) that ``format_turn`` was given, turn by turn."""
    found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), formatted, re.DOTALL)
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unescape(plain(role)), unescape(text)) for role, text in found]


def characters(text: str) -> list[int]:
    """The simplest tokens: code points."""
    return [ord(c) for c in text]


def conversations_by_key(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path, key and its turns in order.

    ``messages`` has conv_id, turn, role and text; null roles and texts are
    empty.  Rows are ordered by turn, then role and text, and repeated rows
    stay.  Conversations with equal turns have equal paths and keys.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
            .withColumn("key", F.sha2(F.concat_ws(",", F.transform("path", lambda x: x.cast("string"))), 256)))


def pack(conversations: DataFrame, tokenize: Callable[[str], Sequence[int]] = characters,
         limit: int = PACK_TOKENS) -> DataFrame:
    """Packs of the distinct ``conversations`` (see ``conversations_by_key``).

    A pack has its ``tokens``, its ``turns`` and the turn at which each
    conversation ``ends``.  A turn's tokens have the position ids ``position``,
    ``position + 1`` and so on; ``loss`` spans the tokens to learn (empty unless
    the assistant speaks).  A new pack begins where a conversation would exceed
    ``limit`` tokens; it repeats the turns it shares with the pack before.  One
    longer conversation has a pack of its own.
    """
    ship_package()
    first = conversations.groupBy("key").agg(F.min("conv_id").alias("conv_id"))
    distinct = conversations.join(first, ["conv_id", "key"], "left_semi").select("path", "key", "turns")

    def build(batches):
        tokens, turns, ends, stack = [], [], [], []

        def flushed():
            return pa.RecordBatch.from_pylist([{"tokens": tokens, "turns": turns, "ends": ends}], kind)

        for batch in batches:
            for row in batch.to_pylist():
                said = [(t["role"], t["text"]) for t in row["turns"]]
                shared = 0
                while shared < min(len(stack), len(said)) and stack[shared][0] == said[shared]:
                    shared += 1
                parts = [[tokenize(p) for p in format_turn(*turn)] for turn in said[shared:]]
                if tokens and len(tokens) + sum(len(p) for turn in parts for p in turn) > limit:
                    yield flushed()
                    tokens, turns, ends, stack = [], [], [], []
                    parts = [[tokenize(p) for p in format_turn(*turn)] for turn in said]
                    shared = 0
                del stack[shared:]
                for turn, (before, text, after) in zip(said[shared:], parts):
                    attends = []
                    if stack:
                        above = turns[stack[-1][1]]
                        attends = [dict(s) for s in above["attends"]]
                        if attends and attends[-1]["end"] == above["start"]:
                            attends[-1]["end"] = above["end"]
                        else:
                            attends.append({"start": above["start"], "end": above["end"]})
                    start, learn = len(tokens), len(tokens) + len(before)
                    tokens += [*before, *text, *after]
                    turns.append({
                        "start": start, "end": len(tokens), "position": sum(s["end"] - s["start"] for s in attends),
                        "loss": {"start": learn, "end": learn + len(text) * (turn[0] == "assistant")}, "attends": attends})
                    stack.append((turn, len(turns) - 1))
                ends.append({"key": row["key"], "turn": stack[-1][1]})
        if ends:
            yield flushed()

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.schema([
        ("tokens", pa.list_(pa.int32())),
        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                                      ("loss", span), ("attends", pa.list_(span))]))),
        ("ends", pa.list_(pa.struct([("key", pa.string()), ("turn", pa.int32())])))])
    # Neighbours in path order share the most turns; ranges of paths also part
    # the conversations below one very common first turn.
    return distinct.repartitionByRange("path", "key").sortWithinPartitions("path", "key").mapInArrow(build, PACK)


def read_back(packs: DataFrame) -> DataFrame:
    """Every packed conversation as a model sees it, by key: its number of turns
    and characters, and digests of its turns and of the text under the loss
    mask.  ``packs`` must hold code points (``characters``)."""
    ship_package()

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found, text = [], "".join(map(chr, row["tokens"]))
                for end in row["ends"]:
                    last = row["turns"][end["turn"]]
                    seen = [*last["attends"], last]
                    formatted = "".join(text[s["start"]:s["end"]] for s in seen)
                    turns = parse_turns(formatted)
                    inside = lambda t: any(s["start"] <= t["start"] and t["end"] <= s["end"] for s in seen)
                    learned = "".join(unescape(text[t["loss"]["start"]:t["loss"]["end"]])
                                      for t in row["turns"][:end["turn"] + 1] if inside(t))
                    found.append({
                        "key": end["key"], "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(formatted)})
                yield pa.RecordBatch.from_pylist(found)

    return packs.mapInArrow(read, "key string, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")


def packed_conversations(messages: DataFrame) -> DataFrame:
    """Pack all conversations and report each one as read back from the packs."""
    conversations = kept(conversations_by_key(messages))
    found = read_back(pack(conversations))
    return conversations.select("conv_id", "key").join(found, "key").drop("key")
