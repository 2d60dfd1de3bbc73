"""Toxicity scores, importance resampling and conversation tries on small rows.
All texts, insults and chat turns here are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from thermoflow.llm import importance, prefix_trie, toxicity

ODD = [None, "", " ", "\n\n", "word", "word", "Zwei Wörter", "a\x00b \x1f c", "x" * 5000, "😀 emoji", "one two " * 400]


def frame(spark, texts):
    """Documents with extra columns whose names clash with internal ones."""
    rows = [(i, t, "en", 1.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, features string, score double, n_words long")


def sentences(seed, count, words=60, vocabulary=400):
    draw = random.Random(seed)
    known = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(draw.choice(known) for _ in range(words)) for _ in range(count)]


def test_checksums_of_spans_equal_the_library(spark):
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    starts = np.array([0, 5, 5, 17, 100, 2999, 3000, 40], np.int64)
    ends = np.array([1, 9, 9, 17, 2900, 3000, 3000, 44], np.int64)
    found = importance.crc32_of_spans(data, starts, ends)
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def drawn_by_loop(texts, target, percent, least):
    """The same resampling, feature by feature."""
    def runs(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    mine = {i: runs(t) for i, t in enumerate(texts)}
    s, t = collections.Counter(), collections.Counter()
    for _, found in mine.values():
        s.update(found)
    for text in target:
        t.update(runs(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in range(10_000)]
    rows = {}
    for i, (_, found) in mine.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    ranked = sorted((i for i in mine if mine[i][0] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(ranked[:len(ranked) * percent // 100]):
        rows[i][3] = rank + 1
    return {i: tuple(row) for i, row in rows.items()}


def test_resampling_equals_a_plain_loop(spark):
    texts = [*ODD, *sentences(1, 60), *sentences(1, 20), *sentences(2, 20, 25), "THREE\tlittle,words"]
    target = [*sentences(2, 5, 30), None, ""]
    found = importance.resample(frame(spark, texts), frame(spark, target), percent=30)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == drawn_by_loop(texts, target, 30, 20)


def test_resampling_prefers_texts_like_the_target_and_takes_empty_tables(spark):
    texts = sentences(3, 200) + sentences(4, 20)
    found = importance.resample(frame(spark, texts), frame(spark, sentences(4, 20)), percent=9).where("rank IS NOT NULL")
    assert sum(r.doc_id >= 200 for r in found.collect()) >= 18
    nothing = frame(spark, ["x"]).limit(0)
    assert importance.resample(nothing, nothing).count() == 0
    assert importance.resample(frame(spark, ODD), nothing).count() == len(ODD)


def toxic_texts(seed, count):
    """Half the texts hold one to three made-up insults, some with signs for letters."""
    draw = random.Random(seed)
    texts, labels = sentences(seed, count), []
    for i, text in enumerate(texts):
        words = text.split()
        if i % 2:
            for _ in range(draw.randint(1, 3)):
                words.insert(draw.randint(0, 59), draw.choice(["zmoron", "ztrash", "zm0ron", "zlowly" + draw.choice("abcdef") * 2]))
        texts[i] = " ".join(words)
        labels.append((i, i % 2))
    return texts, labels


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark):
    texts, labels = toxic_texts(5, 600)
    given = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), given)
    scores = {r.doc_id: r.score for r in toxicity.score(frame(spark, texts + ODD), model).collect()}
    assert len(scores) == 600 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels[400:])
    assert right >= 190
    assert all(scores[600 + i] < 0.3 for i in range(len(ODD)))


def test_toxicity_without_labels_of_both_classes(spark):
    documents = frame(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    clean = spark.createDataFrame([(4, 0), (5, 0)], "doc_id long, toxic int")
    for labels in (none, clean):
        assert {r.score for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()} == {0.0}
    assert toxicity.score(documents.limit(0), toxicity.fit(documents.limit(0), clean)).count() == 0


def nodes_by_loop(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(x) > len(other) and x[:len(other)] == other for x in below)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in sorted(inside) if conversations[c] == node)
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_nodes_equal_a_plain_loop(spark):
    draw = random.Random(6)
    said = [("user", "hi"), ("user", "hi there you"), ("assistant", "hi"), ("", ""), ("user", "a\xa0b  c\n"), ("userhi", "")]
    conversations = {i: tuple(draw.choice(said) for _ in range(draw.randint(0, 4))) for i in range(-5, 120)}
    conversations |= {i: (said[0], said[2], said[1]) for i in range(200, 260)}  # one very common conversation
    rows = [(i, [(role or None, text or None) for role, text in turns] or None) for i, turns in conversations.items()]
    convs = spark.createDataFrame(rows, f"conv_id long, turns {prefix_trie.TURNS}")
    assert sorted(map(tuple, prefix_trie.node_report(convs).collect()), key=str) == nodes_by_loop(conversations)
    assert prefix_trie.node_report(convs.limit(0)).count() == 0


def test_conversations_put_null_turns_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 0, "assistant", "b")]
    found = prefix_trie.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(t) for t in found.first().turns] == [("", "a"), ("assistant", "b"), ("user", ""), ("user", "c")]
