"""Text operators against brute force on small rows, odd ones included.  All
texts, addresses, numbers and chat turns here are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflow.llm import (byte_bpe, chat_tree, decontaminate, interpolated_lm, language_id, near_duplicates,
                            perplexity_rules, personal_data, quality, sharding)

ODD = [None, "", " ", "\n\n", "word", "word", "Zwei Wörter", "a\x00b \x1f c", "x" * 5000, "😀 emoji", "one two " * 400]


def frame(spark, texts):
    """Documents with an extra column whose name clashes with internal ones."""
    rows = [(i, t, "en", "part", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, bucket string, n_words long")


def sentences(seed, count, words=60, vocabulary=400):
    draw = random.Random(seed)
    known = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(draw.choice(known) for _ in range(words)) for _ in range(count)]


def test_near_duplicates_equal_brute_force(spark):
    texts, draw = [*ODD, *sentences(1, 20)], random.Random(2)
    for _ in range(60):  # a group of near copies, many close to the limit
        words = texts[len(ODD)].split()
        for at in draw.sample(range(60), draw.randint(0, 9)):
            words[at] = f"new{draw.randint(0, 20)}"
        texts.append(" ".join(words))
    got = {r.doc_id: tuple(r) for r in near_duplicates.near_duplicate_groups(frame(spark, texts), width=2).collect()}
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(frame(spark, ["x"]).limit(0)).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    items = [*sentences(3, 5, 14), "kurz und gut", "kurz und gut", "", None, "Ünder-wörd 42"]
    texts = [*ODD, *sentences(4, 10), "so kurz, UND gut!", " ".join(["pre", *items[0].split()[2:13], "post"]),
             items[1] + " " + items[1], " ".join(items[2].split()[:9]), "ünder wörd 42 Ünder wörd 42"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(None, "word")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]))
           for r in decontaminate.benchmark_hits(frame(spark, texts), benchmark).collect()}
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for i, item in enumerate(items):
            w = words(item)
            for a in range(max(1, len(w) - 9) if w else 0):
                window = w[a:a + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(i))
        assert got[doc_id] == (len(own), len(hit), sorted(found)), text


def test_tokens_equal_the_library_and_decode(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "it's  <|endoftext|>\t\n x", "日本語 текст ½ ²", "a   b  c", "tail  "]
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(frame(spark, texts), ranks), ranks).collect()}
    for doc_id, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        assert bytes(got[doc_id].ids) == struct.pack(f"<{len(want)}I", *want), text
        assert got[doc_id].n_tokens == len(want) and bytes(got[doc_id].decoded).decode() == (text or "")


def test_long_texts_are_cut_where_words_end(monkeypatch):
    import regex

    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 7)
    text = "one  two three's 4 5  six\n\n seven eight" * 3
    split = regex.compile(byte_bpe.PATTERN).findall
    pieces = byte_bpe._pieces(text, regex.compile(r"\p{L}(?= )"))
    assert len(pieces) > 5 and [w for p in pieces for w in split(p)] == split(text)


PERSONAL = [
    *ODD, "mail a.b+c@x-y.example.com, a@b@c.de or a@b.c._x@d.e!", "at 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 0010.0.0.0255",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "+49 (30) 1234-5678. +12 +1234567890123456789", "1" * 3000, "+" * 2000,
    "4111-1111-1111-1111+49 30 1234567", "é😀 a@b.cd"]


def base_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_spans_equal_brute_force(spark):
    got = {r.doc_id: [tuple(s)[:4] for s in r.spans if s.kind in personal_data.BASE]
           for r in personal_data.find_spans(frame(spark, PERSONAL)).collect()}
    assert got == {i: base_spans(t or "") for i, t in enumerate(PERSONAL)}


def test_checksums_and_context_add_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_spans(frame(spark, texts)).collect()}
    assert got == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_context_words_serve_lists_and_stand_on_both_sides(spark):
    one, two = "0123456789abcdef" * 2, "fedcba9876543210" * 4  # made-up secrets
    texts = ["SSN: 123-45-6789, 234-56-7890", "123-45-6789 is the ssn", f"tokens {one}, {two}", f"{one} {two} (password)",
             "ssn " + "x" * 40 + " 123-45-6789 " + "x" * 40 + " ssn", "ssn: " + ", ".join(["123-45-6789"] * 50)]
    want = [["ssn"] * 2, ["ssn"], ["secret"] * 2, ["secret"] * 2, [], ["ssn"] * 50]
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_spans(frame(spark, texts)).collect()}
    assert got == dict(enumerate(want))
    clean = {r.doc_id: r.text for r in personal_data.redact(frame(spark, texts)).collect()}
    assert [clean[i].count("[SSN]") + clean[i].count("[SECRET]") for i in range(6)] == [len(w) for w in want]
    assert clean[0] == "SSN: [SSN], [SSN]" and clean[4] == texts[4]


def test_redacted_texts_hold_no_base_spans(spark):
    rows = {r.doc_id: r.text for r in personal_data.redact(frame(spark, PERSONAL)).collect()}
    for doc_id, text in enumerate(PERSONAL):
        assert not base_spans(rows[doc_id] or "")
        if not base_spans(text or ""):
            assert rows[doc_id] == text


def test_shards_keep_equal_texts_together(spark):
    draw = random.Random(5)
    texts = [*ODD, *("copy " * 40 for _ in range(300)), *("y" * draw.randint(0, 300) + str(i) for i in range(900))]
    rows = sharding.shard_by_bytes(frame(spark, texts), shards=8, rows_per_part=50).collect()
    sizes, slots, shard_of = collections.Counter(), collections.defaultdict(list), {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 16
        assert shard_of.setdefault(text, r.shard) == r.shard
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = 300 * (len("copy " * 40) + 16)
    others = [n for n in sizes.values() if n < hot]
    # Shards are ranges, so the large group leaves uneven stretches on its sides.
    assert max(sizes.values()) < hot + 600 and len(others) == 7 and max(others) < 1.3 * sum(others) / 7


def test_shards_of_few_and_no_rows(spark):
    few = sharding.shard_by_bytes(frame(spark, ["a", "b"]), shards=5).collect()
    assert len(few) == 2 and all(0 <= r.shard < 5 and r.slot == 0 for r in few)
    assert sharding.shard_by_bytes(frame(spark, ["a"]).limit(0), shards=5).count() == 0


def test_quality_ranking_separates_held_out_texts(spark):
    good, bad = sentences(6, 120), [t.upper().replace(" ", "!! ") for t in sentences(7, 60)]
    texts = [*good, *bad, *ODD]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180)] + [(None, 1), (3, None)], "doc_id long, quality int")
    ranker = quality.fit(documents, labels.where("doc_id % 2 = 0 OR doc_id IS NULL"))
    got = {r.doc_id: r.score for r in quality.score(documents, ranker).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= quality.THRESHOLD) == (i < 120) for i in range(1, 180, 2))
    kept = {r.doc_id for r in quality.keep_good(documents, ranker).collect()}
    assert kept == {i for i, s in got.items() if s >= quality.THRESHOLD}


def test_quality_learns_from_every_labelled_text(spark):
    documents = spark.range(25_000).selectExpr("id AS doc_id", "repeat(if(id % 50 = 0, 'BUY!! ', 'word '), 1 + int(id % 997)) AS text")
    labels = documents.selectExpr("doc_id", "int(doc_id % 50 != 0) AS quality")
    sizes = np.log1p([(1 + i % 997) * (6 if i % 50 == 0 else 5) for i in range(25_000)])
    ranker = quality.fit(documents, labels)
    assert ranker.mean[-2] == pytest.approx(sizes.mean(), rel=1e-9)
    assert quality.score(documents, ranker).where(f"(score >= {quality.THRESHOLD}) != (doc_id % 50 != 0)").count() == 0


def test_language_mixtures(spark):
    german, english = "der die und nicht ist eine schule", "the and that with this which house"
    draw = random.Random(8)
    say = lambda text, n: " ".join(draw.choice(text.split()) for _ in range(n))
    rows = [(i, say(german if i % 2 else english, 40), "de" if i % 2 else "en") for i in range(40)]
    odd = [(100, None, "en"), (101, "", "de"), (102, "12 34 !?", None), (103, say(german, 60) + " " + say(english, 30), None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    counts = language_id.learn(documents.where("doc_id < 20"))
    got = {r.doc_id: r for r in language_id.identify(documents, counts).collect()}
    assert all(got[i].lang == lang for i, _, lang in rows)
    assert [got[i].lang for i in (100, 101, 102)] == ["und"] * 3
    assert [s.lang for s in got[103].languages] == ["de", "en"] and abs(got[103].score - 2 / 3) < 0.1


def test_plain_rules_equal_brute_force(spark):
    texts = [*ODD, *sentences(9, 30, 80), "same line\nsame line\n \n \nother", "a b c a b c " * 20 + "é#$ " * 3]
    got = {r.doc_id: r for r in perplexity_rules.judge(frame(spark, texts)).collect()}
    for doc_id, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert [r[c] for c in perplexity_rules.BASE] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_perplexity_band_rejects_strange_texts(spark):
    draw = random.Random(10)
    strange = " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(80))
    got = {r.doc_id: r for r in perplexity_rules.judge(frame(spark, [*sentences(11, 200, 80), strange])).collect()}
    assert not got[200].kept and sum(got[i].kept for i in range(200)) >= 198, (got[200].perplexity, got[0].perplexity, got[1].perplexity)


def test_perplexity_band_rejects_common_junk(spark):
    good, base = sentences(14, 200, 80), sentences(15, 20, 80)
    junk = [t.replace(" ", "### " if i % 2 else " | ") for i, t in enumerate(base)]  # damaged for the test
    got = {r.doc_id: r.kept for r in perplexity_rules.judge(frame(spark, [*good, *junk])).collect()}
    assert not any(got[i] for i in range(200, 220)) and sum(got[i] for i in range(200)) >= 198


def test_texts_of_a_language_full_of_symbols_stay(spark):
    code = [t.replace(" ", " & ") for t in sentences(16, 100, 80)]
    assert sum(r.kept for r in perplexity_rules.judge(frame(spark, code)).collect()) >= 98


def test_perplexity_tells_every_letter_apart(spark):
    # Made up: in the strange text, every other letter is one 26 places before it in the alphabet's code.
    good = [t.translate({ord(c): chr(0x430 + i) for i, c in enumerate("abcdefghij")}) for t in sentences(18, 200, 80)]
    strange = "".join(chr(ord(c) - 26) if c != " " and i % 2 else c for i, c in enumerate(good[0]))
    got = {r.doc_id: r.perplexity for r in perplexity_rules.judge(frame(spark, [*good, strange])).collect()}
    assert got[200] > 1.1 * max(got[i] for i in range(200))


def test_models_in_many_groups_give_equal_verdicts(spark, monkeypatch):
    texts = [*sentences(19, 40), *sentences(19, 3), "few words", None]
    together = sorted(map(str, perplexity_rules.judge(frame(spark, texts)).collect()))
    monkeypatch.setattr(perplexity_rules, "GRAMS_AT_ONCE", 1000)
    assert sorted(map(str, perplexity_rules.judge(frame(spark, texts)).collect())) == together and len(together) == 45


def test_kneser_ney_probabilities_sum_to_one():
    import numpy as np

    draw = np.random.default_rng(12)
    keys, counts = np.unique(draw.integers(0, 1 << 32, 4000) & 0x07070707, return_counts=True)
    model = perplexity_rules.kneser_ney(keys, counts)
    for context in (0, int(keys[0]) >> 8, 0xFFFFFF):
        total = np.exp(perplexity_rules.log_probabilities(model, (context << 8) + np.arange(256))).sum()
        assert abs(total - 1) < 1e-9


def test_interpolated_model_counts_exactly_and_learns_pairs(spark):
    texts = [*ODD, *sentences(13, 60, 50, 30), *(" ".join(["left right"] * 20) for _ in range(40))]
    documents = frame(spark, texts)
    got = {r.doc_id: r for r in interpolated_lm.score(documents, F.col("doc_id") % 5 != 2, F.col("doc_id") % 5 == 1).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    seen = collections.Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total = sum(seen.values())
    for doc_id, words in enumerate(tokens):
        r = got[doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held = [i for i in range(len(ODD), len(texts)) if i % 5 == 2]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_interpolated_scores_equal_a_loop(spark):
    texts = [*sentences(17, 80, 40, 60), *(" ".join(["left right"] * 15) for _ in range(20)), "", None, "never seen"]
    part = lambda i: "scored" if i % 5 == 2 else "tuning" if i % 5 == 1 else "counted"
    tokens = [["<s>", *(t or "").split(), "</s>"] for t in texts]

    def model(parts):
        """Counts of words, contexts and pairs over texts of the given parts."""
        word, before, pair = collections.Counter(), collections.Counter(), collections.Counter()
        for i, t in enumerate(tokens):
            if part(i) in parts:
                word.update(t[1:])
                before.update(t[:-1])
                pair.update(zip(t, t[1:]))
        return word, before, pair

    known = len(model(("counted", "tuning"))[0])

    def estimates(counts, a, b):
        word, before, pair = counts
        return before[a].bit_length(), (pair[a, b] / max(1, before[a]), word[b] / word.total(), 1 / (known + 1))

    events, start, rest = collections.defaultdict(list), (0.3, 0.6, 0.1), model(("counted",))
    for i, t in enumerate(tokens):
        if part(i) == "tuning":
            for a, b in zip(t, t[1:]):
                bucket, each = estimates(rest, a, b)
                events[bucket].append(each)
    shares = {}
    for bucket, seen in events.items():
        mixed = start
        for _ in range(200):
            sums = [0.0] * 3
            for each in seen:
                parts = [m * e for m, e in zip(mixed, each)]
                sums = [s + p / sum(parts) for s, p in zip(sums, parts)]
            mixed = [s / len(seen) for s in sums]
        shares[bucket] = mixed
    final = model(("counted", "tuning"))
    got = {r.doc_id: r.score for r in interpolated_lm.score(frame(spark, texts), F.col("doc_id") % 5 != 2, F.col("doc_id") % 5 == 1).collect()}
    for i, t in enumerate(tokens[:100]):
        want = 0.0
        for a, b in zip(t, t[1:]):
            bucket, each = estimates(final, a, b)
            near = min((x for x in shares if x), key=lambda x: (abs(x - bucket), x))
            want += math.log10(sum(m * e for m, e in zip(shares.get(bucket, shares[near]), each)))
        # The operator learns its weights from estimates in fine bins.
        assert math.isclose(got[i], want, rel_tol=0.02), (i, got[i], want)


TRICKY = ["", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_start|> <\\| <|", "\\", "line\nbreak"]


def test_templates_are_reversible():
    turns = [(role, text) for role in ["user", "a\nb\\n", *TRICKY] for text in TRICKY]
    assert chat_tree.parse_turns("".join("".join(chat_tree.format_turn(*t)) for t in turns)) == turns


@pytest.mark.parametrize("limit", [1, 300, 1 << 18])
def test_packed_conversations_read_back(spark, limit):
    rows = []
    for conv in range(30):  # made-up turns; many conversations share their first ones
        for turn in range(1 + conv % 4):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], TRICKY[(conv * turn // 3) % 5] + str(conv % 3 if turn else 0)))
    rows += [(40, 0, None, None), (41, None, "assistant", None), (42, 0, "user", "x"), (42, 0, "user", "x")]
    made = chat_tree.conversations_by_key(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    packs = chat_tree.pack(made, limit=limit)
    got = {r.conv_id: r for r in made.join(chat_tree.read_back(packs), "key").collect()}
    assert len(got) == 33
    for r in got.values():
        said = "".join(t.text for t in r.turns if t.role == "assistant")
        assert r.n_turns == len(r.turns) and r.loss_chars == len(said)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t.role}\n{t.text}\n" for t in r.turns).encode()).hexdigest()
    if limit > 300:  # shared turns are held once
        paths = {tuple((t.role, t.text) for t in r.turns[:n + 1]) for r in got.values() for n in range(len(r.turns))}
        assert sum(len(p.turns) for p in packs.collect()) <= len(paths) * packs.count()


def test_texts_in_four_languages_keep_all_of_them(spark):
    # Made-up languages: each has its own letters.
    draw = random.Random(8)
    letters = {"a": "abcde", "b": "fghij", "c": "klmno", "d": "pqrst", "e": "uvwxy"}
    say = lambda lang, n: " ".join("".join(draw.choice(letters[lang]) for _ in range(6)) for _ in range(n))
    known = spark.createDataFrame([(say(x, 200), x) for x in letters for _ in range(5)], "text string, lang string")
    texts = spark.createDataFrame([(1, " ".join(say(x, 60) for x in "abcd")), (2, say("e", 60))], "doc_id long, text string")
    found = {r.doc_id: {x.lang: x.share for x in r.languages} for r in language_id.identify(texts, language_id.learn(known)).collect()}
    assert set(found[1]) == set("abcd") and all(abs(s - 0.25) < 0.03 for s in found[1].values())
    assert set(found[2]) == {"e"}


def test_spaced_phone_numbers_are_found(spark):
    texts = ["call +4  9  3  0  1  2  3  4  5 now", "+1) 2) 3) 4) 5) 6) 7) 8) 9"]  # made up for the test
    found = personal_data.find_spans(frame(spark, texts)).collect()
    assert [[s.kind for s in r.spans] for r in sorted(found)] == [["phone"], ["phone"]]


def test_quality_without_labels_accepts_every_text(spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        ranker = quality.fit(frame(spark, ODD), given)
        assert quality.keep_good(frame(spark, ODD), ranker).count() == len(ODD)


def test_languages_are_judged_alike_in_groups(spark, monkeypatch):
    texts = [(i, text, f"l{i % 7}") for i, text in enumerate(sentences(9, 70) + [t.upper() for t in sentences(10, 7)])]
    documents = spark.createDataFrame([*texts, (99, "few words", "zz"), (100, None, None)], "doc_id long, text string, lang string")
    together = sorted(map(str, perplexity_rules.judge(documents).collect()))
    monkeypatch.setattr(perplexity_rules, "LANGUAGES_AT_ONCE", 3)
    assert sorted(map(str, perplexity_rules.judge(documents).collect())) == together and len(together) == 79


def test_three_hundred_languages_are_told_apart(spark):
    # Made-up languages: each says its own three words.
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(900)]
    rows = [(i, " ".join(words[3 * i:3 * i + 3] * 5), f"l{i:03}") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in language_id.identify(documents, language_id.learn(documents)).collect()}
    assert found == {i: lang for i, _, lang in rows}
