"""Text jobs over a folder of small tables: their folds, digests and settings.
All texts, labels, addresses and numbers here are made up for the tests."""

import hashlib
import random
import struct
import zlib

import pytest

from thermoflow.llm import byte_bpe, queries, sharding


def words(draw, letters, n):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(3, 7))) for _ in range(n))


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def write_tables(spark, folder, texts, langs, marks, items=()):
    """documents, labels (quality and toxic as in ``marks``) and benchmark."""
    spark.createDataFrame(list(zip(range(len(texts)), texts, langs)), "doc_id long, text string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, m, m) for i, m in enumerate(marks)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Twice the same documents; in the second folder, what is held out is marked wrongly."""
    draw = random.Random(21)
    texts, langs, marks = [], [], []
    for i in range(160):
        texts.append(words(draw, "abcde" if i % 2 else "fghij", 40))
        langs.append("xa" if i % 2 else "xf")
        marks.append(int(i % 4 < 2))
        if not marks[-1]:
            texts[-1] = texts[-1].upper().replace(" ", "!! ")
    made = [write_tables(spark, tmp_path_factory.mktemp("right"), texts, langs, marks)]
    langs = [{"xa": "xf", "xf": "xa"}[x] if fold(i, 3) == 1 else x for i, x in enumerate(langs)]
    wrong = [1 - m if fold(i, 4) == 2 else m for i, m in enumerate(marks)]
    made.append(write_tables(spark, tmp_path_factory.mktemp("wrong"), texts, langs, wrong))
    return made, marks


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_scores_never_see_held_out_labels(spark, folders, job):
    made, marks = folders
    right, wrong = ({r.doc_id: r for r in job(spark, folder).collect()} for folder in made)
    assert right == wrong and len(right) == len(marks)
    assert all(r.held_out == (fold(i, 4) == 2) for i, r in right.items())
    assert all(r.predicted == marks[i] for i, r in right.items() if r.held_out)


def test_languages_never_see_held_out_documents(spark, folders):
    right, wrong = ({r.doc_id: (r.held_out, r.lang_pred, r.score) for r in queries.document_languages(spark, folder).collect()}
                    for folder in folders[0])
    assert right == wrong
    assert all(r[:2] == (fold(i, 3) == 1, "xa" if i % 2 else "xf") for i, r in right.items())


def test_log_probabilities_count_only_training_texts(spark, folders):
    rows = queries.text_log_probabilities(spark, folders[0][0]).collect()
    assert all(r.held_out == (fold(r.doc_id, 7) == 2) and r.n_tokens == 41 for r in rows)
    assert {r.train_tokens for r in rows} == {41 * sum(not r.held_out for r in rows)}


def test_digests_of_tokens_spans_and_benchmark_items(spark, tmp_path):
    import tiktoken

    item = "one two three four five six seven eight nine ten eleven"
    texts = [None, "", "mail a@b.cd or 10.0.0.1", f"so {item} on, {item}", "Zwei  Wörter"]
    folder = write_tables(spark, tmp_path, texts, ["en"] * 5, [1] * 5, ["short item", item, *["x"] * 8, item])
    digest = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()

    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})
    tokens = {r.doc_id: r for r in queries.token_ids(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert tuple(tokens[i]) == (i, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text or ""))

    spans = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert spans[2].spans == "email:5:11,ip:15:23" and spans[2].base_sha256 == digest(spans[2].spans)
    assert (spans[2].n_email, spans[2].n_ip, spans[2].n_card, spans[2].n_phone) == (1, 1, 0, 0)
    assert all(spans[i].spans == "" and spans[i].base_sha256 == digest("") for i in (0, 1, 3, 4))

    hits = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert tuple(hits[3]) == (3, 24, 22, 2, digest("1,10"), True)
    assert all(tuple(hits[i])[2:] == (0, 0, digest(""), False) for i in (0, 1, 2, 4))


def least_capacity(sizes, shards):
    """The smallest largest sum of at most ``shards`` runs of ``sizes``, by trying all cuts."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min([best[end]] + [max(best[start], sum(sizes[start:end])) for start in range(end)]) for end in range(len(best))]
    return best[-1]


@pytest.mark.parametrize("seed, shards", [(1, 2), (2, 5), (3, 9)])
def test_the_largest_shard_is_as_small_as_can_be(spark, seed, shards):
    draw = random.Random(seed)
    texts = ["x" * draw.randint(0, 400) + str(draw.randint(0, 25)) for _ in range(45)] + ["copy " * 30] * 12
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = documents.selectExpr("xxhash64(text) AS key", "length(text) + 16 AS size").groupBy("key").sum("size")
    sizes = [r[1] for r in sorted(groups.collect())]
    got = sharding.shard_by_bytes(documents, shards=shards).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in got) == least_capacity(sizes, shards)
