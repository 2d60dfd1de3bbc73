"""Stages of the corpus pipeline on small tables."""

import hashlib

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    # Texts made up for the test: 1 and 3 are near copies, 4 occurs twice.
    text = " ".join(f"word{i}" for i in range(100))
    rows = [("web", 3, text), ("web", 1, text + " more"), ("web", 2, "another text of seven words in all"),
            ("book", 4, "b other words here"), ("book", 4, "a few words here"), ("web", None, text), ("web", None, None),
            ("web", 5, None), ("web", 6, "")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == [(0, ""), (1, text + " more"), (2, "another text of seven words in all"),
                     (4, "a few words here"), (4, "b other words here"), (5, ""), (6, "")]


def test_benchmark_passages_go_from_rows_without_or_with_shared_ids(spark, scratch):
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"so {item} on"), (None, "clean"), (1, item), (1, "other"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (1, "other"), (2, "")]


def test_token_ids_come_with_the_digest_of_their_text(spark):
    texts = ["Zwei Wörter", "", "a  b\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = corpus_pipeline.to_token_ids(spark, docs, "")
    got = {r.doc_id: r.decoded_sha256 for r in docs.collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


def test_rows_keep_their_keys_whatever_the_tasks_are(spark, scratch):
    texts = [f"text {i} " + " ".join(f"w{(i * 7 + j) % 90}" for j in range(8)) for i in range(400)]
    rows = [(i % 3, t, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, _row long").repartition(5).write.parquet(f"{scratch}/docs")
    found = []
    for tasks in ("1", "7"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", tasks)
        try:
            keyed, key = corpus_pipeline.with_row_key(spark.read.parquet(f"{scratch}/docs"))
            found.append({r[key]: r.text for r in keyed.collect()})
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert key != "_row" and keyed.columns == ["doc_id", "text", "_row", key]
    assert found[0] == found[1] and len(found[0]) == 400


def test_all_stages_take_empty_tables(spark, scratch):
    for name, kind in (("documents", "doc_id long, text string, n_chars long"), ("labels", "doc_id long, quality int"),
                       ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], kind).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
