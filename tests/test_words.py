import pytest

from thermoflow.operators import words


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, "f.txt", i + 1, l) for i, l in enumerate(lines)],
                                 "line_id long, path string, line_no long, line string")


@pytest.mark.parametrize("line, expected", [
    ("WaWWbW", ["", "a", "b"]),
    ("WW", []),
    ("", [""]),
    ("hello world", ["hello world"]),
])
def test_literal_w_split(spark, line, expected):
    got = [r["word"] for r in words.tokenize(lines_frame(spark, [line]), "W+")
           .orderBy("position").collect()]
    assert got == expected


def test_word_count_default_pattern(spark):
    df = lines_frame(spark, ["hello world", "hello spark", "hello stream"])
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"hello": 3, "world": 1, "spark": 1, "stream": 1}


def test_non_ascii_separates_and_case_matters(spark):
    df = lines_frame(spark, ["Kapee KAPEE kapee", "naïve", "  lead", ""])
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"Kapee": 1, "KAPEE": 1, "kapee": 1, "na": 1, "ve": 1, "lead": 1, "": 2}


def test_running_word_count(spark):
    df = lines_frame(spark, ["hello world", "hello spark", "hello stream"])
    got = sorted((r["line_id"], r["position"], r["word"], r["count"])
                 for r in words.running_word_count(df).collect())
    assert got == [(1, 0, "hello", 1), (1, 1, "world", 1), (2, 0, "hello", 2), (2, 1, "spark", 1),
                   (3, 0, "hello", 3), (3, 1, "stream", 1)]


def test_top_words_ties_by_word(spark):
    df = lines_frame(spark, ["b a c", "b a", "d"])
    got = [(r["rank"], r["word"], r["count"]) for r in words.top_words(df, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
