import os

from pyspark.sql import functions as F

import corpus_pipeline
from gridflow.llm import language_id
from tests.llm.helpers import DOCS, documents, words


def test_null_and_repeated_ids_leave_one_of_each_group(spark):
    a, b, c, d = (" ".join(words(300, seed)) for seed in range(4))
    rows = [(1, a), (1, a), (2, a),        # a repeated row and a copy
            (3, b), (None, b), (None, b),  # copies without an id
            (None, c), (None, c),          # no copy has an id
            (2, d), (5, None)]             # another text under the id of a copy that goes
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], DOCS)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    assert found == sorted([(1, a), (3, b), (None, c), (2, d), (5, None)], key=str)


def test_texts_with_letters_stay_if_no_language_is_named(spark):
    docs = documents(spark, ["some words", "漢字", "12 3.4!", "", None])
    assert docs.where(F.col("lang").isNotNull()).count() == 0
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "the thing thinks there", "en", None, "x"), (2, "und oder über", "de", None, "x"),
            (3, "oder und", None, None, "x"), (3, "oder und", None, None, "x"), (4, "²", "en", None, "x"), (5, None, "de", None, "x")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "de"), (3, "de"), (3, "de")]


def test_each_text_is_scored_once(spark, scratch, monkeypatch):
    class Logged(language_id.Scorer):
        def predict(self, text):
            with open(os.path.join(scratch, "scored"), "a") as log:
                log.write(text + "\n")
            return super().predict(text)

    monkeypatch.setattr(language_id, "Scorer", Logged)
    rows = [(1, "the thing", "en", None, "x"), (2, "und oder", None, None, "x"), (3, "12", "en", None, "x")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    with open(os.path.join(scratch, "scored")) as log:
        assert sorted(log.read().splitlines()) == ["12", "the thing", "und oder"]


def corpus(spark, folder, rows):
    """A data folder with made-up documents and a benchmark of one item."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, note string")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, " ".join(words(40, 99)))], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    return folder


def test_all_stages_in_turn(spark, scratch):
    texts = [" ".join(words(100, seed)) for seed in range(30)]
    rows = [(i, text, "aa", "ab"[i % 2], 0, "x") for i, text in enumerate(texts)]
    rows += [(100, texts[0], None, "a", 0, "x"), (101, "1 2 3", "aa", "a", 0, "x"), (102, None, None, None, None, None),
             (103, texts[1][:200] + " " + " ".join(words(40, 99)) + " " + texts[2][:200], "aa", "b", 0, "x")]
    files = corpus_pipeline.run(spark, corpus(spark, scratch, rows))
    found = {r.doc_id for r in files.collect()}
    # The smaller source is taken whole; copies, texts without letters and the benchmark's passage are gone.
    assert found <= set(range(30)) and len(found) > 15
    assert files.where("n_tokens < 2").count() == 0


def test_an_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, corpus(spark, scratch, [])).count() == 0
