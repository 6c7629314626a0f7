import math
import os
from collections import Counter

from pyspark.sql import functions as F

from gridflow.llm import language_id
from gridflow.llm.jobs import languages_job
from tests.llm.helpers import DOCS, documents, words


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = languages_job(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right >= 0.97 * total


def predicted(spark, texts, model):
    result = documents(spark, texts).select("doc_id", language_id.language(F.col("text"), model).alias("l")).orderBy("doc_id")
    return [(r.l.lang_pred, r.l.score) for r in result.collect()]


def test_unseen_words_fall_back_to_letters(spark):
    rows = [(1, "the thing thinks there", "en", "", ""), (2, "und oder über", "de", "", ""), (3, None, "fr", "", ""), (4, "x", None, "", "")]
    model = language_id.train(spark.createDataFrame(rows, DOCS))
    assert model.languages == ["de", "en"]
    found = predicted(spark, ["THE", "thin", "undo", "qqq", "漢字", "", None, "12 3.4!", "² ½ Ⅷ ́", "the " * 50_000], model)
    assert [f[0] for f in found] == ["en", "en", "de", "de", "de", "und", "und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in found) and found[4][1] == 0.5 and found[5][1] == 0


def test_words_keep_their_marks():
    assert language_id.WORD.findall("हिन्दी भाषा, l'été2x") == ["हिन्दी", "भाषा", "l", "été", "x"]


def plain_prediction(labelled, text):
    """The language of a text, scored term by term from plain counts."""
    def terms(word):
        yield 0, word
        for length in (1, 2, 3, 4):
            marked = word if length == 1 else f" {word} "
            yield from ((length, marked[i:i + length]) for i in range(len(marked) - length + 1))

    counts = {lang: Counter(t for text, own in labelled if own == lang for w in text.split() for t in terms(w))
              for _, lang in labelled}
    known = {t for c in counts.values() for t in c}
    size = Counter(kind for kind, _ in known)

    def log_frequency(term, lang):
        total = sum(n for (kind, _), n in counts[lang].items() if kind == term[0])
        return math.log((counts[lang][term] + 0.5) / (total + 0.5 * size[term[0]]))

    totals = dict.fromkeys(sorted(counts), 0.0)
    for word in text.split():
        levels = [[t for t in terms(word) if t[0] == kind and t in known] for kind in (0, 4, 3, 2, 1)]
        used = next((level for level in levels if level), [])
        for lang in totals:
            totals[lang] += sum(log_frequency(t, lang) for t in used) / max(1, len(used))
    best = max(totals, key=totals.get)
    return best, 1 / sum(math.exp(t - totals[best]) for t in totals.values())


def test_scores_equal_plain_counts(spark):
    labelled = [(" ".join(words(12, seed)), "abc"[seed % 3]) for seed in range(9)]
    model = language_id.train(spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(labelled)], DOCS))
    texts = [" ".join(words(5, seed)) for seed in range(20, 50)] + ["kexx", "bal bal"]
    for (lang, score), text in zip(predicted(spark, texts, model), texts, strict=True):
        expected = plain_prediction(labelled, text)
        assert lang == expected[0] and abs(score - expected[1]) < 1e-4


def test_no_labelled_rows(spark):
    model = language_id.train(spark.createDataFrame([], DOCS))
    assert documents(spark, ["a"]).select(language_id.language(F.col("text"), model)["lang_pred"]).first()[0] == "und"


def test_sampled_training_is_repeatable(spark):
    docs = documents(spark, [f"word{'abcdefg'[i % 7]} only{i}" for i in range(500)] * 2).withColumn("lang", F.lit("en"))
    a, b = (language_id.train(d, sample_rows=100) for d in (docs, docs.repartition(3)))
    assert a.words.equals(b.words) and a.grams.equals(b.grams) and (a.scores == b.scores).all()


def test_every_word_of_the_sample_is_known(spark):
    docs = documents(spark, ["common " * 100 + f"rare{'abcdefghij'[i]}" for i in range(10)]).withColumn("lang", F.lit("en"))
    assert len(language_id.train(docs).words) == 11
