"""The language of a text, from the words and letter sequences of labelled documents.

A word that the training documents hold is scored by its log frequency in each
language. For any other word the model falls back to its letter sequences: to
those of four letters that it knows, else to those of three, two or one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
# Letters with the marks (accents, vowel signs) behind them.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# A task forgets the unknown words it has scored when they reach this number.
CACHED_WORDS = 200_000
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Log frequency of each known term in each language.

    A row of ``scores`` belongs to each of ``words``, then to each of ``grams``
    (letter sequences).
    """

    languages: list[str]
    words: pa.Array
    grams: pa.Array
    scores: np.ndarray


def _grams(word: str, length: int) -> list[str]:
    """Letter sequences of a word; longer ones also tell where it begins and ends."""
    marked = f" {word} " if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _gram_columns(word: Column, length: int) -> Column:
    """``_grams`` as structs of kind and term."""
    marked = F.concat(F.lit(" "), word, F.lit(" ")) if length > 1 else word
    last = F.char_length(marked) - length + 1
    grams = F.transform(F.sequence(F.lit(1), last), lambda at: F.struct(
        F.lit(length).alias("kind"), F.substring(marked, at, F.lit(length)).alias("term")))
    return F.when(last > 0, grams).otherwise(F.slice(grams, 1, 0))


def _term_counts(sample: DataFrame) -> DataFrame:
    """kind (0: word, else length of a letter sequence), term, lang and n of texts (lang, text)."""
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD.pattern), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    terms = F.concat(F.array(F.struct(F.lit(0).alias("kind"), F.col("word").alias("term"))),
                     *(_gram_columns(F.col("word"), length) for length in range(1, LONGEST_GRAM + 1)))
    return (words.select("lang", "n", F.inline(terms)).groupBy("kind", "term", "lang").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn from text and lang of ``labelled``; rows without either are left out.

    A model needs no more than a sample: of larger inputs about ``sample_rows``
    documents are taken, chosen by a hash of the text, and rows that repeat
    count once. The model knows every word of the sample, so the sample bounds
    its size too.
    """
    usable = labelled.where("text is not null and lang is not null").select("lang", "text")
    rows = usable.count()
    if rows > sample_rows:
        usable = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * sample_rows // rows)
    counts = _term_counts(usable.distinct())
    found = (counts.groupBy("kind", "term").agg(F.sort_array(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
             .select("kind", "term", "by_lang.lang", "by_lang.n").toArrow().sort_by([("kind", "ascending"), ("term", "ascending")]))

    lists = found["lang"].combine_chunks()
    term_of, langs = lists.value_parent_indices().to_numpy(), lists.flatten().dictionary_encode()
    languages = sorted(langs.dictionary.to_pylist())
    place = np.array([languages.index(lang) for lang in langs.dictionary.to_pylist()], int)
    table = np.full((len(found), len(languages)), SMOOTHING)
    if len(found):
        table[term_of, place[langs.indices.to_numpy()]] += found["n"].combine_chunks().flatten().to_numpy()
    kinds = found["kind"].to_numpy()
    for kind in range(LONGEST_GRAM + 1):
        part = slice(*np.searchsorted(kinds, [kind, kind + 1]))
        table[part] = np.log(table[part] / table[part].sum(axis=0))
    terms, n_words = found["term"].combine_chunks(), int(np.searchsorted(kinds, 1))
    return LanguageModel(languages, terms[:n_words], terms[n_words:], table.astype(np.float32))


class Scorer:
    """Languages of texts; remembers the scores of the words that it meets."""

    def __init__(self, model: LanguageModel):
        self.languages, self.table = model.languages, model.scores
        self.grams = {gram: row for row, gram in enumerate(model.grams.to_pylist(), len(model.words))}
        self.words = {word: row for row, word in enumerate(model.words.to_pylist())}
        self.unknown: dict[str, np.ndarray] = {}

    def fall_back(self, word: str) -> np.ndarray:
        """One score per language for a word that the model doesn't know."""
        for length in range(LONGEST_GRAM, 0, -1):
            rows = [self.grams[g] for g in _grams(word, length) if g in self.grams]
            if rows:
                return self.table[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = list(map(self.words.get, words))
        known = [row for row in rows if row is not None]
        total = self.table[known].sum(axis=0, dtype=float)
        if len(known) < len(rows):
            if len(self.unknown) > CACHED_WORDS:
                self.unknown.clear()
            for word, row in zip(words, rows, strict=True):
                if row is None:
                    scores = self.unknown.get(word)
                    if scores is None:
                        scores = self.unknown[word] = self.fall_back(word)
                    total += scores
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def language(text: Column, model: LanguageModel) -> Column:
    """lang_pred and score (the language's probability given the words) of a text.

    A text that is null or has no letter is ``und`` with score 0, as is any
    text if the training rows named no language. Equal scores go to the
    language that sorts first. Rows that repeat get equal results.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)  # for one task, as it takes memory that later stages need
        for texts in batches:
            found = [scorer.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])

    return F.arrow_udf(run, "lang_pred string, score double")(text)
