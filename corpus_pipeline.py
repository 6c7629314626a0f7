"""From raw documents to token files, in five stages.

Each stage reads what the one before it has written: documents in a known
language, one document of each group of near-duplicates, those without passages
of the benchmark, a mix of the sources by weight, and that mix as token files.

    python corpus_pipeline.py /data/corpus --out /data/corpus-manifest
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import decontamination, language_id, mixing, simhash, token_files
from gridflow.llm.jobs import END_ID, SOURCE_WEIGHTS, WORD_TOKENIZER, tokenizer_file
from gridflow.llm.storage import stored
from gridflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; those without any letters go.

    The language found in the text is filled in where ``lang`` is missing. If no
    document names its language, there is none to learn from: every text with
    letters stays, and ``lang`` stays missing. Rows that repeat all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Exploded from an array of one: Spark would move a filter on a plain column below it, and score every text twice.
    found = docs.select(F.struct("*").alias("doc"), F.explode(F.array(
        language_id.language(F.col("text"), model)["lang_pred"])).alias("found"))
    lang = F.coalesce("doc.lang", "found").alias("lang")
    return found.where(F.col("found") != language_id.UNDETERMINED).select(
        *(lang if name == "lang" else F.col("doc")[name].alias(name) for name in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id.

    A document without an id stays only if no other of its group has one. Of
    different texts with the same id, the one with the smaller hash comes first;
    of rows that repeat id and text, any one stays. Texts that aren't alike all
    stay, also if they share an id.
    """
    # The rows are written with their numbers, so that a number means the same row in both uses.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "numbered")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("hash"), "number")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "doc.text"))
    later = groups.where("doc_id.number != component_id.number").select("doc_id.number")
    return rows.join(later, "number", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark; null and empty texts share none.

    Rows that repeat stay or go together.
    """
    return decontamination.without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed by weight; a document taken twice has two rows.

    A missing source counts as a source of its own. Texts without words take no
    part, so a table of only such texts gives an empty mix.
    """
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and what they hold: one row for each document given, also if ids repeat."""
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file(WORD_TOKENIZER), END_ID))


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("folder", help="data folder with the tables documents and benchmark")
    parser.add_argument("--out", required=True, help="new folder for the list of tokenised documents (parquet)")
    args = parser.parse_args()
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
