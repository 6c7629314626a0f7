"""The operators applied to the tables of a data folder.

Every job takes (spark, folder) and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Vocabulary files are found in
``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import (decontamination, fill_in_middle, language_id, line_dedup, mixing, neighbours, sharding, simhash,
                          token_counts, token_files, url_filter, warc)
from gridflow.llm.storage import stored
from gridflow.sources.tables import read_table

# Hosts and paths that the url filter blocks or lets through by default.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Ends every document in token files.
END_ID = 1
SHARDS = 24


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors_job(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest vectors of every row whose vec_id is divisible by ``every``."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that agree with a benchmark item."""
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts_job(spark: SparkSession, folder: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    listed = spark.createDataFrame(list((rules or URL_RULES).items()), "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listed)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and list the records that the archives then hold."""
    files = warc.write_archives(read_table(spark, folder, "pages"))
    def page(name: str) -> Column:
        return F.regexp_extract(name, "(-?[0-9]+)>$", 1).try_cast("long")

    return warc.read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", page("refers_to").alias("refers_to"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = stored(read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words")), "document-sizes")
    taken = mixing.take(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), F.col("words"))
    return taken.select("doc.doc_id", "size", "source_size", "target", "taken")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return line_dedup.without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_id.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def token_files_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files, and list the documents that the files then hold."""
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"),
                                             tokenizer_file(WORD_TOKENIZER, tokenizers), END_ID)
    return token_files.read_token_files(manifest)


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with hashes of the new and the restored text."""
    found = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    output, restored = F.col("output"), fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def shards_job(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, in shards of nearly equal numbers of bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        (F.octet_length(text) + 8).cast("long").alias("size"))
    return sharding.assign_shards(docs, shards, F.col("size"), F.col("text_hash")).select(
        "record.doc_id", "size", "record.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
