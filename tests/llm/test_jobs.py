"""Every job on a small folder with odd rows: its columns, and a row for each row it reads."""

import os

import pytest

from gridflow.llm import jobs

JOBS = {
    jobs.url_verdicts_job: ("pages", "page_id host path rule verdict"),
    jobs.archive_pages_job: ("pages", "page_id payload_bytes payload_digest record_type refers_to"),
    jobs.source_mix_job: ("documents", "doc_id size source_size target taken"),
    jobs.near_duplicates_job: ("documents", "doc_id fingerprint component_id"),
    jobs.languages_job: ("documents", "doc_id held_out lang_pred score"),
    jobs.token_files_job: ("documents", "doc_id start n_tokens ids_crc32"),
    jobs.token_counts_job: ("documents", "doc_id n_bytes n_tokens over_limit"),
    jobs.fill_in_middle_job: ("documents", "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"),
    jobs.shards_job: ("documents", "doc_id size text_crc32 law shard slot grown_shard"),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_row_for_each_row(spark, odd, job):
    table, columns = JOBS[job]
    key = columns.split()[0]
    given = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    found = job(spark, odd)
    assert set(columns.split()) <= set(found.columns)
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in given.select(key).collect())


def test_neighbours_of_every_twentieth_vector(spark, odd):
    rows = jobs.nearest_vectors_job(spark, odd).collect()
    assert rows and all(r.query_id % 20 == 0 and r.query_id != r.vec_id and 1 <= r.rank <= 20 for r in rows)


def test_benchmark_passages_are_found(spark, sf01):
    found = jobs.benchmark_overlaps_job(spark, sf01)
    assert found.columns == ["doc_id", "item_id", "first_word", "words", "agreeing"] and found.count() > 0
