import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as hnp
from tokenizers import Tokenizer

from gridflow.llm import simple8b, token_files
from gridflow.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from gridflow.llm.token_counts import PairMerger, token_counts
from tests.llm.helpers import DOCS, documents

TEXTS = [None, "", " ", "  two  spaces ", "a", "Hello, World!\n\tNew line", "naïve café ﬁ e\u0301", "漢字かな 🙂👩‍👩‍👧 \u0308x", "<s> </s> <unk> <0x41>",
         "<|endoftext|> a<|startoftext|>b", "▁▁ x▁y", "1234567 3.14", "it's we'LL ΑΣ ΑΣ. İ", "x" * 5000, "ab " * 70_000, "\x00 \x85\u2003z\r\n"]


@pytest.fixture(scope="module")
def merger():
    return PairMerger(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@settings(deadline=None, max_examples=300)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" ▁theinrsaTHE\n.,é"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_merging_counts_as_the_library(merger, pieces, text):
    assert merger.count(text) == len(pieces.encode(text))


def test_token_counts(spark, pieces):
    rows = token_counts(documents(spark, TEXTS), tokenizer_file(PIECE_MODEL)).orderBy("doc_id").collect()
    expected = [(len((t or "").encode()), len(pieces.encode(t or ""))) for t in TEXTS]
    assert [(r.n_bytes, r.n_tokens) for r in rows] == expected
    assert [r.over_limit for r in rows] == [n > 4096 for _, n in expected]
    assert token_counts(spark.createDataFrame([], DOCS), tokenizer_file(PIECE_MODEL)).count() == 0


@given(hnp.arrays(np.uint64, st.integers(0, 300), elements=st.one_of(
    st.integers(0, 1), st.integers(0, 50_000), st.integers((1 << 60) - 2, (1 << 60) + 2), st.integers(0, (1 << 64) - 1))))
def test_simple8b_round_trip(values):
    assert (simple8b.decode(*simple8b.encode(values)) == values).all()


def test_simple8b_packs_small_numbers():
    assert len(simple8b.encode(np.ones(600, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(300, 49_000, np.uint64))[0]) == 100


@settings(deadline=None, max_examples=200)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" theinrsTHE'\n.,é\u0301<|>"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_chunks_give_the_ids_of_the_whole_text(text):
    encoder = _encoder()
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def _encoder(known=[]):
    if not known:
        known.append(token_files.ChunkEncoder(tokenizer_file(WORD_TOKENIZER)))
    return known[0]


def test_token_files_round_trip(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    docs = documents(spark, TEXTS * 3).repartition(5)
    manifest = token_files.write_token_files(docs, tokenizer_file(WORD_TOKENIZER), 1, file_bytes=100_000)
    assert manifest.count() > 3
    rows = token_files.read_token_files(manifest).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, TEXTS * 3, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert manifest.agg({"documents": "sum", "tokens": "sum"}).first().asDict() == {
        "sum(documents)": len(rows), "sum(tokens)": start}
    sizes = [os.path.getsize(token_files.filesystem(r.path)[1]) for r in manifest.collect()]
    assert sum(sizes) < 4 * start


def test_token_files_of_odd_ids(spark):
    rows = [(None, "b"), (None, "a"), (7, "c"), (7, "c"), (-1, None)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    read = lambda df: token_files.read_token_files(token_files.write_token_files(df, tokenizer_file(WORD_TOKENIZER), 1))
    assert [(r.doc_id, r.start) for r in read(docs).orderBy("start").collect()] == [(None, 0), (None, 2), (-1, 4), (7, 5), (7, 7)]
    assert read(docs.limit(0)).count() == 0


def test_a_process_loads_the_tokenizer_once():
    encoders = [token_files.ChunkEncoder(tokenizer_file(WORD_TOKENIZER)) for _ in range(2)]
    assert encoders[0].tokenizer is encoders[1].tokenizer
