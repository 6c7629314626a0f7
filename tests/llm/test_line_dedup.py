import random

import pytest

from gridflow.llm import line_dedup
from tests.llm.helpers import DOCS, documents, words


def plain_removed(texts, least):
    """Lines within a later copy of a run with enough words, by comparing all runs."""
    lines = [(i, t.split("\n")) for i, t in enumerate(texts) if t is not None]
    seen, removed = set(), {i: set() for i, _ in enumerate(texts)}
    for i, own in lines:
        for start in range(len(own)):
            count = 0
            for end in range(start + 1, len(own) + 1):
                count += len(own[end - 1].split())
                if count >= least:
                    run = tuple(own[start:end])
                    if run in seen:
                        removed[i].update(range(start, end))
                    seen.add(run)
    return removed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_comparison_of_all_runs(spark, seed):
    rng = random.Random(seed)
    lines = [" ".join(words(rng.choice([0, 1, 1, 2, 5, 9]), s)) for s in range(14)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(40)]
    texts += [texts[3], None, "", "\n\n\n", texts[4] + "\n" + texts[5], "\n".join([lines[3]] * 30)]
    rows = {r.doc_id: r for r in line_dedup.without_repeated_passages(documents(spark, texts), 12).collect()}
    expected = plain_removed(texts, 12)
    for i, text in enumerate(texts):
        assert {at for r in rows[i].removed for at in range(r.start, r.end)} == expected[i]
        assert rows[i].text == (text and "\n".join(t for at, t in enumerate(text.split("\n")) if at not in expected[i]))
        assert rows[i].note == "x"


def test_ids_that_repeat_or_are_null(spark):
    passage = " ".join(words(60, 7))
    rows = [(3, passage), (3, passage), (None, "a\n" + passage), (4, passage + "\nb"), (4, passage + "\nc")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    found = sorted((r.doc_id or 0, r.text) for r in line_dedup.without_repeated_passages(docs).collect())
    assert found == [(0, "a\n" + passage), (3, ""), (3, ""), (4, "b"), (4, "c")]


def test_empty_table(spark):
    assert line_dedup.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
