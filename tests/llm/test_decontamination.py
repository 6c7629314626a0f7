import unicodedata
from itertools import combinations

from gridflow.llm import decontamination as d
from tests.llm.helpers import DOCS, documents, words

BENCHMARK = "item_id long, text string"


def test_masks_miss_no_window_with_two_other_words():
    for changed in combinations(range(d.WINDOW), d.WINDOW - d.AGREEING):
        assert any(all(mask[i] == "0" or at + i not in changed for i in range(len(mask)))
                   for mask in d.MASKS for at in range(d.WINDOW - len(mask) + 1))


def test_short_masks_miss_no_item_with_one_other_word():
    for length in range(d.SHORT_WINDOW, d.WINDOW):
        for changed in range(length):
            assert any(all(mask[i] == "0" or at + i != changed for i in range(len(mask)))
                       for mask in d.SHORT_MASKS for at in range(length - len(mask) + 1))


def test_one_word_of_a_short_item_may_be_replaced():
    for length in range(5, 13):
        item = [f"w{i}" for i in range(length)]
        index = d.BenchmarkIndex([(1, " ".join(item).encode())])
        for at in range(length):
            text = ["before", *item[:at], "other", *item[at + 1:], "after"]
            found = index.search(" ".join(text).encode())
            assert found == ([{"item_id": 1, "first_word": 1, "words": length, "agreeing": length - 1}] if length >= 8 else [])
            text[1 + (at + 1) % length] = "another"
            assert index.search(" ".join(text).encode()) == []


def replaced(passage, step):
    return [("other" if i % step == step - 1 else w) for i, w in enumerate(passage)]


def test_passages_are_found_and_clean_documents_left(spark):
    items = [words(40, 1), words(13, 2), words(7, 3), words(3, 4)]
    texts = [
        " ".join(words(50, 10) + items[0] + words(50, 11)),            # whole item
        " ".join(words(30, 12) + replaced(items[0], 7) + words(9, 13)),  # every seventh word replaced
        " ".join(items[0][5:25]).upper() + "!",                         # a part, in capitals
        ", ".join(items[1]),
        "\n".join(words(5, 14) + items[2]),
        " ".join(words(500, 15)),                                       # clean
        " ".join(items[2][:6] + words(20, 16)),                         # less than the short item
        " ".join(items[3] * 3),                                         # too short to be searched for
        None, "",
    ]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")], BENCHMARK)
    rows = d.benchmark_overlaps(docs, benchmark).collect()
    found = {(r.doc_id, r.item_id): (r.first_word, r.words, r.agreeing) for r in rows}
    assert found.keys() == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 2)}
    # Up to two chance words at either end still leave enough that agree.
    first, length, agreeing = found[0, 0]
    assert 48 <= first <= 50 and 40 <= length <= 44 and agreeing >= 40
    assert found[2, 0] == (0, 20, 20) and found[4, 2] == (5, 7, 7)
    assert sorted(r.doc_id for r in d.without_overlaps(docs, benchmark).collect()) == [5, 6, 7, 8, 9]


def test_case_and_form_of_accented_letters_do_not_count(spark):
    item = " ".join(w.replace("a", "é").replace("o", "ΐ").replace("u", "ß") for w in words(30, 5))
    docs = documents(spark, [item.upper(), unicodedata.normalize("NFD", item), item.replace("é", "e")])
    benchmark = spark.createDataFrame([(37, item)], BENCHMARK)
    found = {(r.doc_id, r.item_id, r.words, r.agreeing) for r in d.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 37, 30, 30), (1, 37, 30, 30)}
    assert [r.doc_id for r in d.without_overlaps(docs, benchmark).collect()] == [2]


def test_benchmark_in_several_passes(spark, monkeypatch):
    items = [words(20, i) for i in range(12)]
    docs = documents(spark, [" ".join(w) for w in items] + [" ".join(words(90, 99))])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], BENCHMARK)
    monkeypatch.setattr(d, "PASS_BYTES", 400)
    assert {(r.doc_id, r.item_id) for r in d.benchmark_overlaps(docs, benchmark).collect()} == {(i, i) for i in range(12)}
    assert [r.doc_id for r in d.without_overlaps(docs, benchmark).collect()] == [12]


def test_repeated_items_are_collected_once(spark, monkeypatch):
    texts = [" ".join(words(20, i)) for i in range(3)]
    rows = [(i, texts[0]) for i in range(50)] + [(None, texts[1]), (7, texts[1]), (7, texts[1]), (60, texts[2])]
    docs, benchmark = documents(spark, texts[:2]), spark.createDataFrame(rows, BENCHMARK)
    collected, build = [], d.BenchmarkIndex.__init__
    monkeypatch.setattr(d.BenchmarkIndex, "__init__", lambda self, items: collected.extend(items) or build(self, items))
    found = [(r.doc_id, r.item_id) for r in d.benchmark_overlaps(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(0, i) for i in range(50)] + [(1, None), (1, 7), (1, 7)], key=str)
    assert sorted(text.decode() for _, text in collected) == sorted(texts)


def test_empty_tables(spark):
    docs, none = documents(spark, ["a b c"]), spark.createDataFrame([], BENCHMARK)
    assert d.benchmark_overlaps(docs, none).collect() == []
    assert d.without_overlaps(docs, none).count() == 1
    assert d.without_overlaps(spark.createDataFrame([], DOCS), none).count() == 0
