import hashlib
import re

from gridflow.llm.fill_in_middle import fill_in_middle, restore
from tests.llm.helpers import DOCS, documents, words

# Made-up texts: markers within, characters beyond 16 bits, signs that patterns and replacements give a meaning.
TEXTS = [None, "", "a", " ", "one two, three!", "naïve 🙂🙂 漢字 x", "a <P> b", "<S>", "<M", "$1 \\2 \\E {3} a$", "line\r\n\n two\u0085  end\n",
         "<" * 5 + "S>" + ">" * 5, " ".join(words(30_000, 1)), "x" * 300_000, ".,;" * 50_000]


def plain_form(doc_id, text, seed=1):
    """What a text becomes, worked out unit by unit."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_form_and_round_trips(spark):
    texts = TEXTS * 12
    found = fill_in_middle(documents(spark, texts))
    rows = found.withColumn("restored", restore(found.output, found.form)).orderBy("doc_id").collect()
    forms = set()
    for r, (doc_id, text) in zip(rows, enumerate(texts), strict=True):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_form(doc_id, text)
        assert r.restored == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(7, "a b c", None, None, "x")] * 2 + [(None, "a b c", None, None, "x")]
    odd = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"lang": "output", "source": "form", "note": "n"})
    assert fill_in_middle(odd).count() == 3


def test_shares(spark):
    docs = documents(spark, ["some words here"] * 2000)
    count = {r.form: r["count"] for r in fill_in_middle(docs, share=50, suffix_first=50).groupBy("form").count().collect()}
    assert all(abs(count[form] - expected) < 120 for form, expected in (("plain", 1000), ("psm", 500), ("spm", 500)))
    assert {r.form for r in fill_in_middle(docs, share=0).select("form").distinct().collect()} == {"plain"}
