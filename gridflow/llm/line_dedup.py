"""Removal of passages that repeat across documents, line by line.

The lines of all documents form one long sequence. Ranks of its suffixes are made
by prefix doubling: the rank of a run of 2n lines comes from sorting the pair of
ranks of its halves. Suffixes of one rank share at least that many lines; they
are an interval of the suffix array, and only intervals of two or more suffixes
are carried on.

A passage is a run of lines with at least ``min_words`` words that is found in
such an interval more than once. Its first copy stays; later ones are removed.
Every longer repeated run is made of the shortest such passages, so only those
are looked up: for each line the shortest passage that begins with it, and the
shortest that ends with it.

Only whole, identical lines count. Of a passage that begins or ends inside a
line, that line stays in every document, and so does the whole passage if its
other lines have fewer than ``min_words`` words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.joins import join_to_groups
from gridflow.llm.mixing import word_count
from gridflow.llm.storage import stored

DOC = ["doc", "copy"]
NO_ID = -(1 << 63)


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with its key: the id, and a hash of the text in case ids repeat."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "copy": F.xxhash64("text")})


def _ranked(rows: DataFrame, parts: list[str]) -> DataFrame:
    """rank of every combination of ``parts`` that occurs more than once, ascending with them, and its members."""
    repeated = rows.groupBy(*parts).agg(F.count("*").alias("members")).where("members > 1")
    return stored(repeated.orderBy(*parts).withColumn("rank", F.monotonically_increasing_id()), "suffix-ranks")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once: key, at (line number), words and rank."""
    lines = docs.select(*DOC, F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        *DOC, "at", F.xxhash64("line").alias("line"), F.crc32("line").alias("check"), word_count(F.col("line")).alias("words"))
    lines = stored(lines, "lines")
    found = join_to_groups(lines, _ranked(lines, ["line", "check"]), ["line", "check"], lines.count()).select(*DOC, "at", "words", "rank")
    return stored(found.repartition(*DOC).distinct(), "repeated-lines")


def _bound(at: Column | str, words: Column | str) -> Column:
    """A place between two lines, and the words before it."""
    at, words = (F.col(c) if isinstance(c, str) else c for c in (at, words))
    return F.struct(at.alias("at"), words.alias("words"))


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages of repeated lines: key, start and end (exclusive)."""
    order = Window.partitionBy(*DOC).orderBy("at")
    runs = lines.withColumn("run", F.col("at") - F.row_number().over(order))
    in_run = Window.partitionBy(*DOC, "run")
    upto = F.sum("words").over(in_run.orderBy("at"))
    bounds = runs.select(*DOC, "run", "at", (upto - F.col("words")).alias("before"), upto.alias("upto"),
                         F.lead("at").over(in_run.orderBy("at")).isNull().alias("last")).select(
        *DOC, "run", F.inline(F.when(F.col("last"), F.array(_bound("at", "before"), _bound(F.col("at") + 1, "upto")))
                              .otherwise(F.array(_bound("at", "before")))))
    # A passage from a bound ends at the first bound with min_words more words, and the other way round.
    events = bounds.select(*DOC, "run", "at", F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("words").alias("words")),
        F.struct(F.lit(1).alias("kind"), (F.col("words") + min_words).alias("words")),
        F.struct(F.lit(2).alias("kind"), (F.col("words") - min_words).alias("words")))))
    bound = F.when(F.col("kind") == 0, F.col("at"))
    end = F.min(bound).over(in_run.orderBy(F.desc("words"), "kind").rowsBetween(Window.unboundedPreceding, 0))
    start = F.max(bound).over(in_run.orderBy("words", "kind").rowsBetween(Window.unboundedPreceding, 0))
    pairs = events.select(*DOC, "kind", "at", end.alias("end"), start.alias("start")).where("kind > 0")
    return pairs.select(*DOC, F.when(F.col("kind") == 1, F.col("at")).otherwise(F.col("start")).alias("start"),
                        F.when(F.col("kind") == 1, F.col("end")).otherwise(F.col("at")).alias("end")).where(
        "start is not null and end is not null").distinct()


def _later_copies(lines: DataFrame, passages: DataFrame) -> DataFrame:
    """Those passages that an earlier document, or an earlier place, has too."""
    lengths = passages.withColumn("lines", F.col("end") - F.col("start")).withColumn(
        "depth", F.floor(F.log2(F.col("lines").cast("double"))).cast("int"))
    lengths = stored(lengths, "passages")
    deepest = lengths.agg(F.max("depth")).first()[0]
    ranks, named = lines.select(*DOC, "at", "rank"), []
    for depth in range(0 if deepest is None else deepest + 1):
        half = 1 << depth
        # A passage is named by the ranks of its first and its last 2 ** depth lines.
        first = ranks.select(*DOC, F.col("at").alias("start"), F.col("rank").alias("first"))
        last = ranks.select(*DOC, (F.col("at") + half).alias("end"), F.col("rank").alias("last"))
        named.append(lengths.where(F.col("depth") == depth).join(first, [*DOC, "start"]).join(last, [*DOC, "end"])
                     .select(*DOC, "start", "end", "lines", "first", "last"))
        if depth < deepest:
            ahead = Window.partitionBy(*DOC).orderBy("at").rangeBetween(half, half)
            pairs = stored(ranks.select(*DOC, "at", F.col("rank").alias("left"), F.max("rank").over(ahead).alias("right"))
                           .where("right is not null"), "suffix-pairs")
            ranks = stored(join_to_groups(pairs, _ranked(pairs, ["left", "right"]), ["left", "right"], pairs.count()).select(*DOC, "at", "rank"),
                           "suffixes")
    if not named:
        return passages
    place = F.struct(*DOC, "start")
    named = stored(reduce(DataFrame.union, named), "named-passages")
    name = ["lines", "first", "last"]
    earliest = named.groupBy(*name).agg(F.min(place).alias("earliest"), F.count("*").alias("members"))
    return join_to_groups(named, earliest, name, named.count()).where(place > F.col("earliest")).select(*DOC, "start", "end")


def _merged(ranges: DataFrame) -> DataFrame:
    """removed: the ranges of each document as an array, those that touch or overlap as one."""
    before = Window.partitionBy(*DOC).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*DOC).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    return (ranges.withColumn("fresh", fresh).withColumn("part", F.sum("fresh").over(upto))
            .groupBy(*DOC, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")))


def _left(text: Column, removed: Column) -> Column:
    """The text without the removed lines."""
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.exists(removed, lambda r: (r.start <= at) & (at < r.end)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """docs (doc_id, text and others) with later copies of repeated passages removed from their texts.

    Adds removed: the ranges of line numbers (start, and end exclusive) that
    went, empty if none did. Earlier means a smaller doc_id, then an earlier
    line; a null doc_id comes first. A text of which nothing is left is empty; a
    null text stays null. Rows that repeat doc_id and text are one document and
    get the same result. A column named removed is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    lines = _lines(_keyed(docs.select("doc_id", "text")))
    removed = _merged(_later_copies(lines, _passages(lines, min_words)))
    joined = _keyed(rows).join(removed, DOC, "left")
    empty = F.array().cast("array<struct<start: int, end: int>>")
    result = joined.select(F.col("row").withField("text", _left(F.col("text"), F.col("removed")))
                           .withField("removed", F.coalesce("removed", empty)).alias("row"))
    return result.select("row.*")
