"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random but
repeatable order, and are taken in that order until the budget is used up; a
source that is too small for its budget starts over from its first document.

The order is that of a hash. Running totals come in two steps: totals of ranges
of the hash, then of the documents within a range. Ranges are even however
large a source is, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Each source's documents are summed up in 2 ** RANGE_BITS ranges of their hash.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """source and weight: the weights repeat over the sources in code point order, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))  # one row for each source
    place = (F.row_number().over(order) - 1) % len(weights)
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """tag, source_size and target of each source.

    Together the sources get ``share`` of all words, by weight, but none more
    than ``most_repeats`` times its own; what is left over goes to the others.
    """
    named = weights.select(_tag(F.col("source")).alias("tag"), "weight")
    sources = stored(sizes.groupBy("tag").agg(F.sum("size").alias("source_size")).join(named, "tag", "left")
                     .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
                     .withColumn("most", F.col("source_size") * most_repeats), "sources")
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, None  # words for each unit of weight; number of sources that have all they can get
    while True:
        at_most = F.col("weight") * level >= F.col("most")
        now = sources.agg(F.count_if(at_most), F.sum(F.when(at_most, F.col("most")).otherwise(0.0)),
                          F.sum(F.when(~at_most, F.col("weight")).otherwise(0.0))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (budget - now[1]) / now[2]
    return sources.select("tag", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def _tag(source: Column) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def take(docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.5, most_repeats: float = 2.0,
         seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes.

    docs has doc_id and source, weights has source and weight. Returns doc (the
    document's columns as a struct), size, source_size, target (its source's)
    and taken (repeats counted). A source without a weight gets nothing. The
    last document of a budget is taken in part, so a source's words come to its
    target. Nulls count as a source of their own; repeated rows are documents
    of their own; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("doc"), _tag(F.col("source")).alias("tag"), size.alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("key"), "doc_id").withColumn(
        "range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = stored(rows.groupBy("tag", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges, weights, share, most_repeats)
    earlier = Window.partitionBy("tag").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("tag", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")).join(targets, "tag")
    within = Window.partitionBy("tag", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["tag", "range"]).withColumn(
        "before", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    words = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(words - F.try_mod(words, F.col("source_size")), "source_size"), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), words - whole * F.col("source_size") - F.col("before")))
    return placed.select("doc", "size", "source_size", "target", (whole * F.col("size") + rest).cast("long").alias("taken"))


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mixed documents: a row for each time a document is taken, with all its columns.

    Options are those of ``take``. Where a budget ends within a document, its
    last row has only the text's first words.
    """
    taken = take(docs, weights, word_count(F.col("text")), **options)
    left = F.col("taken") - F.col("size") * F.col("time")
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), ""))
    times = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    copies = taken.where("taken > 0").withColumn("time", F.explode(times))
    return copies.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
