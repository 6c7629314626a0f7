"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix between units (words of ASCII
letters, or single other characters). The middle goes last, behind markers. The
numbers of units are drawn first; a pattern made for each row then takes that many
units for the prefix and the middle, so one match cuts and rearranges the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Possessive: a unit gives nothing back, so a count of units has one match only, found without recursion.
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every document (doc_id, text).

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix in front. Where a text is cut depends on its doc_id and
    ``seed``. A text that is null (read as empty), empty or has a marker in it
    stays as it is: its form is plain and its lengths are null. Repeated rows give
    repeated results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, chosen, order = draws(F.col("doc_id"), seed)
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
                          first.alias("first"), second.alias("second"), chosen.alias("chosen"), order.alias("order"))
    cuts = [F.col(name) % (F.col("n") + 1) for name in ("first", "second")]
    plain = (F.col("n") == 0) | (F.col("chosen") % 100 >= share)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(marker))
    form = F.when(plain, PLAIN).when(F.col("order") % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = counted.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))

    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)", F.col("a"), F.col("b") - F.col("a"))
    arranged = F.when(F.col("form") == PREFIX_FIRST, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, arranged))
    placed = cut.select("doc_id", "n", "form", output.alias("output"))
    prefix, middle, _ = parts(F.col("output"), F.col("form"))
    return placed.select("doc_id", "n", "form", F.char_length(prefix).cast("long").alias("prefix_chars"),
                         F.char_length(middle).cast("long").alias("middle_chars"), "output")


def parts(output: Column, form: Column) -> list[Column]:
    """Prefix, middle and suffix of a rearranged text; null for a plain one."""
    def between(opening: str, closing: str | None) -> Column:
        behind = F.substring_index(output, opening, -1)
        return F.substring_index(behind, closing, 1) if closing else behind

    prefix = F.when(form == PREFIX_FIRST, between(PREFIX, SUFFIX)).when(form == SUFFIX_FIRST, between(PREFIX, MIDDLE))
    suffix = F.when(form == PREFIX_FIRST, between(SUFFIX, MIDDLE)).when(form == SUFFIX_FIRST, between(SUFFIX, PREFIX))
    return [prefix, F.when(form != PLAIN, between(MIDDLE, None)), suffix]


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has rearranged."""
    return F.when(form == PLAIN, output).otherwise(F.concat(*parts(output, form)))
