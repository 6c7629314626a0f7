"""Block and allow rules for urls, looked up in cascades of Bloom filters.

The first filter of a cascade holds the listed keys. The second holds those keys
of the corpus that pass the first without being listed, the third those listed
keys that pass the second, and so on until a filter lets nothing wrong through.
For every key of the corpus the cascade then tells exactly whether it is listed,
and scanning the corpus needs no join.

The first filter is so strict that it lets through about as many keys as are
listed. A cascade's size therefore depends on the list, and only by a logarithm
on the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

# Filters of more bits (8 MB) aren't sent to the executors; the rules are joined then.
MOST_BITS = 1 << 26
# Combinations of host depth and path length that rules may have before they are joined.
MOST_SHAPES = 64


@dataclass(frozen=True)
class Filter:
    """One level: a table of one row with the filter's 64-bit words."""

    table: DataFrame
    bits: int
    hashes: int
    level: int

    def holds(self, key: Column) -> Column:
        words = self.table.scalar()
        tests = [F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1
                 for at in _places(key, self.bits, self.hashes, self.level)]
        return reduce(Column.__and__, tests)


def _places(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def _filter(keys: DataFrame, count: int, passing: float, level: int) -> Filter:
    """A filter of ``count`` keys that lets through the share ``passing`` of others."""
    hashes = max(1, round(-math.log2(passing)))
    bits = 64 * math.ceil(max(count, 1) * hashes / math.log(2) / 64)
    places = keys.select(F.explode(F.array(*_places(F.col("key"), bits, hashes, level))).alias("at"))
    set_bits = places.select(F.shiftright("at", 6).alias("word"),
                             F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int")).alias("bits"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = set_bits.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")).select(
        F.col("words.bits").alias("words"))
    return Filter(stored(packed, "url-filter"), bits, hashes, level)


class Cascade:
    """Exact membership of ``listed`` (column key) for every key of ``universe`` (column key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_size: int):
        listed = stored(listed.select("key").distinct(), "listed-keys")
        count = listed.count()
        self.levels = []
        if not count:
            return
        self.levels.append(_filter(listed, count, min(0.5, count / max(universe_size, 1)), 0))
        passed = universe.where(self.levels[0].holds(F.col("key"))).select("key").distinct()
        wrong, right = stored(passed.join(listed, "key", "left_anti"), "passed-keys"), listed
        while count := wrong.count():
            self.levels.append(_filter(wrong, count, 0.5, len(self.levels)))
            wrong, right = stored(right.where(self.levels[-1].holds(F.col("key"))), "passed-keys"), wrong

    def holds(self, key: Column) -> Column:
        found = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed(list(enumerate(self.levels))):
            found = F.when(level.holds(key), found).otherwise(F.lit(number % 2 == 1))
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a url that is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """pages with host, path, rule and verdict of their url.

    A rule (rule, verdict) is a host and a path, like ``example.net/en/``. It
    fits its host and all subdomains if the url's path starts with the rule's.
    The longest rule wins; a rule that is both blocked and allowed blocks. A url
    that no rule fits has a null rule and the verdict ``otherwise``. Columns of
    pages with these four names are replaced; rules with a null are ignored.
    """
    rules = stored(rules.where("rule is not null and verdict in ('allow', 'block')").select(
        F.col("rule").alias("key"), "verdict", F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("depth"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("length")).distinct(), "url-rules")
    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    count = rules.count()
    shapes = rules.select("depth", "length").distinct().limit(MOST_SHAPES + 1).collect()
    size = pages.count() * max(len(shapes), 1)
    # Bits that the first and largest filter needs, with a margin for the others.
    if len(shapes) > MOST_SHAPES or count * (1.5 * math.log2(max(size / max(count, 1), 2)) + 6) > MOST_BITS:
        return _judge_by_join(pages, rules, otherwise)

    # The only keys that can be a rule for a url: one for each shape of rule.
    keys = [F.when(F.length("path") >= s.length, F.concat(F.substring_index("host", ".", -s.depth),
                                                         F.substring("path", 1, s.length))) for s in shapes]
    universe = pages.select(F.explode(F.array(*keys, F.lit(None).cast("string"))).alias("key")).where("key is not null")
    blocked, allowed = (Cascade(rules.where(F.col("verdict") == v), universe, size) for v in ("block", "allow"))
    fitting = [F.when(blocked.holds(k), _match(k, "block")).when(allowed.holds(k), _match(k, "allow")) for k in keys]
    best = F.array_max(F.array(*fitting, F.lit(None).cast("struct<length: int, host: int, rule: string, verdict: string>")))
    return _with_verdict(pages.withColumn("verdict", best), otherwise)


def _match(key: Column, verdict: str) -> Column:
    return F.struct(F.length(key).alias("length"), F.length(F.substring_index(key, "/", 1)).alias("host"),
                    key.alias("rule"), F.lit(verdict).alias("verdict"))


def _with_verdict(pages: DataFrame, otherwise: str) -> DataFrame:
    return pages.withColumns({"rule": F.col("verdict.rule"),
                              "verdict": F.coalesce("verdict.verdict", F.lit(otherwise))})


def _judge_by_join(pages: DataFrame, rules: DataFrame, otherwise: str) -> DataFrame:
    """The same for lists that are too long or too varied for filters."""
    urls = pages.select("host", "path").distinct()
    most = rules.agg(F.max("depth").alias("depth"), F.collect_set("length").alias("lengths")).first()
    hosts = urls.select("host", "path", F.expr(
        f"explode(array_distinct(transform(sequence(1, {most.depth}), n -> substring_index(host, '.', -n))))").alias("suffix"))
    keys = hosts.select("host", "path", F.explode(F.array(*map(F.lit, most.lengths))).alias("length"), "suffix").where(
        "length <= length(path)").select("host", "path", F.expr("concat(suffix, substring(path, 1, length))").alias("key"))
    fitting = keys.join(rules, "key").groupBy("host", "path").agg(F.max(F.struct(
        F.length("key").alias("length"), F.length(F.substring_index("key", "/", 1)).alias("host"),
        (F.col("verdict") == "block").alias("block"), F.col("key").alias("rule"), "verdict")).alias("verdict"))
    return _with_verdict(pages.join(fitting, ["host", "path"], "left"), otherwise)
