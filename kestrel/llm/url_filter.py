"""URL filtering with host rules and a cascade of Bloom filters over a host list.

A list of hosts can hold millions of entries.  Joining every page against it costs
a shuffle of all pages; a single Bloom filter costs none but blocks some innocent
hosts.  The cascade removes those errors: level 1 encodes the listed hosts, level 2
the corpus hosts that level 1 wrongly accepts, level 3 the listed hosts that level 2
wrongly accepts, and so on until a level makes no mistake.  Because the corpus's
hosts are all known when the filter is built, the answer is exact for each of them,
and pages only meet a few small bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import materialize
from kestrel.sources.tables import read_table

#: (pattern ``host/path``, verdict); the host part also covers its subdomains.
HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Listed hosts that one cascade may hold; its bitmaps then stay below about 16 MB.
HOSTS_PER_CASCADE = 4_000_000
BITS_PER_KEY = 10
PROBES = 5


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers host and path as struct(rule, verdict), or null.

    Equally long rules: the one named first wins.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fits.append(F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _probe(key: Column, level: int, probe: int, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(probe)), F.lit(n_bits).cast("long"))


def _bitmap(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
    """One row with the filter of ``keys`` as an array of 64-bit words."""
    spark = keys.sparkSession
    bits = keys.select(F.explode(F.array(*[_probe(F.col("key"), level, i, n_bits) for i in range(PROBES)])).alias("bit"))
    words = bits.select(F.shiftright("bit", 6).alias("at"),
                        F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("word"))
    blank = spark.range(n_bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
    full = words.unionByName(blank).groupBy("at").agg(F.bit_or("word").alias("word"))
    return materialize(full.agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")))


def _in_bitmap(key: Column, level: int, n_bits: int, words: Column) -> Column:
    hit = F.lit(True)
    for i in range(PROBES):
        bit = _probe(key, level, i, n_bits)
        word = F.get(words, F.shiftright(bit, 6).cast("int"))
        hit = hit & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
    return hit


def build_cascade(universe: DataFrame) -> list[tuple[int, DataFrame]]:
    """Levels (number of bits, one-row bitmap) for ``universe(key, listed)``, whose keys are distinct.

    Odd levels encode listed keys, even levels unlisted ones.  The list is empty when no key is listed.
    """
    levels: list[tuple[int, DataFrame]] = []
    inside, outside = universe.where("listed").select("key"), universe.where("NOT listed").select("key")
    n = inside.count()
    while n:
        level = len(levels) + 1
        n_bits = 64 * math.ceil(n * BITS_PER_KEY / 64 + 1)
        words = _bitmap(inside, level, n_bits)
        levels.append((n_bits, words))
        wrong = materialize(outside.where(_in_bitmap(F.col("key"), level, n_bits, words.scalar())))
        inside, outside = wrong, inside
        n = inside.count()
    return levels


def cascade_contains(key: Column, levels: list[tuple[int, DataFrame]]) -> Column:
    """Exact membership of ``key``, a key of the universe that the levels were built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in range(len(levels), 0, -1):
        n_bits, words = levels[level - 1]
        answer = F.when(_in_bitmap(key, level, n_bits, words.scalar()), answer).otherwise(F.lit(level % 2 == 0))
    return answer


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = HOST_RULES,
                url: str = "url", hosts_per_cascade: int = HOSTS_PER_CASCADE) -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; columns of those names are replaced.

    The longest fitting rule decides.  Where none fits, a host in ``listed(host)`` is
    blocked and any other allowed.  A null URL or one without ``://`` has an empty host
    and path, fits no rule and is allowed unless the empty host is listed.  Every page
    comes back once, repeated ones included.  A list above ``hosts_per_cascade`` is split
    by a hash of the host, with one cascade and one pass over the pages for each part.
    """
    added = {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    pages = pages.drop("rule", "verdict").withColumns(added)
    universe = materialize(pages.select(F.col("host").alias("key"), F.lit(False).alias("listed"))
                           .unionByName(listed.where("host IS NOT NULL").select(F.col("host").alias("key"), F.lit(True).alias("listed")))
                           .groupBy("key").agg(F.max("listed").alias("listed")))
    parts = max(1, math.ceil(universe.where("listed").count() / hosts_per_cascade))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    out = None
    for part in range(parts):
        def own(key: str, part: int = part) -> Column:
            return F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts)) == part
        levels = build_cascade(universe.where(own("key")) if parts > 1 else universe)
        some = pages.where(own("host")) if parts > 1 else pages
        blocked = F.when(cascade_contains(F.col("host"), levels), "block").otherwise("allow")
        some = (some.withColumn("_found", found)
                .withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce(F.col("_found.verdict"), blocked)})
                .drop("_found"))
        out = some if out is None else out.unionByName(some)
    return out


def hosts_with_blocked_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = HOST_RULES, url: str = "url") -> DataFrame:
    """Distinct hosts of which the rules block at least one page."""
    host, path = url_host(F.col(url)), url_path(F.col(url))
    return (pages.select(host.alias("host"), path.alias("path")).distinct()
            .where(matching_rule(F.col("host"), F.col("path"), rules)["verdict"] == "block").select("host").distinct())


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict.

    A host with a page that a rule blocks is listed as a whole, so its pages that no
    rule covers are blocked too.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, hosts_with_blocked_pages(pages)).select("page_id", "host", "path", "rule", "verdict")
