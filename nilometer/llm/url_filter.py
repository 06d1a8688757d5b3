"""Filtering pages by lists of addresses.

A list has two kinds of entries: rules, which hold for a host, its subdomains and all paths
that start alike, and single addresses in canonical form. For each address the keys are made
under which it could be listed. A blocked Bloom filter of the listed keys stops nearly all
others: it is a table of a fixed number of blocks, so it can be sent to every task. What
passes is joined with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Blocks of 256 bits. Their number bounds what is broadcast (below 4 MB); a longer list only
#: lets more addresses pass on to the exact join.
BLOCKS = 1 << 16
#: Parameters that don't change what an address shows.
TRACKING = "^(utm_[^=]*|ref|fbclid|gclid)(=|$)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in small letters."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, fragment, tracking parameter
    or slash at the end; the other parameters in order. Empty without a ``://``."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"),
                                 lambda p: (F.length(p) > 0) & ~p.rlike(TRACKING)))
    return F.concat(F.regexp_replace(host_of(url), "^www[.]", ""),
                    F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                    .otherwise(F.lit("")))


def _bits(key: Column) -> list[Column]:
    """The bit that a key has in each of the four 64-bit words of its block."""
    spread = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.pmod(F.shiftright(spread, 8 * i), F.lit(64)).cast("int"))
            for i in range(4)]


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def bloom_blocks(keys: DataFrame) -> DataFrame:
    """The blocked Bloom filter of column ``key``: a row of four words for each block in use."""
    bits = keys.select(_block(F.col("key")).alias("block"),
                       *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)])


def possibly_listed(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` is in ``entries``, and some others."""
    possible = candidates.withColumn("block", _block(F.col("key"))).join(
        F.broadcast(bloom_blocks(entries)), "block")
    for i, bit in enumerate(_bits(F.col("key"))):
        possible = possible.where(F.col(f"w{i}").bitwiseAND(bit) != 0)
    return possible.drop("block", *[f"w{i}" for i in range(4)])


def listed(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` is in ``entries``, with the entry's columns."""
    return possibly_listed(candidates, entries).join(entries, "key")


def _rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Host and path of every rule that could fit: each parent domain with each path start."""
    names = F.split(host, "[.]")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)),
                          lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    starts = F.array_compact(F.array(*[
        F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    return F.flatten(F.transform(parents, lambda p: F.transform(starts, lambda s: F.concat(p, s))))


def judge(pages: DataFrame, rules: dict[str, str], blocked: DataFrame) -> DataFrame:
    """The verdict on every page's address: page_id, host, path, rule, verdict.

    ``rules`` maps a host with the start of a path (``example.org/es/``) to allow or block;
    the longest rule that fits decides. Without one, an address whose canonical form is in
    column ``url`` of ``blocked`` is blocked and any other allowed. One row for each input
    row. NULL and text without ``://`` have an empty host and path and are allowed.
    Each different address is judged once, however many pages have it.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    rule_rows = spark.range(1).select(F.explode(F.create_map(
        *[F.lit(x) for pair in rules.items() for x in pair])).alias("rule", "verdict"))
    entries = rule_rows.select(F.col("rule").alias("key"), "rule", "verdict").union(
        blocked.select(F.concat(F.lit("= "), canonical(F.col("url"))).alias("key"),
                       F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
        .where("key <> '= '").distinct())
    urls = pages.select("url").where(F.col("url").contains("://")).distinct()
    candidates = urls.select("url", F.explode(F.concat(
        _rule_keys(host_of(F.col("url")), path_of(F.col("url")), lengths),
        F.array(F.concat(F.lit("= "), canonical(F.col("url")))))).alias("key"))
    best = F.struct(F.coalesce(F.length("rule"), F.lit(0)), "rule", "verdict")
    found = listed(candidates, entries).groupBy("url").agg(F.max(best).alias("best"))
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
