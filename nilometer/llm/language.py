"""Language identification of web pages from several kinds of evidence.

Three sources are combined by Bayes' rule: how likely the words are in each language, which
language the markup declares, and what is usual for the host. Declarations are often wrong or
copied from a template, so how much one says is measured: for each declared value, how often
pages in each language carry it. The prior of a host is smoothed towards that of its address
suffix (the last part of the name), and the suffix towards all pages. All these counts come
from grouped sums over every page, weighted by what the words alone say.
"""

from __future__ import annotations

from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from nilometer.llm.classifier import Model, evidence, posteriors
from nilometer.llm.tables import small_batches, stored
from nilometer.llm.url_filter import host_of

#: Pages' worth of the wider group's shares that are added to a group's own counts.
SMOOTHING = 5.0


def declared_language(html: Column) -> Column:
    """The two or three letters that start the lang attribute of the html element."""
    return F.lower(F.regexp_extract(
        html, r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))


def visible_words(html: Column) -> Column:
    """The page without scripts, styles and tags, its character references decoded."""
    def decode(texts: pd.Series) -> pd.Series:
        return pd.Series([x and unescape(x).replace("\xa0", " ") for x in texts], dtype=object)

    hidden = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>"
    return F.pandas_udf(decode, "string")(F.regexp_replace(html, hidden, " "))


def _sums(rows: DataFrame, by: list[str], k: int, name: str) -> DataFrame:
    """Pages of each group, and the sum of their probabilities for each language."""
    return rows.groupBy(*by).agg(F.array(*[F.sum(F.get("alone", F.lit(i))) for i in range(k)])
                                 .alias(name))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def _smoothed(counts: Column, wider: Column) -> Column:
    return F.zip_with(counts, wider, lambda n, share:
                      (F.greatest(n, F.lit(0.0)) + SMOOTHING * share)
                      / (F.greatest(_total(counts), F.lit(0.0)) + SMOOTHING))


def identify(pages: DataFrame, model: Model) -> DataFrame:
    """The most probable language of each page: page_id, url, lang, probability, declared, host.

    One row for each input row. Pages without words (NULL too) are judged by the other
    evidence. Addresses that are NULL or have no host share the empty host.
    """
    k = len(model.classes)
    host = host_of(F.col("url"))
    # The words have a step of their own, so that they are decoded once.
    worded = small_batches(pages).withColumn("words", visible_words(F.col("html")))
    rows = stored(worded.select(
        "page_id", "url", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
        F.coalesce(declared_language(F.col("html")), F.lit("")).alias("declared"),
        F.explode(F.array(evidence(F.col("words"), model))).alias("e"))
        .select("page_id", "url", "host", "suffix", "declared", "e.logs",
                posteriors(F.col("e.logs")).alias("alone")), "page-evidence")
    sums = rows.agg(*[F.sum(F.get("alone", F.lit(i))) for i in range(k)]).first()
    pages_in = [float(x or 0) + 1 for x in sums]
    everywhere = F.array(*[F.lit(x / sum(pages_in)) for x in pages_in])
    # The chance that a page in each language declares this value; nearly all share few values.
    said = _sums(rows, ["declared"], k, "n").select("declared", F.array(*[
        (F.get("n", F.lit(i)) + 0.5) / (pages_in[i] + 0.5) for i in range(k)]).alias("declares"))
    suffixes = _sums(rows, ["suffix"], k, "n").select(
        "suffix", _smoothed(F.col("n"), everywhere).alias("usual"))
    hosts = _sums(rows, ["host", "suffix"], k, "on_host").join(suffixes, "suffix").drop("suffix")
    # A page doesn't count towards the prior that it is judged by.
    others = F.zip_with("on_host", "alone", lambda n, own: n - own)
    joined = rows.join(stored(said, "declared-languages"), "declared").join(
        stored(hosts, "host-languages"), "host")
    logs = F.transform("logs", lambda x, i: x + F.log(F.get("declares", i))
                       + F.log(F.get(_smoothed(others, F.col("usual")), i)))
    names = F.array(*map(F.lit, model.classes))
    judged = joined.select("page_id", "url", "declared", "host",
                           F.explode(F.array(posteriors(logs))).alias("p"))
    return judged.select("page_id", "url", F.get(names, F.array_position(
        "p", F.array_max("p")).cast("int") - 1).alias("lang"),
        F.array_max("p").alias("probability"), "declared", "host")
