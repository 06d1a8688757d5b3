"""Quality rules: plain text statistics, then a likelihood ratio of hashed n-grams.

The ratio compares two multinomials over hashed words and word pairs: one counted on
trusted documents, one on the whole corpus. A document's score is the mean log ratio of
its n-grams, so long and short documents compare; one threshold decides all of them. Every
labelled document takes part in both: the labelled ones are split in halves, and to choose the
threshold each half is scored by what the trusted documents of the other half say. Everything is
computed inside each row by built-in functions; only labelled texts are shuffled.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.llm.tables import WHITE_SPACE, let, number_list, stored, words_of
from nilometer.llm.url_filter import possibly_listed

SYMBOLS = "[#*$%&|<>]"
BUCKETS = 10_000
#: Strength of the smoothing, in n-grams for each bucket.
SMOOTHING = 2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A good document lost is as bad as so many junk documents kept.
COST_OF_LOSS = 10


def _pair_hashes(hashes: Column, step: int) -> Column:
    """The hash of each element together with the element ``step`` places on."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _ngram_buckets(singles: Column, pairs: Column, buckets: int) -> Column:
    return F.transform(F.concat(singles, pairs),
                       lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def _repeated_words(windows: Column, width: int) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.when(k == 0, F.lit(width)).otherwise(
            F.least(F.lit(width), p - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x.h == F.get(ordered, k).h, F.lit(False))
        twice = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.array_sort(F.transform(twice, lambda x: x.i))

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(ordered, lambda o: let(repeated_starts(o), covered)))


def text_statistics(text: Column, weights: Column | None = None,
                    buckets: int = BUCKETS) -> Column:
    """A struct of the statistics that the rules use, and ``score`` where weights are given.

    NULL and blank texts have no words, all counts 0 and score 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"),
                     lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)

    def of_hashes(words: Column, singles: Column, pairs: Column) -> Column:
        # Windows of eight words, by doubling: pairs, then pairs of pairs, then pairs of those.
        windows = let(_pair_hashes(pairs, 2), lambda fours: _pair_hashes(fours, 4))
        joined = F.array_join(words, "")
        fields = [
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.regexp_replace(joined, SYMBOLS, "")))
            .cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long").alias("n_dup_lines"),
            let(windows, lambda w: _repeated_words(w, 8)).cast("long").alias("n_repeat_words")]
        if weights is not None:
            total = F.aggregate(_ngram_buckets(singles, pairs, buckets), F.lit(0.0),
                                lambda s, b: s + F.get(weights, b))
            fields.append((total / F.greatest(F.size(singles) + F.size(pairs), F.lit(1)))
                          .alias("score"))
        return F.struct(*fields)

    return let(words_of(text), lambda words: let(
        F.transform(words, lambda w: F.xxhash64(w)), lambda singles: let(
            _pair_hashes(singles, 1), lambda pairs: of_hashes(words, singles, pairs))))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of all documents with a label that aren't toxic: half (0 or 1), good, text.

    Good ones are the trusted documents. The ids of labelled documents can be too many to
    broadcast, so a Bloom filter leaves out most other texts before the join.
    """
    known = labels.where("toxic = 0 AND quality IN (0, 1)").select(
        F.col("doc_id").cast("string").alias("key"),
        (F.col("quality") == 1).alias("good")).distinct()
    texts = documents.select(F.col("doc_id").cast("string").alias("key"), "text")
    return stored(possibly_listed(texts, known).join(known.hint("merge"), "key").select(
        F.pmod(F.xxhash64("key"), F.lit(2)).cast("int").alias("half"), "good", "text"),
        "labelled-documents", compression="zstd")


def count_ngrams(texts: DataFrame, half: Column, buckets: int = BUCKETS) -> list[list[int]]:
    """How many hashed n-grams of ``text`` fall into each bucket, for ``half`` 0 and 1."""
    hashed = let(F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)),
                 lambda singles: _ngram_buckets(singles, _pair_hashes(singles, 1), buckets))
    counts = texts.select(half.alias("half"), F.explode(hashed).alias("bucket")).groupBy(
        "half", "bucket").count()
    found = [[0] * buckets, [0] * buckets]
    for row in counts.collect():  # two rows for each bucket at most
        found[row.half][row.bucket] = row["count"]
    return found


def ngram_weights(corpus: list[int], trusted: list[int]) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket of hashed n-grams.

    Trusted counts are smoothed towards the corpus distribution, so that rarely seen buckets
    say little.
    """
    corpus = [1 + c for c in corpus]
    n, n_good, prior = sum(corpus), sum(trusted), SMOOTHING * len(corpus)
    return [log((g + prior * c / n) / (n_good + prior)) - log(c / n)
            for c, g in zip(corpus, trusted, strict=True)]


def base_failed(statistics: Column) -> Column:
    """Whether a text is too short, or mostly made of repeated passages."""
    return ((statistics.n_words < MIN_WORDS)
            | (100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * statistics.n_words))


def choose_threshold(scores: DataFrame) -> float:
    """The lowest score of a good document, from the ``score`` of labelled ones and ``good``.

    Of the cuts between their scores it takes the one that loses fewest good documents and keeps
    least junk, by their shares. If no cut is better than none, or only one quality is known,
    every score is good.
    """
    # Slices of the scores are few, so running totals over them are cheap; the totals inside
    # each slice are taken side by side.
    cuts = stored(scores.groupBy("score").agg(F.count_if("good").alias("good"),
                                              F.count_if(~F.col("good")).alias("junk"))
                  .withColumn("slice", F.floor(F.col("score") * 1000)), "quality-scores")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = cuts.groupBy("slice").agg(F.sum("good").alias("good"), F.sum("junk").alias("junk"))
    before = slices.select("slice", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
        for c in ("good", "junk")])
    n_good, n_junk = cuts.agg(F.sum("good"), F.sum("junk")).first()
    if not n_good or not n_junk:
        return float("-inf")
    inside = Window.partitionBy("slice").orderBy("score")
    lost, dropped = (F.col(f"{c}_before") + F.sum(c).over(inside) for c in ("good", "junk"))
    cost = COST_OF_LOSS * lost / n_good + (n_junk - dropped) / n_junk
    best = cuts.join(F.broadcast(before), "slice").select(cost.alias("cost"), "score").agg(
        F.min(F.struct("cost", "score")).alias("best")).first().best
    if best.cost >= 1:
        return float("-inf")
    following = cuts.where(F.col("score") > best.score).agg(F.min("score")).first()[0]
    return (best.score + following) / 2


def is_good(statistics: Column, threshold: float) -> Column:
    return ~base_failed(statistics) & (statistics.score >= threshold)


def _learn(documents: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    known = labelled_documents(documents, labels)
    corpus, _ = count_ngrams(documents, F.lit(0))
    trusted = count_ngrams(known.where("good"), F.col("half"))
    # Counted twice, one half weighs as much against the smoothing as both do.
    by_half = [number_list(ngram_weights(corpus, [2 * n for n in half])) for half in trusted]
    other = F.when(F.col("half") == 0, by_half[1]).otherwise(by_half[0])
    judged = known.select("good", F.explode(F.array(let(
        other, lambda weights: text_statistics(F.col("text"), weights)))).alias("s"))
    threshold = choose_threshold(judged.where(~base_failed(F.col("s"))).select("good", "s.score"))
    return number_list(ngram_weights(corpus, [a + b for a, b in zip(*trusted)])), threshold


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics, score and verdict of every document.

    One row for each input row, repeated and NULL ids included. Texts that are NULL,
    empty or under 20 words fail. Other columns of the input don't appear in the result. Without
    labels of both qualities the base rules alone decide.
    """
    weights, threshold = _learn(documents, labels)
    judged = documents.select("doc_id", F.explode(F.array(
        text_statistics(F.col("text"), weights))).alias("s"))
    return judged.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines",
                         "s.n_repeat_words", base_failed(F.col("s")).alias("base_failed"),
                         is_good(F.col("s"), threshold).alias("kept"), "s.score")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    weights, threshold = _learn(documents, labels)
    return documents.where(let(text_statistics(F.col("text"), weights),
                               lambda s: is_good(s, threshold)))
