"""Naive Bayes classifier of texts over hashed words, trained and applied by built-in functions."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from nilometer.llm.tables import let, number_list, words_of

BUCKETS = 10_000
#: Labelled rows used for each label, about; they are chosen by their hash.
LABELLED_ROWS = 5_000


@dataclass(frozen=True)
class Model:
    """Log probabilities of the word buckets for each class."""

    classes: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]


def labelled_sample(documents: DataFrame, label: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """(text, label) of about ``rows`` documents of each label, or all of a rarer one.

    Each label has its own share of hash values, so no rows are ordered or moved.
    """
    labelled = documents.select("doc_id", "text", F.col(label).cast("string").alias("label")).where(
        F.col("label").isNotNull())
    shares = labelled.groupBy("label").agg((F.lit(float(rows)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    return (labelled.join(F.broadcast(shares), "label").where(draw < F.col("share"))
            .select("text", "label"))


def _buckets(text: Column) -> Column:
    return F.transform(words_of(text),
                       lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def train(labelled: DataFrame) -> Model:
    """The model of a labelled sample with columns text and label.

    The counts have one row for each class and bucket at most. Without any labelled word
    there is one class, called unknown.
    """
    counts = (labelled.select("label", F.explode(_buckets(F.col("text"))).alias("bucket"))
              .groupBy("label", "bucket").count().collect())
    classes = tuple(sorted({row.label for row in counts})) or ("unknown",)
    seen = {name: [1.0] * BUCKETS for name in classes}
    for row in counts:
        seen[row.label][row.bucket] += row["count"]
    totals = {name: sum(seen[name]) for name in classes}
    return Model(classes, tuple(tuple(log(n / totals[name]) for n in seen[name])
                                for name in classes))


def evidence(text: Column, model: Model) -> Column:
    """(n_words, logs): the word count, and the log likelihood of the text for each class."""
    weights = [number_list(list(w)) for w in model.weights]

    def total_log(buckets: Column, of_class: Column) -> Column:
        return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(of_class, b))

    def logs(buckets: Column) -> Column:
        return F.struct(F.size(buckets).cast("long").alias("n_words"),
                        F.array(*[total_log(buckets, w) for w in weights]).alias("logs"))

    return let(_buckets(text), logs)


def posteriors(logs: Column) -> Column:
    """Probabilities that are proportional to the exponentials of ``logs``."""
    def shares(powers: Column) -> Column:
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda t: F.transform(powers, lambda x: x / t))

    return let(logs, lambda x: let(F.array_max(x), lambda top: let(
        F.transform(x, lambda v: F.exp(v - top)), shares)))
