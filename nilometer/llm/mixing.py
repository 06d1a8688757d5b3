"""Mixing documents so that the domains reach target shares of the words.

A document belongs to every domain in part: a classifier trained on labelled documents gives
the probabilities. Each document then gets a rate, the expected number of times that it is
used, such that the expected words of each domain match their targets. The rates come from
projected-gradient least squares: every step moves each rate along its document's
probabilities, scaled by how far the domain totals still are from the targets, and back into
the allowed range. A step needs one pass that adds up the totals; no rate is ever stored, as
the few steps so far say what it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from nilometer.llm.classifier import Model, evidence, posteriors
from nilometer.llm.tables import stored

#: Shares of the domains are raised to this power and scaled anew: rare domains gain.
FLATTEN = 0.7
#: Least and greatest rate. No document is left out, and rare domains may repeat at will.
RATES = (1.0, float("inf"))
STEPS = 20
TOLERANCE = 0.002


def _rate(members: Column, steps: list[np.ndarray], rates: tuple[float, float]) -> Column:
    """The rate of a document after the given steps; all start at 1."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.get(members, F.lit(k)) * float(s) for k, s in enumerate(step)), F.lit(0.0))
        rate = F.least(F.greatest(rate + move, F.lit(rates[0])), F.lit(rates[1]))
    return rate


def fit_rates(documents: DataFrame, classes: tuple[str, ...],
              targets: dict[str, float] | None = None,
              rates: tuple[float, float] = RATES) -> tuple[Column, float]:
    """The rate as an expression of the columns ``n_words`` and ``members`` of ``documents``.

    The number returned with it is the gap that remains: how far the domain that is furthest from
    its target misses it, as a share of all wanted words.

    ``targets`` are the wanted shares by domain; by default the present shares, flattened.
    The total is such that no domain has to shrink: the best supplied one keeps its size
    and the others are repeated. ``rates`` are the bounds, 0 or more; a target that can't be
    met within them is met as nearly as possible.
    """
    k = len(classes)
    member = [F.get("members", F.lit(i)) for i in range(k)]
    sums = documents.agg(*[F.sum(F.col("n_words") * member[i] * member[j])
                           for i in range(k) for j in range(k)],
                         *[F.sum(F.col("n_words") * m) for m in member]).first()
    if sums[0] is None or not sum(sums[k * k:]):
        return F.lit(1.0), 0.0
    gram, now = np.array(sums[:k * k]).reshape(k, k), np.array(sums[k * k:])
    share = np.array([targets.get(c, 0.0) for c in classes]) if targets else now ** FLATTEN
    share = share / share.sum()
    wanted = share * max(n / s for n, s in zip(now, share, strict=True) if s > 0)
    # The inverse of the Gram matrix scales the gradient, so a few steps are enough.
    inverse = np.linalg.pinv(gram + 1e-9 * np.trace(gram) * np.eye(k))
    steps: list[np.ndarray] = []
    while len(steps) < STEPS and np.abs(wanted - now).max() > TOLERANCE * wanted.sum():
        steps.append(inverse @ (wanted - now))
        rate = _rate(F.col("members"), steps, rates)
        now = np.array(documents.agg(*[F.sum(F.col("n_words") * m * rate) for m in member]).first())
    return (_rate(F.col("members"), steps, rates),
            float(np.abs(wanted - now).max() / wanted.sum()))


def _copies(rate: Column) -> Column:
    """A whole number whose mean is the rate, decided by the row's hash."""
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + draw).cast("int")


def mix(documents: DataFrame, model: Model, targets: dict[str, float] | None = None,
        rates: tuple[float, float] = RATES) -> DataFrame:
    """Every document with its domain probabilities, rate and number of copies.

    Returns the input row as ``row``, then n_words, members (probabilities in the order of
    the model's classes), rate, copies and gap, which is the same in all rows: the remaining gap
    as ``fit_rates`` gives it. One row for each input row. Texts without words (NULL too) are
    spread evenly over the domains and don't count in the totals.
    """
    scored = stored(documents.select(F.struct("*").alias("row"), F.explode(F.array(
        evidence(F.col("text"), model))).alias("e"))
        .select("row", "e.n_words", posteriors(F.col("e.logs")).alias("members")), "mix-members")
    rate, gap = fit_rates(scored, model.classes, targets, rates)
    return scored.withColumn("rate", rate).withColumn("copies", _copies(F.col("rate"))).withColumn(
        "gap", F.lit(gap))


def repeat_to_targets(documents: DataFrame, model: Model, targets: dict[str, float] | None = None,
                      rates: tuple[float, float] = RATES) -> DataFrame:
    """The mixed corpus: each document as many times as it has copies, with its columns."""
    return (mix(documents, model, targets, rates)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))
