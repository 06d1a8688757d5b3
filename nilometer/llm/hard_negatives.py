"""Mining of hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of vectors on a fixed grid, so they are whole numbers and ties are
exact. The search follows the idea that a high product needs long vectors that point the same
way. Rows lie in buckets of similar length, each with a sorted list of every coordinate. An
anchor has a lowest score that is still of use. Divided by both lengths it bounds the angle to
the anchor, hence the range of values that a row may have in the coordinates where the anchor is
largest. Only rows that are in all these ranges are scored.

Rows and anchors meet in blocks: each task gets a bounded number of both and returns the best
rows of each anchor, of which the best over all tasks are then taken.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.llm.tables import stored

#: Steps of the grid in a unit of length.
GRID = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
BAND = (30, 90)
#: Rows and anchors that a task holds at most, about.
ROWS, ANCHORS = 32_768, 4_096
#: Rows of a bucket inside a task, and coordinates in which an anchor's ranges are looked up.
BUCKET, FOCUS = 2_048, 4
#: Larger components would give scores that 64 bits don't hold.
LARGEST = 1 << 24


def on_grid(vector: Column) -> Column:
    """Each component in steps of the grid, rounded down; NULL if any can't be used."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * GRID))
    usable = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) * GRID < LARGEST), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), scaled)


class _Bucket:
    """Rows of similar length, with their directions sorted by each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, lengths.max()
        directions = vectors / np.maximum(lengths, 1e-9)[:, None]
        self.order = directions.argsort(axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Places of the rows that may score ``least`` or more; None if that may be any row."""
        if least <= 0:
            return None
        length = np.linalg.norm(anchor)
        cosine = least / max(length * self.longest, 1e-9) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor)) - 1)[:FOCUS]
        angle, widest = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        low = np.cos(np.minimum(angle + widest, np.pi)) - 1e-9
        high = np.cos(np.maximum(angle - widest, 0)) + 1e-9
        found = None
        for f, a, b in zip(focus, low, high, strict=True):
            values = self.sorted[:, f]
            start, end = values.searchsorted(a), values.searchsorted(b, "right")
            if end - start < len(values):
                inside = np.zeros(len(values), bool)
                inside[self.order[start:end, f]] = True
                found = inside if found is None else found & inside
        return None if found is None else np.flatnonzero(found)

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> Iterable[tuple]:
        """(anchor's place, rows' places, scores) for rows that may reach the anchor's least."""
        open_to_all = []
        for i, anchor in enumerate(anchors):
            at = self.candidates(anchor, least[i])
            if at is None:
                open_to_all.append(i)
            elif at.size:
                yield i, at, self.vectors[at] @ anchor
        everything = np.arange(len(self.vectors))
        for start in range(0, len(open_to_all), 256):
            some = open_to_all[start:start + 256]
            yield from ((i, everything, s) for i, s in zip(
                some, anchors[some] @ self.vectors.T, strict=True))


def _first(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id, then by row."""
    if len(scores) > 4 * n:
        among = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((rows[among], ids[among], -scores[among]))[:n]]


class _Best:
    """The best rows so far for one search."""

    def __init__(self, n: int):
        self.n = n
        self.scores, self.ids, self.rows = (np.empty(0, t) for t in (np.float64, np.int64, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        if len(self.scores) == self.n:
            better = np.flatnonzero(scores >= self.scores[-1])
            scores, ids, rows = scores[better], ids[better], rows[better]
        if len(scores):
            all_scores = np.concatenate((self.scores, scores))
            all_ids, all_rows = np.concatenate((self.ids, ids)), np.concatenate((self.rows, rows))
            at = _first(all_scores, all_ids, all_rows, self.n)
            self.scores, self.ids, self.rows = all_scores[at], all_ids[at], all_rows[at]

    @property
    def least(self) -> float:
        """A score below which no row is of use any more."""
        return self.scores[-1] if len(self.scores) == self.n else -np.inf


def _matrix(vectors: pd.Series) -> np.ndarray:
    # Whole numbers up to 2 ** 53 are exact as doubles, and so are their sums in any order.
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    largest = np.abs(found).max(initial=0)
    return found if largest ** 2 * found.shape[1] < 2 ** 52 else found.astype(np.int64)


def _buckets(rows: pd.DataFrame) -> Iterable[tuple[_Bucket, pd.DataFrame]]:
    rows = rows.sort_values("length", ascending=False, kind="stable")
    for start in range(0, len(rows), BUCKET):
        part = rows.iloc[start:start + BUCKET]
        yield _Bucket(_matrix(part.vector), part.length.to_numpy()), part


def _result(searches: Iterable[tuple[dict, _Best]], columns: list[str]) -> pd.DataFrame:
    parts = [pd.DataFrame({**key, "row": best.rows, "vec_id": best.ids,
                           "score": best.scores.astype(np.int64)})
             for key, best in searches if len(best.rows)]
    return pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)


def _search_positives(n: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "row", "vec_id", "score"]
        if rows.empty or anchors.empty:
            return pd.DataFrame(columns=columns)
        best = {row: _Best(n) for row in anchors.row}
        for label, wanted in anchors.groupby("label"):
            searches, vectors = [best[row] for row in wanted.row], _matrix(wanted.vector)
            for bucket, part in _buckets(rows[rows.label == label]):
                ids, keys = part.vec_id.to_numpy(), part.row.to_numpy()
                least = np.array([search.least for search in searches])
                for i, at, scores in bucket.scores(vectors, least):
                    other = keys[at] != wanted.row.iat[i]
                    searches[i].add(scores[other], ids[at[other]], keys[at[other]])
        return _result((({"anchor": row}, found) for row, found in best.items()), columns)
    return run


def _search_negatives(n: int, band: tuple[int, int]):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "positive", "row", "vec_id", "score"]
        if rows.empty or anchors.empty:
            return pd.DataFrame(columns=columns)
        vectors, own = _matrix(anchors.vector), anchors.label.to_numpy()
        # For each anchor the band and the best rows of each of its positives; bounds are whole.
        searches = [[(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100, p["row"],
                      _Best(n)) for p in positives] for positives in anchors.positives]
        for bucket, part in _buckets(rows):
            ids, keys, labels = (part[c].to_numpy() for c in ("vec_id", "row", "label"))
            least = np.array([min(max(low, best.least) for low, _, _, best in s) for s in searches])
            for i, at, scores in bucket.scores(vectors, least):
                useful = (scores >= least[i]) & (labels[at] != own[i])
                at, scores = at[useful], scores[useful]
                for low, high, _, best in searches[i]:
                    inside = (scores >= low) & (scores <= high)
                    best.add(scores[inside], ids[at[inside]], keys[at[inside]])
        return _result((({"anchor": anchor, "positive": positive}, best)
                        for anchor, s in zip(anchors.row, searches, strict=True)
                        for _, _, positive, best in s), columns)
    return run


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
         negatives: int = NEGATIVES, band: tuple[int, int] = BAND) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` says which rows are searched for.
    An anchor's positives are the other rows of its label that score highest with it, its
    negatives those of other labels whose score is inside the band, a percentage of the
    positive's. Of equal scores the smaller vec_id comes first. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Rows take no part if their label, id or vector is NULL, the vector is empty, or a component is
    NULL, not finite or over 65,535 in size. All vectors must have the same number of components.
    Rows with the same id are rows of their own. Positives without negatives have no rows.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.select("vec_id", F.col("label").cast("int").alias("label"),
                                   on_grid(F.col("embedding")).alias("vector"),
                                   is_anchor.alias("is_anchor")).dropna(
                        subset=["vec_id", "label", "vector"])
                    .withColumn("row", F.monotonically_increasing_id()), "grid-vectors")
    n, n_anchors = usable.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks, lots = -(-n // ROWS) or 1, -(-n_anchors // ANCHORS) or 1
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Rows of one label, and among them of similar length, share a block. Repeated vectors are
    # told apart by their row, so that they fill several blocks if need be.
    rows = usable.withColumn("length", length).repartitionByRange(
        blocks, "label", "length", "row").withColumn("block", F.spark_partition_id())
    rows = stored(rows.drop("is_anchor"), "vector-blocks")
    anchors = usable.where("is_anchor").select(
        "row", "vec_id", "label", "vector",
        F.pmod(F.xxhash64("row"), F.lit(lots)).cast("int").alias("lot"))

    def meet(some_anchors: DataFrame, search, schema: str) -> DataFrame:
        in_lots = rows.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
        return (in_lots.groupBy("block", "lot")
                .cogroup(some_anchors.groupBy("block", "lot")).applyInPandas(search, schema))

    by_rank = (F.desc("score"), "vec_id", "row")
    with_label = stored(rows.select("label", "block").distinct(), "label-blocks")
    near = meet(anchors.join(with_label, "label"), _search_positives(positives),
                "anchor bigint, row bigint, vec_id bigint, score bigint")
    near = stored(near.withColumn("rank", F.row_number().over(
        Window.partitionBy("anchor").orderBy(*by_rank))).where(F.col("rank") <= positives),
        "positives")
    wanted = near.groupBy("anchor").agg(F.collect_list(F.struct("row", "score")).alias("positives"))
    found = meet(anchors.join(wanted, anchors["row"] == wanted["anchor"]).drop("anchor")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
                 _search_negatives(negatives, band),
                 "anchor bigint, positive bigint, row bigint, vec_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("anchor", "positive").orderBy(*by_rank))).where(
            F.col("rank") <= negatives)
    positive = near.select("anchor", F.col("row").alias("positive"),
                           F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (ranked.join(positive, ["anchor", "positive"]).join(ids, "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
