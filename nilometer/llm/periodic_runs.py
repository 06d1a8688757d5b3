"""Detection of periodic runs: words that repeat with a fixed period four times or more.

The search asks where blocks of words occur again nearby. Blocks have lengths 1, 2, 4 and so on.
Places where a block occurs within its own length form a progression, whose step is the least
period of that stretch. A run of period q holds a block at least q long, so the step from that
block to its next occurrence is q. Blocks at evenly spaced places are enough to hit every run.

The next occurrence comes from a suffix array over the words. All suffixes that start with the
block are neighbours there, and a wavelet tree over the array finds the least place among them
that comes after the block (a range successor). Each step found is then followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from nilometer.llm.tables import small_batches

MIN_WORDS = 6
MIN_REPEATS = 4
#: Words that are searched together, unless a single text has more.
WORDS = 1 << 16


class _WaveletTree:
    """Answers questions on ranges of an array of different numbers, many at a time."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.bitwise_count(words), out=before[1:])
            zeros = values[~ones]
            self.levels.append((bit, words, before, len(zeros)))
            values = np.concatenate((zeros, values[ones]))

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        at = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return before[at] + np.bitwise_count(words[at] & below)

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least number over ``value`` in each range of places; -1 if there is none."""
        bound, start, end = value + 1, low, high
        smaller = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, start), self._ones(words, before, end)
            up = (bound >> bit & 1).astype(bool)
            smaller += np.where(up, (end - b) - (start - a), 0)
            start, end = np.where(up, zeros + a, start - a), np.where(up, zeros + b, end - b)
        found = np.full(len(low), -1)
        some = np.flatnonzero(smaller < high - low)
        start, end, left = low[some], high[some], smaller[some]
        number = np.zeros(len(some), np.int64)
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, start), self._ones(words, before, end)
            lower = (end - b) - (start - a)
            up = left >= lower
            left = np.where(up, left - lower, left)
            number |= up.astype(np.int64) << bit
            start, end = np.where(up, zeros + a, start - a), np.where(up, zeros + b, end - b)
        found[some] = number
        return found


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the end of the stretch of equal keys around each place."""
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    return np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)


def _steps(words: np.ndarray) -> Iterable[tuple[int, int]]:
    """Places of blocks, each with the step to its next occurrence if that is a new period.

    ``words`` are numbers, equal for equal words of one text; other texts have other numbers,
    and after each text comes a number that is found nowhere else.
    """
    # Sorted by their first word, then first two, four and so on. ``first`` is the place in the
    # order at which the suffixes start that begin like the one at each place of the text.
    order = np.argsort(words)
    first, low, high = np.empty(len(words), np.int64), *_groups(words[order])
    first[order] = low
    places, suffixes, length, asked = np.arange(len(words)), order.copy(), 1, []
    while True:
        open_ = high - low > 1
        places, suffixes, low, high = places[open_], suffixes[open_], low[open_], high[open_]
        if not len(places):
            break
        apart = 4 if length == 1 else 2 if length == 2 else length // 2
        chosen = suffixes % apart == 0
        asked.append((length, suffixes[chosen], low[chosen], high[chosen]))
        key = low * len(words) + first[suffixes + length]
        by_key = np.argsort(key)
        suffixes, (start, end) = suffixes[by_key], _groups(key[by_key])
        order[places] = suffixes
        # Stretches of equal keys lie inside the old ones, so they are next to each other.
        low, high = places[start], places[end - 1] + 1
        first[suffixes] = low
        length *= 2
    if asked:
        tree = _WaveletTree(order)
        for length, blocks, low, high in asked:
            step = tree.successor(low, high, blocks) - blocks
            new = (step > length // 2) & (step <= length)
            by_place = np.lexsort((blocks[new], step[new]))
            yield from zip(blocks[new][by_place].tolist(), step[new][by_place].tolist())


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements are equal before the first difference; looks no further than needed."""
    start, size, n = 0, 32, min(len(a), len(b))
    while start < n:
        differ = a[start:min(start + size, n)] != b[start:min(start + size, n)]
        if differ.any():
            return start + int(differ.argmax())
        start, size = start + size, 2 * size
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, for numbers as described in ``_steps``."""
    runs, last, known_to = [], 0, 0
    for block, period in _steps(words):
        if period == last and block < known_to:
            continue  # in the same run as the block before
        right = block + _first_difference(words[block:], words[block + period:])
        left = block - _first_difference(words[:block][::-1], words[:block + period][::-1])
        last, known_to = period, right
        if right + period - left >= max(MIN_WORDS, MIN_REPEATS * period):
            runs.append((left, right + period - left, period))
    return runs


def _of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period."""
    sizes = np.array([len(words) + 1 for words in texts])
    starts = np.cumsum(sizes) - sizes
    numbers = np.empty(sizes.sum(), np.int64)
    for i, (words, start) in enumerate(zip(texts, starts.tolist())):
        end = start + len(words)
        numbers[start:end] = np.fromiter(map(hash, words), np.int64, len(words))
        numbers[start:end] ^= hash((i, "text"))
        numbers[end] = hash((i, "end"))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted(find_runs(numbers)):
        i = int(starts.searchsorted(start, "right")) - 1
        found[i].append((start - int(starts[i]), length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def _search(texts: pd.Series) -> pd.DataFrame:
    rows, waiting, size = [], [], 0

    def search() -> None:
        for words, runs in zip(waiting, _of_texts(waiting), strict=True):
            rows.append((*([run[k] for run in runs] for k in range(3)),
                         _without_repeats(words, runs)))
        waiting.clear()

    for text in texts:
        waiting.append(text.encode().split() if text else [])
        size += len(waiting[-1])
        if size >= WORDS:
            search()
            size = 0
    if waiting:
        search()
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to each document.

    ``runs`` is an array of (start, length, period), in words and by start and period. A run is a
    stretch of words in which words a period apart are equal. It has six words or more and four
    periods or more, no smaller period, and no neighbouring word that continues it.
    ``collapsed`` are the words of the text, joined by spaces, without those that any run repeats:
    of each run its first period stays, unless another run drops it. Words are what white space
    (space and the ASCII controls tab to carriage return) separates. NULL and short texts have
    no runs. Columns of the input that are called runs or collapsed are replaced.
    """
    search = F.pandas_udf(_search, "starts array<bigint>, lengths array<bigint>, "
                                   "periods array<bigint>, collapsed string")
    packed = small_batches(documents).drop("runs", "collapsed").select(
        F.struct("*").alias("row"), search("text").alias("found"))
    runs: Column = F.transform(
        F.arrays_zip("found.starts", "found.lengths", "found.periods"),
        lambda run: F.struct(run["starts"].alias("start"), run["lengths"].alias("length"),
                             run["periods"].alias("period")))
    return packed.select("row.*", runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))


def digests(found: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and hashes of both results."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest.start).alias("start"),
        longest.length.alias("length"), (-longest.period).alias("period"),
        F.floor(1000 * longest.length / -longest.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
