"""Stretches of text that repeat themselves with a fixed period, such as a line said many times.

A run is a stretch of consecutive words in which words ``period`` places apart are equal, at least
``LEAST_PERIODS`` periods long, and not part of a longer one.

Candidates come from a harmonic grid: for each period ``p`` only every ``p``-th word is looked at.
A run of four periods covers three grid points in a row whose words equal the next one's, so
texts without repeats are done after this.  From the other grid points, longest common extensions
(how far the text at two places is equal) tell where a run ends and starts.

Extensions are answered from a difference cover: of every seven places three are sampled, so that
any two places reach sampled ones after the same few words.  Only suffixes at sampled places are
sorted.  Words are compared up to there, and the rest is the minimum of common prefixes between
neighbours in sorted order, read from a sparse table.

All texts of an Arrow batch are searched at once, as one sequence of word numbers in which every
text ends with a number of its own.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

from encore.llm.words import bound_batches, text_bytes
from encore.session import ship_with_udfs

LEAST_WORDS = 6
LEAST_PERIODS = 4

# Differences of these places modulo 7 give every number from 0 to 6.
PERIOD, COVER = 7, (0, 1, 3)
IN_COVER = np.isin(np.arange(PERIOD), COVER)
# How many words on from two places (modulo 7) both are sampled.
SHIFT = np.array([[next(step for step in range(PERIOD)
                        if IN_COVER[(left + step) % PERIOD] and IN_COVER[(right + step) % PERIOD])
                   for right in range(PERIOD)] for left in range(PERIOD)])
BLOCK_QUERIES = 1 << 20


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the different keys, from 1."""
    return np.unique(keys, return_inverse=True)[1] + 1


class Extensions:
    """Longest common extensions between places of a sequence.

    ``words`` holds numbers from 0; the last one occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(PERIOD, -1)]).astype(np.int64)
        places = np.flatnonzero(IN_COVER[np.arange(len(words)) % PERIOD])
        self.sample = np.full(len(words) + PERIOD, -1)
        self.sample[places] = np.arange(len(places))
        ranks, base = np.zeros(len(places), np.int64), int(words.max()) + 2
        for step in range(PERIOD):
            ranks = _ranks(ranks * base + self.words[places + step] + 1)
        # Sort by twice as many words each time, until all suffixes differ.
        levels, length = [ranks], PERIOD
        while ranks.max() < len(places):
            ranks = _ranks(ranks * (len(places) + 1) + self._later(ranks, places, length))
            levels.append(ranks)
            length *= 2
        self.rank = ranks - 1
        order = np.argsort(ranks)
        self.minima = [self._neighbours(places, order, levels)]
        while 2 ** len(self.minima) < len(order):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _later(self, ranks: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        """The ranks of the samples ``length`` words on; 0 beyond the end."""
        later = places + length
        inside = later < len(self.words) - PERIOD
        return np.where(inside, ranks[self.sample[np.where(inside, later, 0)]], 0)

    def _neighbours(self, places: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each sampled suffix and the next one in sorted order."""
        left, right = places[order[:-1]], places[order[1:]]
        start = left.copy()
        for level in range(len(levels))[::-1]:
            ranks = levels[level]
            same = ranks[self.sample[left]] == ranks[self.sample[right]]
            left = left + same * (PERIOD << level)
            right = right + same * (PERIOD << level)
        return left - start + self._compare(left, right, np.full(len(left), PERIOD))

    def _compare(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each pair of places on, counted one by one up to ``most``."""
        equal = np.zeros(len(left), np.int64)
        for step in range(PERIOD):
            going = np.flatnonzero((equal == step) & (most > step))
            going = going[self.words[left[going] + step] == self.words[right[going] + step]]
            equal[going] += 1
        return equal

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are equal from each pair of different places on."""
        shift = SHIFT[left % PERIOD, right % PERIOD]
        equal = self._compare(left, right, shift)
        far = np.flatnonzero(equal == shift)
        ranks = np.sort([self.rank[self.sample[place[far] + shift[far]]] for place in (left, right)], axis=0)
        low, high = ranks
        level = np.frexp(high - low)[1] - 1
        for own in np.unique(level):
            at = level == own
            minima = self.minima[own]
            equal[far[at]] += np.minimum(minima[low[at]], minima[high[at] - (1 << own)])
        return equal


class Runs(NamedTuple):
    """Runs in order of start and period; places count from the start of all texts."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods where words ``period`` apart are equal three times in a row."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = words[::period]
        equal = grid[1:] == grid[:-1]
        found = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """All runs in texts of up to ``longest`` words, each closed by a number found only there."""
    places, periods = grid_candidates(words, longest)
    if not len(places):
        return Runs(places, places, periods)
    extension = Extensions(words)
    ends = np.concatenate([
        places[at:at + BLOCK_QUERIES] + periods[at:at + BLOCK_QUERIES]
        + extension(places[at:at + BLOCK_QUERIES], (places + periods)[at:at + BLOCK_QUERIES])
        for at in range(0, len(places), BLOCK_QUERIES)])
    # Grid points of one run share its end; the run starts less than a period before the first.
    order = np.lexsort((places, ends, periods))
    places, periods, ends = places[order], periods[order], ends[order]
    first = np.append(True, (periods[1:] != periods[:-1]) | (ends[1:] != ends[:-1]))
    places, periods, ends = places[first], periods[first], ends[first]
    low, starts = np.maximum(places - periods + 1, 0), places.copy()
    while (open_ := np.flatnonzero(low < starts)).size:
        middle = (low[open_] + starts[open_]) // 2
        reaches = extension(middle, middle + periods[open_]) >= places[open_] - middle
        starts[open_[reaches]] = middle[reaches]
        low[open_[~reaches]] = middle[~reaches] + 1
    long = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    starts, ends, periods = starts[long], ends[long], periods[long]
    # A run with some period also has its multiples; the smallest comes first.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    own = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[:len(starts)]
    starts, ends, periods = starts[own], ends[own], periods[own]
    order = np.lexsort((periods, starts))
    return Runs(starts[order], ends[order], periods[order])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = StructType().add("runs", ArrayType(
    StructType().add("start", "long").add("length", "long").add("period", "long"))).add("collapsed", "string")


@arrow_udf(FOUND)
def runs_of_texts(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text without what they repeat."""
    numbers, split, coded = defaultdict(count().__next__), [], []
    for text in text_bytes(texts):
        split.append(text.split())
        coded.append(np.fromiter(map(numbers.__getitem__, split[-1]), np.int64, len(split[-1])))
    sizes = np.array([*map(len, split)])
    # Only texts that may repeat something are searched further.
    closed = [np.append(words, len(numbers) + at) for at, words in enumerate(coded)]
    places, _ = grid_candidates(np.concatenate(closed), max(sizes))
    texts_at = np.cumsum(sizes + 1)
    chosen = np.unique(np.searchsorted(texts_at, places, side="right"))
    found = {text: [] for text in range(len(split))}
    kept = {}
    if len(chosen):
        runs = find_runs(np.concatenate([closed[text] for text in chosen]), max(sizes[chosen]))
        begins = np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1
        covered = np.zeros(int((sizes[chosen] + 1).sum()) + 1, np.int64)
        np.add.at(covered, runs.start + runs.period, 1)
        np.add.at(covered, runs.end, -1)
        covered = np.cumsum(covered) > 0
        for text, begin in zip(chosen.tolist(), begins.tolist()):
            kept[text] = ~covered[begin:begin + sizes[text]]
        owner = np.searchsorted(begins, runs.start, side="right") - 1
        for text, start, length, period in zip(
                chosen[owner].tolist(), (runs.start - begins[owner]).tolist(),
                (runs.end - runs.start).tolist(), runs.period.tolist()):
            found[text].append({"start": start, "length": length, "period": period})
    collapsed = [b" ".join(words if text not in kept else
                           [word for word, keep in zip(words, kept[text].tolist()) if keep])
                 for text, words in enumerate(split)]
    return pa.StructArray.from_arrays(
        [pa.array(list(found.values()), pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["runs", "collapsed"])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id>, runs, collapsed``.

    ``runs`` lists all runs of the text as structs ``start, length, period`` in words, by start and
    period.  ``collapsed`` is the text with the first period of each run alone, its words joined by
    one space.  Words are cut at ASCII white space and compared as they are.  Null and empty texts
    have no runs and an empty ``collapsed``.  Rows are judged one by one, whatever their ids; other
    columns are ignored.
    """
    bound_batches(docs.sparkSession)
    return docs.select(id_col, runs_of_texts(F.col(text_col).cast("string")).alias("found")).select(
        id_col, "found.runs", "found.collapsed")


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``, the number of runs, the longest one and digests of all results.

    Of equally long runs the one that starts first counts, then that of the smallest period.  Its
    columns are null where a text has no run.
    """
    found = repeated_runs(docs, id_col, text_col)
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


ship_with_udfs(__name__)
