"""Find passages that repeat one phrase over and over, and keep the phrase once.

A run is a stretch of words in which words one period apart are equal. Each run
holds a block of a power of two words, on a grid, that occurs again exactly one
period later. So for each block size, blocks on the grid look for their next
occurrence nearby: all places that start with a block are neighbours in the
suffix array, and a wavelet tree over it gives the next place in logarithmic time.
The distance is a candidate period; comparing the words around it gives the run.

Suffixes whose first words occur only once in their text take no part, which
leaves few of them in ordinary prose.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import python_tasks
from ownerpack.llm.texthash import Texts, chunks, mix, prefix_sums, range_hash, window_hashes

# A run has at least so many words, and so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
# Words of the smallest block. The grid has two places for each block length.
_BLOCK = 4


class WaveletTree:
    """Values of an array by their binary digits, for queries on any part of the array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            one = values >> bit & 1 > 0
            ones = np.concatenate(([0], np.cumsum(one)))
            self.levels.append((bit, ones, len(values) - ones[-1]))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, start: np.ndarray, end: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each query, the smallest value greater than ``above`` between two places of the array, or -1."""
        least = above + 1
        skip, low, high = np.zeros_like(start), start, end
        for bit, ones, zeros in self.levels:  # how many values are below ``least``
            one, a, b = least >> bit & 1 > 0, ones[low], ones[high]
            skip += np.where(one, high - b - low + a, 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        skip = np.where(least >> self.bits > 0, end - start, skip)
        found = skip < end - start
        value, low, high = np.zeros_like(start), start, end
        for bit, ones, zeros in self.levels:  # the value after those
            a, b = ones[low], ones[high]
            smaller = high - b - low + a
            one = skip >= smaller
            skip = np.where(one, skip - smaller, skip)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
            low, high = np.where(found, low, 0), np.where(found, high, 0)
        return np.where(found, value, -1)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the first key, then the others, and each element's group of equal keys, numbered in that order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    return order, group


def candidate_periods(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of text and period such that every run's period is among those of its text.

    ``words`` are hashes of the words of several texts; text i begins at ``first[i]``.
    """
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    blocks = window_hashes(words, _BLOCK)
    inside = text[:len(blocks)] == text[_BLOCK - 1:] if len(blocks) else np.zeros(0, bool)
    place = np.flatnonzero(inside)
    keys = mix(blocks[inside] + text[place].astype(np.uint64))
    order, group = _groups(keys)
    again = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
    place, text = place[again], text[place[again]]
    if not len(place):
        return np.zeros((0, 2), np.int64)
    order, rank = _groups(keys[again])
    index = np.full(len(words) + 1, -1)
    index[place] = np.arange(len(place))
    levels, block = [], _BLOCK
    while True:  # double the length by which the suffixes are ordered
        levels.append((block, rank))
        follower = index[np.minimum(place + block, len(words))]
        same_text = (follower >= 0) & (text[follower] == text)
        rest = np.where(same_text, rank[follower], len(place) + np.arange(len(place)))
        order, rank = _groups(rank, rest)
        if 4 * block > size.max() or rank.max() == len(rank) - 1:
            break
        block *= 2
    tree, found = WaveletTree(order), []
    for block, rank in levels:
        at = np.flatnonzero(place % (block // 2) == 0)
        ranked = rank[order]
        start, end = np.searchsorted(ranked, rank[at]), np.searchsorted(ranked, rank[at], "right")
        several = end - start > 1
        at = at[several]
        following = tree.successor(start[several], end[several], at)
        period = place[following] - place[at]
        near = (following >= 0) & (period <= block)
        found.append(np.stack((text[at[near]], period[near]), 1))
    return np.unique(np.concatenate(found), axis=0)


def _runs(words: np.ndarray, periods: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of one text; ``periods`` are ascending."""
    found: list[tuple[int, int, int]] = []
    for period in periods:
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, length = edge[::2], edge[1::2] - edge[::2] + period
        enough = length >= max(MIN_WORDS, MIN_PERIODS * period)
        found += [(s, n, period) for s, n in zip(start[enough].tolist(), length[enough].tolist())
                  if not any(period % q == 0 and a <= s and s + n <= a + m for a, m, q in found)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, joined by single blanks, without those that only repeat a run's first period."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = compress(words, keep)
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text: doc_id, runs, collapsed.

    ``runs`` holds (start, length, period) in words, numbered from 0 and ordered
    by start, then period. A run has at least 6 words and 4 periods; its period
    is its smallest one, and it extends as far as it keeps that period.
    ``collapsed`` is the text with each run cut to its first period.

    Words are separated by ASCII white space and compared exactly. A null text
    has no words. Every input row gives one row, whatever its id; other columns
    are ignored.
    """
    python_tasks(docs.sparkSession)

    def find(batches):
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for part in chunks(batches):
            texts = Texts(part.column("text"))
            start, end = texts.words()
            words = range_hash(prefix_sums(texts.data), start, end)
            first = np.searchsorted(start, texts.bounds)
            periods: dict[int, list[int]] = {}
            for text, period in candidate_periods(words, first).tolist():
                periods.setdefault(text, []).append(period)
            raw, at = texts.data.tobytes(), texts.bounds.tolist()
            runs = [_runs(words[first[i]:first[i + 1]], periods[i]) if i in periods else [] for i in range(len(at) - 1)]
            collapsed = [_without_repeats(raw[a:b], r) for a, b, r in zip(at[:-1], at[1:], runs)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([[dict(zip(("start", "length", "period"), r)) for r in x] for x in runs], kind),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
