"""Hash the words and word shingles of many texts at once, inside a task.

A batch of texts is one byte buffer with offsets, as Arrow stores it. Words are
maximal runs of bytes other than the six ASCII white-space characters. A word's
hash is a difference of prefix sums over the buffer, so a batch takes a fixed
number of array passes however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds the arrays.
CHUNK_BYTES = 1 << 19

SPACES = b" \t\n\v\f\r"
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 1))
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Sums from which ``range_hash`` takes the hash of any byte range."""
    return value_sums((_FOLDED if fold_case else _BYTE)[data])


def value_sums(values: np.ndarray) -> np.ndarray:
    """As :func:`prefix_sums`, for well mixed 64-bit values instead of bytes."""
    power, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal ranges of bytes have equal hashes."""
    _, inverse = _power_tables(len(sums))
    length = (end - start).astype(np.uint64)
    return mix((sums[end] - sums[start]) * inverse[start] + length * _STEP)


class Texts:
    """Some texts as one byte array; ``bounds[i]:bounds[i + 1]`` is text i."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)
        offsets = offsets[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.bounds = offsets - offsets[0]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; words never cross texts."""
        filled = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], filled))
        after = np.concatenate((filled, [False]))
        changes = before != after
        joint = edge & before & after
        start = np.flatnonzero((changes & after) | joint)
        end = np.flatnonzero((changes & before) | joint)
        return start, end

    def word_hashes(self, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the index of each text's first word (plus the end)."""
        start, end = self.words()
        hashes = range_hash(prefix_sums(self.data, fold_case), start, end)
        return hashes, np.searchsorted(start, self.bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, at the run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(size))
    for i in range(size):
        total = total * _BASE + words[i:i + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    Letters A to Z count as lower case. A text of fewer words has its whole
    sequence as the only element; a null text or one without words has none.
    """
    words, first = Texts(column).word_hashes()
    windows = window_hashes(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]


def chunks(batches, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    import pyarrow.compute as pc
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def merged_counts(parts: Iterator[tuple[np.ndarray, np.ndarray]], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up (keys, counts) over all parts of a task, so that it passes each key on once.

    Only when more than ``limit`` distinct keys are held do they go out early.
    """
    held, times, size = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(held)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[first], np.add.reduceat(np.concatenate(times)[order], first)

    for keys, counts in parts:
        held.append(keys)
        times.append(counts)
        size += len(keys)
        if size > 2 * limit:
            keys, counts = merged()
            if len(keys) > limit:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
            held, times, size = [keys], [counts], len(keys)
    if size:
        yield merged()
