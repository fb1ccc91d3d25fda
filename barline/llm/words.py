"""Vectorised word splitting and hashing over whole Arrow batches of text.

A word is a run of bytes other than the space and the control characters tab to carriage
return; other white space (a no-break space, say) belongs to words. Nothing here works word
by word in Python: byte positions, word boundaries and hashes are numpy arrays over many
documents at once, in spans of a quarter of a megabyte so that memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse, at least ``length`` of them."""
    if len(_powers.get("up", ())) < length:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(length, SPAN_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the ``len + 1`` places where its texts begin.
    A NULL text is an empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into spans of about SPAN_BYTES that never cut a word."""
    at, end = 0, len(data)
    while at < end:
        stop = min(at + SPAN_BYTES, end)
        while stop < end:
            text_start = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            if text_start > at:
                stop = int(text_start)
                break
            blank = np.flatnonzero(_blank(data[at:stop]))
            if len(blank):
                stop = at + int(blank[-1]) + 1
                break
            stop = min(stop + SPAN_BYTES, end)
        yield at, stop
        at = stop


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def hash_words(texts: pa.Array, lower: bool = False,
               stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, in order, and the ``len + 1`` places where
    each text's words begin in that array. ``lower`` folds A-Z first; ``stem`` hashes only that
    many leading bytes of a word."""
    data, offsets = text_buffers(texts)
    hashes, firsts = [], []
    for a, b in _spans(data, offsets):
        part = data[a:b]
        inside = ~_blank(part)
        cut = np.zeros(b - a + 1, dtype=bool)
        here = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)]
        cut[here - a] = True
        cut[0] = cut[-1] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        if stem:
            ends = np.minimum(ends, starts + stem)
        up, down = _power_tables(b - a)
        letters = (_LOWER[part] if lower else part).astype(np.uint64)
        letters += np.uint64(1)
        letters *= up[:b - a]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)))
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        firsts.append(starts + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def join_windows(left: np.ndarray, width: int, right_width: int | None = None,
                 right: np.ndarray | None = None) -> np.ndarray:
    """Hashes of windows ``width + right_width`` words long from hashes of windows of
    ``width`` words (and, where the second half differs in length, ``right_width``)."""
    right = left if right is None else right
    right_width = width if right_width is None else right_width
    count = max(0, len(right) - width)
    factor = np.uint64(pow(_WORD_BASE, right_width, 1 << 64))
    return left[:count] * factor + right[width:width + count]


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive entries of ``words``, by doubling: a run
    of 2n is two runs of n. Runs that leave a text are the caller's to drop."""
    done, size, power, powered = None, 0, words, 1
    while True:
        if width & powered:
            done = power if done is None else join_windows(done, size, powered, power)
            size += powered
        if size == width:
            return done
        power = join_windows(power, powered)
        powered *= 2


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose texts have about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        base = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
