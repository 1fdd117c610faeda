"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare word sequences work inside Arrow batches. This module turns a batch of
texts into one flat array of word hashes plus the offset of each text, without a Python loop over
words. A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Spans longer than this are hashed one by one.
LONG_SPAN = 128
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: By count n from 0 to 8: a mask for the first n bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
#: Bytes of text handed to a numpy pass at a time (a longer text still forms one slice).
SLICE_BYTES = 8 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(steps + np.uint64(seed)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end and the n + 1 offsets of the texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross a text border: their starts, ends, and the number of runs before each text."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    borders = np.zeros(len(inside) + 1, dtype=bool)
    borders[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | borders[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | borders[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each byte span; spans are not empty and may overlap.

    Eight bytes are taken in at a time: a span's unaligned eight bytes are put together from two
    aligned loads. The few spans over ``LONG_SPAN`` bytes are hashed one by one.
    """
    lengths = ends - starts
    aligned = np.zeros(len(data) // 8 + 2, np.uint64)
    aligned.view(np.uint8)[: len(data)] = data
    out = lengths.astype(np.uint64) * MULTIPLIER
    live = slice(None)
    for at in range(0, min(int(lengths.max(initial=0)), LONG_SPAN), 8):
        if at:
            live = np.flatnonzero(lengths > at)
        place = starts[live] + at
        shift = ((place & 7) << 3).astype(np.uint64)
        cell = place >> 3
        eight = (aligned[cell] >> shift) | ((aligned[cell + 1] << np.uint64(1)) << (np.uint64(63) - shift))
        eight &= FIRST_BYTES[np.minimum(lengths[live] - at, 8)]
        mix = (out[live] ^ eight) * MULTIPLIER
        out[live] = mix ^ (mix >> np.uint64(32))
    for i in np.flatnonzero(lengths > LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return mixed(out)


def word_hashes(texts: pa.Array, fold: np.ndarray = SAME) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the n + 1 word offsets of the texts."""
    data, offsets = text_bytes(texts)
    starts, ends, first = runs(~SEPARATORS[data], offsets)
    return hash_spans(data if fold is SAME else fold[data], starts, ends), first


def window_hashes(words: np.ndarray, size: int, seed: int = 2) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    part = np.empty(n, np.uint64)
    for i, factor in enumerate(random_odd(size, seed)):
        np.multiply(words[i : i + n], factor, out=part)
        out += part
    return mixed(out)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, sorted; a shorter text is one shingle, one without words has none."""
    windows = window_hashes(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.empty(0, np.uint64)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts come to about ``most`` bytes; one longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
