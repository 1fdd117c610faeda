"""Token ids of many short byte spans, each distinct span encoded about once.

Encoders work on pieces of a text that do not influence one another, and most pieces come up again and again. The
cache finds known pieces by a 64-bit hash in a table of fixed size with plain numpy lookups; only the others are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Encodes spans (data, starts, ends, keys): the ids of all of them on end, and how many each has.
Encode = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

SLOTS = 1 << 20
#: Ids kept at most before the cache starts anew.
MOST_IDS = 1 << 23


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, on end."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


class SpanCache:
    def __init__(self, encode: Encode) -> None:
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(SLOTS, np.uint64)
        self._starts = np.zeros(SLOTS, np.int64)
        self._lengths = np.full(SLOTS, -1, np.int32)
        self._ids, self._used = np.empty(1 << 20, np.int32), 0

    def _keep(self, ids: np.ndarray) -> None:
        used = self._used + len(ids)
        if used > len(self._ids):
            self._ids = np.concatenate((self._ids[: self._used], np.empty(max(used, self._used), np.int32)))
        self._ids[self._used : used] = ids
        self._used = used

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans on end, and the number of ids of each; equal ``keys`` mean equal ids."""
        if self._used > MOST_IDS:
            self._clear()
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        lengths, places = self._lengths[slot].astype(np.int64), self._starts[slot]
        new = np.flatnonzero((self._keys[slot] != keys) | (lengths < 0))
        if len(new):
            distinct, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            sample = new[first]
            ids, counts = self._encode(data, starts[sample], ends[sample], distinct)
            begins = self._used + np.cumsum(counts) - counts
            self._keep(ids)
            lengths[new], places[new] = counts[back], begins[back]
            at = slot[sample]
            self._keys[at], self._starts[at], self._lengths[at] = distinct, begins, counts
        return gathered(self._ids, places, lengths), lengths
