"""A suffix automaton over word numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Every run of consecutive words of the texts added to it, in space linear in their length."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._last = 0
        self._texts = 0

    def add(self, words: Iterable[int]) -> None:
        """Add one text; no run reaches from one text into the next."""
        self._texts += 1
        self._extend(-self._texts)  # words are not negative, so this one separates texts
        for word in words:
            self._extend(word)

    def _extend(self, word: int) -> None:
        following, link, length = self._next, self._link, self._length
        state, at = len(length), self._last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            known = following[at][word]
            if length[known] == length[at] + 1:
                link[state] = known
            else:
                copy = len(length)
                following.append(following[known].copy())
                length.append(length[at] + 1)
                link.append(link[known])
                link[known] = link[state] = copy
                while at >= 0 and following[at].get(word) == known:
                    following[at][word] = copy
                    at = link[at]
        self._last = state

    def matching_statistics(self, words: Iterable[int]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the texts contain."""
        following, link, lengths = self._next, self._link, self._length
        state = length = 0
        for word in words:
            onward = following[state].get(word)
            while onward is None and state:
                state = link[state]
                length = lengths[state]
                onward = following[state].get(word)
            if onward is None:
                length = 0
            else:
                state = onward
                length += 1
            yield length
