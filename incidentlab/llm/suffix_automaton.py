"""Suffix automaton over words: every run of words of the added passages is a path in it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Holds any number of passages; matches never run across two of them."""

    def __init__(self) -> None:
        self._steps: list[dict[bytes, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]

    def add(self, words: Iterable[bytes]) -> None:
        """Add a passage."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known run of words that ends there."""
        state = length = 0
        steps, suffix, longest = self._steps, self._suffix, self._longest
        for word in words:
            while state and word not in steps[state]:
                state = suffix[state]
                length = longest[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield length

    def _extend(self, last: int, word: bytes) -> int:
        target = self._steps[last].get(word)
        if target is not None:
            return self._exact(last, word, target)
        new = self._state({}, 0, self._longest[last] + 1)
        while last >= 0 and word not in self._steps[last]:
            self._steps[last][word] = new
            last = self._suffix[last]
        if last >= 0:
            self._suffix[new] = self._exact(last, word, self._steps[last][word])
        return new

    def _exact(self, state: int, word: bytes, target: int) -> int:
        """The target of a step if it only stands for runs that take this step, else a copy that does."""
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        copy = self._state(dict(self._steps[target]), self._suffix[target], length)
        self._suffix[target] = copy
        while state >= 0 and self._steps[state].get(word) == target:
            self._steps[state][word] = copy
            state = self._suffix[state]
        return copy

    def _state(self, steps: dict[bytes, int], suffix: int, longest: int) -> int:
        self._steps.append(steps)
        self._suffix.append(suffix)
        self._longest.append(longest)
        return len(self._steps) - 1
