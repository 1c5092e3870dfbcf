"""A suffix automaton over the words of many items, and the item windows it recognises.

A state stands for word sequences that end at the same places of the items.
Reading a text word by word, the automaton holds the longest sequence that
ends at the current word and occurs in some item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

ROOT = 0


class States:
    """The automaton while items are added: per state its longest sequence's size, its suffix link and its next states."""

    def __init__(self):
        self.size, self.link = [0], [-1]
        self.next: list[dict[int, int]] = [{}]

    def state(self, size: int, following: dict[int, int]) -> int:
        self.size.append(size)
        self.link.append(ROOT)
        self.next.append(following)
        return len(self.size) - 1

    def add(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in ``last`` and return its state."""
        if word in self.next[last]:
            return self.exact(last, word)
        state = self.state(self.size[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self.exact(last, word)
        return state

    def exact(self, last: int, word: int) -> int:
        """The state after ``last`` and ``word``, split off if it also holds longer sequences that end at fewer places."""
        known = self.next[last][word]
        if self.size[known] == self.size[last] + 1:
            return known
        part = self.state(self.size[last] + 1, dict(self.next[known]))
        self.link[part], self.link[known] = self.link[known], part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part


class SuffixAutomaton:
    """Recognises the windows of ``items``, lists of word numbers, in flat arrays.

    A window is ``window`` consecutive words of an item, or all words of an
    item that has fewer; an item without words has none.
    """

    def __init__(self, items: list[list[int]], window: int):
        states = States()
        for words in items:
            last = ROOT
            for word in words:
                last = states.add(last, word)
        self.size, self.link = np.array(states.size, np.int32), np.array(states.link, np.int32)
        keys = np.array([state << 32 | word for state, following in enumerate(states.next) for word in following], np.int64)
        after = np.array([state for following in states.next for state in following.values()], np.int32)
        order = np.argsort(keys)
        self.keys, self.after = keys[order], after[order]
        windows = set()
        for item, words in enumerate(items):
            need = min(window, len(words))
            windows.update((self.holding(state, need) << 32 | need, item) for _, state, length in self.read(words) if length >= need)
        self.windows, self.items = np.array(sorted(windows), np.int64).reshape(-1, 2).T.copy()
        self.lengths = np.unique(self.windows & 0xFFFFFFFF).tolist()

    def following(self, state: int, word: int) -> int:
        key = state << 32 | word
        at = int(self.keys.searchsorted(key))
        return int(self.after[at]) if at < len(self.keys) and self.keys[at] == key else -1

    def read(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of each word at which an item's sequence ends: the longest one's state and length.

        Words that no item has are numbered -1.
        """
        state, length = ROOT, 0
        for place, word in enumerate(words):
            after = self.following(state, word)
            while after < 0 and state != ROOT:
                state = int(self.link[state])
                length = int(self.size[state])
                after = self.following(state, word)
            if after >= 0:
                state, length = after, length + 1
                yield place, state, length

    def holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a sequence that ``state`` holds."""
        while self.size[self.link[state]] >= length:
            state = int(self.link[state])
        return state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, list[int]]]:
        """(start, end, item numbers) of every window that occurs in ``words``."""
        for place, state, length in self.read(words):
            for need in self.lengths:
                if need > length:
                    break
                a, b = self.windows.searchsorted((self.holding(state, need) << 32 | need) + np.arange(2))
                if a < b:
                    yield place + 1 - need, place + 1, self.items[a:b].tolist()
