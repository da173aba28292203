"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Indexes every substring of `items` and finds which of their windows occur in a text.

    `window_sizes` gives each item's window length in words.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)

        # Map state -> window size -> indices of the items that contain the window.
        self._marks: dict[int, dict[int, set[int]]] = {}
        for item_index, (item, window_size) in enumerate(zip(items, window_sizes)):
            state = 0
            for end, word in enumerate(item, 1):
                state = self._moves[state][word]
                while self._length[self._link[state]] >= window_size:
                    state = self._link[state]
                if end >= window_size:
                    self._marks.setdefault(state, {}).setdefault(
                        window_size, set()
                    ).add(item_index)

        self._marked_suffix = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            inherited = self._marked_suffix[self._link[state]]
            self._marked_suffix[state] = state if state in self._marks else inherited

    def occurrences(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield (end, window size, longest match length, item indices) for each matching window."""
        transitions = self._moves
        links = self._link
        lengths = self._length
        marked_suffix = self._marked_suffix
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            suffix = marked_suffix[state]
            while suffix:
                for window_size, item_indices in self._marks[suffix].items():
                    if window_size <= match_length:
                        yield end, window_size, match_length, item_indices
                suffix = marked_suffix[links[suffix]]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add({}, 0, self._length[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of `state` plus `word`; clone if needed."""
        target = self._moves[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1
