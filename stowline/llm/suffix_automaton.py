"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share the same end positions, stored in ``ends`` as (sequence, end).

    ``longest`` holds the length of each state's longest substring, and ``link`` holds its suffix link.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state:
                self.ends[state].append(end_position)
                state = self.link[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find the longest match ending at each (position, token) pair.

        Yields (exclusive end, length, state) for matches of at least ``min_length`` tokens. A gap in the
        positions resets the match.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = end = 0
        for position, token in tokens:
            if position != end:
                state = length = 0
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            end = position + 1
            length = length + 1 if state else 0
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) position to the length of the longest suffix of the match that ends there.

        Suffixes shorter than ``min_length`` tokens are omitted.
        """
        match_lengths = {}
        while length >= min_length:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        while last_state >= 0 and token not in self.moves[last_state]:
            self.moves[last_state][token] = new_state
            last_state = self.link[last_state]
        if last_state >= 0:
            self.link[new_state] = self._exact_successor(last_state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is exactly one token longer, cloning the current one if needed."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
