"""A generalised suffix automaton, which recognises every substring of several token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton with integer states, at most two per token. State 0 is the empty string.

    ``ends[state]`` maps each sequence containing the state's substrings to their first and last
    end positions in that sequence. ``wholes[state]`` lists the sequences that are suffixes of the
    state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[dict[int, tuple[int, int]]] = [{} for _ in self._moves]
        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            self._locate(sequence_id, sequence)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self.wholes[state] += self.wholes[self._link[state]]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Follow the ``token`` transition, cloning the target if it also has longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _locate(self, sequence_id: int, sequence: Sequence[int]) -> None:
        prefix_state = 0
        for end, token in enumerate(sequence, 1):
            state = prefix_state = self._moves[prefix_state][token]
            while state:
                first_end, _ = self.ends[state].get(sequence_id, (end, end))
                self.ends[state][sequence_id] = (first_end, end)
                state = self._link[state]
        self.wholes[prefix_state].append(sequence_id)
