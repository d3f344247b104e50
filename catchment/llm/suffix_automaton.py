"""A generalised suffix automaton that recognises every substring of a set of sequences in linear space."""

from collections.abc import Iterable, Iterator, Mapping, Sequence


class SuffixAutomaton:
    """Each state represents the suffixes of a string that are longer than the longest string of its suffix link."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def scan(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest suffix that occurs in an indexed sequence."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def window_states(self, sequence: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state of each window of `length` symbols. `sequence` must be one of the indexed sequences."""
        state = 0
        for num_read, symbol in enumerate(sequence, 1):
            state = self._moves[state][symbol]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if num_read >= length:
                yield state

    def with_suffixes(self, labels_by_state: Mapping[int, Sequence]) -> list[tuple]:
        """Return each state's own labels followed by those inherited through suffix links, longest suffix first."""
        all_labels: list[tuple] = [()] * len(self._moves)
        for state in sorted(range(1, len(all_labels)), key=self._longest.__getitem__):
            all_labels[state] = (
                tuple(labels_by_state.get(state, ())) + all_labels[self._link[state]]
            )
        return all_labels

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of `state` plus `symbol`, cloning the target if needed."""
        target = self._moves[state][symbol]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
