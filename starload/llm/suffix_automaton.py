"""A suffix automaton over passages, for computing matching statistics (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Indexes every substring of the given passages and tracks which occur more than once.

    For n symbols it has fewer than 2n states and 3n transitions, and is built in linear time.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[int], int]]):
        """Build the automaton from ``passages``, given as (symbols, occurrence count) pairs."""
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._length = [-1], [0]
        repeated, last = set(), 0
        for index, (symbols, count) in enumerate(passages):
            # A unique separator prevents matches from crossing passage boundaries.
            end_states = self._extend(last, [*symbols, str(index)])
            last = end_states.pop()
            if count > 1:
                repeated.update(end_states)
        # Suffix link targets are repeats: their substrings also end wherever the source state's do.
        repeated.update(self._link, [0])
        self._longest_repeat = [
            self._length[state if state in repeated else link]
            for state, link in enumerate(self._link)
        ]

    def matching_statistics(self, symbols: Iterable[int]) -> list[int]:
        """Return the length of the longest repeated substring ending at each position."""
        transitions = self._next
        links = self._link
        lengths = self._length
        repeats = self._longest_repeat
        state, match_length, statistics = 0, 0, []
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            statistics.append(
                match_length if match_length < repeats[state] else repeats[state]
            )
        return statistics

    def _extend(self, last: int, symbols: Iterable[Hashable]) -> list[int]:
        """Extend the automaton from state ``last`` and return the state after each symbol."""
        transitions = self._next
        links = self._link
        lengths = self._length
        end_states = []
        for symbol in symbols:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            end_states.append(last)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        return end_states
