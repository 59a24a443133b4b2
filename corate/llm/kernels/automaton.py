"""Suffix automata over words or bytes (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognizes every substring of the added sequences, using at most two states per symbol. State 0 is the root.

    For each state, ``moves`` holds its transitions, ``links`` its suffix link, ``depths`` the length of its longest
    string, and ``origins`` the id of the first sequence that contained its strings.
    """

    moves: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    origins: list[int] = field(default_factory=lambda: [0])

    def add(self, symbols: Iterable[Hashable], origin: int = 0) -> list[int]:
        """Add a sequence and return, for each position, the length of the longest previously seen substring ending there."""
        transitions = self.moves
        links = self.links
        depths = self.depths
        last, lengths = 0, []
        for symbol in symbols:
            state, new_state = last, 0
            if symbol not in transitions[last]:
                new_state = len(transitions)
                transitions.append({})
                links.append(0)
                depths.append(depths[last] + 1)
                self.origins.append(origin)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = new_state
                    state = links[state]
            match_state = transitions[state][symbol] if state >= 0 else 0
            if match_state and depths[match_state] != depths[state] + 1:
                match_state = self._split(state, symbol, match_state)
            if new_state:
                links[new_state] = match_state
            last = new_state or match_state
            lengths.append(depths[match_state])
        return lengths

    def match(self, symbols: Iterable[Hashable]) -> tuple[list[int], list[int]]:
        """Return matching statistics: the length and origin of the longest indexed substring ending at each position."""
        transitions = self.moves
        links = self.links
        depths = self.depths
        state, length, lengths, origins = 0, 0, [], []
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = depths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            lengths.append(length)
            origins.append(self.origins[state])
        return lengths, origins

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """Clone ``target`` to hold its shorter strings, which now have an extra end position, and return the clone."""
        transitions, links = self.moves, self.links
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self.depths.append(self.depths[state] + 1)
        self.origins.append(self.origins[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone
