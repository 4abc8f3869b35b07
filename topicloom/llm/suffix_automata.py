"""Suffix automata and vectorised greedy parsing of texts into longest-match phrases."""

from dataclasses import dataclass

import numpy as np

# Pads the unused end of a lane (one column of a byte matrix). Never occurs in normalised text.
PADDING = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 match exactly the substrings of a text.

    It has fewer than two states and three transitions for each of the text's ``length`` bytes.
    """

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
        return cls(len(text), sources.copy(), symbols.astype(np.uint8), targets.copy())

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes. An unknown byte is one phrase.

        All columns are processed in lockstep using a dense transition table. Each entry holds the
        next state's row offset, with the lowest bit set if the transition starts a new phrase.
        """
        alphabet = np.unique(self.symbols)
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
        byte_to_column[PADDING] = 0
        width = len(alphabet) + 2 + len(alphabet) % 2
        # An extra state with no transitions represents the boundary between phrases.
        boundary_state = int(self.targets.max(initial=0)) + 1
        restart_row = np.full(width, boundary_state * width + 1, np.int32)
        restart_row[0] -= 1
        from_root = self.sources == 0
        restart_row[byte_to_column[self.symbols[from_root]]] = (
            self.targets[from_root] * width + 1
        )
        table = np.tile(restart_row, boundary_state + 1)
        table[self.sources * width + byte_to_column[self.symbols]] = (
            self.targets * width
        )

        state = np.full(lanes.shape[1], boundary_state * width, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            state = table.take(state + byte_to_column.take(row))
            phrase_counts += state & 1
            state &= ~1
        return phrase_counts
