"""An Aho-Corasick automaton over integer symbols, stored in flat arrays and vectorized across many texts."""

from typing import NamedTuple

import numpy as np

UNKNOWN = -1
"""Sentinel symbol that occurs in no pattern. It resets the automaton to the root, so it also separates texts."""

_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """A trie with nodes numbered in breadth-first order from the root, node 0. Each node takes 17 bytes.

    Attributes:
        alphabet: The alphabet size.
        edges: Each node's incoming edge, encoded as ``parent * alphabet + symbol``. Sorted, for binary search.
        fallbacks: Each node's failure link: the node of its longest proper suffix.
        outputs: Each node's output link: the node of the longest pattern that ends there, or 0.
        depths: Each node's depth, which is the length of its prefix.
    """

    alphabet: int
    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton for the patterns ``symbols[start : start + length]`` and each pattern's end node."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        end_nodes = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges, children = np.unique(
                end_nodes[active] * alphabet_size + symbols[starts[active] + depth],
                return_inverse=True,
            )
            end_nodes[active] = sum(map(len, levels)) + children
            levels.append(edges)
        depths = np.repeat(
            np.arange(len(levels), dtype=np.min_scalar_type(len(levels))),
            list(map(len, levels)),
        )
        automaton = cls(
            alphabet_size,
            np.concatenate(levels),
            *np.zeros((2, len(depths)), np.int32),
            depths
        )
        automaton.outputs[end_nodes] = end_nodes
        for depth in range(2, len(levels)):
            automaton._link(np.flatnonzero(depths == depth))
        return automaton, end_nodes

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and end node of every pattern match, in no particular order."""
        output_nodes = self.outputs[self._states(symbols)]
        positions = [np.flatnonzero(output_nodes)]
        nodes = [output_nodes[positions[0]]]
        while len(nodes[-1]):
            suffix_matches = self.outputs[self.fallbacks[nodes[-1]]]
            positions.append(positions[-1][suffix_matches > 0])
            nodes.append(suffix_matches[suffix_matches > 0])
        return np.concatenate(positions), np.concatenate(nodes)

    def _link(self, nodes: np.ndarray) -> None:
        """Compute the failure and output links of one trie level from those of the shallower levels."""
        parents, symbols = np.divmod(self.edges[nodes], self.alphabet)
        self.fallbacks[nodes] = suffixes = self._after(self.fallbacks[parents], symbols)
        self.outputs[nodes] = np.where(
            self.outputs[nodes], nodes, self.outputs[suffixes]
        )

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the automaton state after each symbol.

        A state depends on at most as many symbols as the trie's depth. The text can therefore be split into lanes
        that are scanned in parallel, each overlapping the previous one by that many symbols.
        """
        overlap = int(self.depths[-1])
        num_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS), constant_values=UNKNOWN)
        states = np.zeros((1 + overlap + _LANE_SYMBOLS, num_lanes), np.int32)
        for step in range(overlap + _LANE_SYMBOLS):
            states[step + 1] = self._after(
                states[step], padded[step::_LANE_SYMBOLS][:num_lanes]
            )
        return states[1 + overlap :].T.ravel()[: len(symbols)]

    def _after(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, following failure links as needed."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN)
        states = states[pending]
        while len(pending):
            edges = states.astype(np.int64) * self.alphabet + symbols[pending]
            children = np.searchsorted(self.edges, edges, "right") - 1
            has_edge = self.edges[children] == edges
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states
