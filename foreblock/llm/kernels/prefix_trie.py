"""Count pieces per pre-token, using a trie so that each shared prefix is scored only once."""

from collections import deque

import numpy as np
import pyarrow as pa

from foreblock.llm.kernels.arrays import distinct, run_sums
from foreblock.llm.kernels.pieces import (
    START_STEP,
    UNKNOWN_ID,
    PieceAutomaton,
    PieceModel,
    to_bytes,
    to_characters,
)

# Larger than any code point, and odd so that edge keys are well distributed in a hash table.
_EDGES_PER_NODE = 0x110001


class PrefixTrie:
    """A trie that caches the best forward score and the piece count of each pre-token prefix.

    A node's values depend only on its ancestors, so inserting a pre-token costs one Viterbi step per new node.
    The trie lives for the duration of its task and is cleared once it reaches ``max_nodes``. If it fills up during
    an insert, the rest of that pre-token is scored without adding nodes.
    """

    def __init__(self, model: PieceModel, max_nodes: int):
        self._automaton = PieceAutomaton(model)
        self._max_nodes = max_nodes
        self._longest_piece = max(map(len, model.pieces))
        self._clear()

    def __len__(self) -> int:
        return 1 + len(self._children)

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token count and piece count of each text."""
        pre_tokens = self._automaton.pre_tokens(text)
        values = pre_tokens.values()
        codes, first_indices = distinct(values)
        unique_values = (
            values.take(first_indices).to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.array(
            [
                self._terminal_counts.get(value) or self.insert(value)
                for value in unique_values
            ],
            np.int64,
        )
        return pre_tokens.counts(), run_sums(counts[codes], pre_tokens.offsets)

    def insert(self, pre_token: bytes) -> int:
        """Insert a pre-token and return its piece count."""
        if len(self) >= self._max_nodes:
            self._clear()
        children, node, count = self._children, 0, 0
        steps = deque([START_STEP], self._longest_piece)
        counts = deque([0], self._longest_piece)
        for character in to_characters(pre_token):
            edge = node * _EDGES_PER_NODE + ord(character)
            if edge in children:
                node, step, count = children[edge]
            else:
                _, piece, piece_id, _ = step = self._automaton.advance(steps, character)
                count = counts[-len(piece)] + (
                    len(to_bytes(piece)) if piece_id == UNKNOWN_ID else 1
                )
                node = len(children) + 1
                if node < self._max_nodes:
                    children[edge] = node, step, count
            steps.append(step)
            counts.append(count)
        self._terminal_counts[pre_token] = count
        return count

    def _clear(self) -> None:
        self._children, self._terminal_counts = {}, {}
