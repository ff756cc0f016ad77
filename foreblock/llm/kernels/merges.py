"""Compatibility checks for adjacent pieces in a byte-pair encoding (BPE).

A segmentation matches the BPE output if and only if every adjacent pair, encoded on its own, yields the same two
pieces (Berglund and van der Merwe, 2023). A left-to-right search can therefore find it without merging the text.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

_NO_MERGE_RANK = math.inf

# Linked list of the symbols at one end of a piece during merging: (symbol, rank at which it is replaced, next node).
Edge = tuple[str, float, "Edge | None"]


class MergeOrder:
    """BPE merge rules: two symbols merge if they concatenate to a piece, lowest rank first and leftmost on ties."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks, self._edges = ranks, {}

    def keeps_apart(self, left: str, right: str) -> bool:
        """Check that ``left + right`` encodes to these two pieces. ``left`` must be reachable by merges, or empty."""
        right_edge = (self._edges.get(right) or self._trace(right))[0]
        if not (left and right_edge):
            return right_edge is not None
        left_symbol, left_rank, left_edge = (
            self._edges.get(left) or self._trace(left)
        )[1]
        right_symbol, right_rank, right_edge = right_edge
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_symbol, right_rank, right_edge = right_edge
            elif left_edge:
                left_symbol, left_rank, left_edge = left_edge
            else:
                return True

    def _trace(self, piece: str) -> tuple[Edge | None, Edge | None]:
        """Merge a piece's characters and cache its two edge chains. Both are ``None`` if the piece is unreachable."""
        symbols = list(piece)
        prefixes = {}
        suffixes = {}
        rank = 0.0
        while rank < _NO_MERGE_RANK:
            merges = (
                (self._ranks.get(a + b, _NO_MERGE_RANK), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
            for edge, symbol in ((prefixes, symbols[0]), (suffixes, symbols[-1])):
                edge[symbol] = max(rank, edge.get(symbol, rank))
            symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
        edges = (
            (_build_edge_chain(prefixes), _build_edge_chain(suffixes))
            if piece in prefixes
            else (None, None)
        )
        if piece in self._ranks:
            self._edges[piece] = edges
        return edges


def _build_edge_chain(symbol_ranks: dict[str, float]) -> Edge | None:
    edge = None
    for symbol, rank in reversed(symbol_ranks.items()):
        edge = symbol, rank, edge
    return edge
