"""Set similarity join within a tile, using an R-tree over the sets' count vectors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from foreblock.llm.kernels.arrays import (
    unpack_list_column,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    run_sums,
)

LINKS_SCHEMA = "doc_id bigint, other bigint, jaccard double"
MERGES_SCHEMA = "cell bigint, doc_id bigint, other bigint"

FAN_OUT = 16
_MIN_GROUPS = 16
_SHINGLES_PER_GROUP = 2
_VERIFY_BATCH_SIZE = 32


class CountTree:
    """A packed R-tree whose points hold a set's shingle count per hash group.

    The overlap of two sets is at most the sum of their element-wise minimum counts. The upper corner of a node's
    bounding box bounds that sum for all sets in its subtree, and their minimum size bounds the union.
    """

    def __init__(self, members: np.ndarray, points: np.ndarray, sizes: np.ndarray):
        self._members = _bulk_load_order(members, np.column_stack([sizes, points]))
        self._levels = [(points[self._members], sizes[self._members])]
        while len(self._levels[-1][1]) > FAN_OUT:
            corners, min_sizes = self._levels[-1]
            nodes = np.arange(0, len(min_sizes), FAN_OUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, nodes),
                    np.minimum.reduceat(min_sizes, nodes),
                )
            )

    def search(
        self, point: np.ndarray, size: int, percent: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return the members selected by ``mask`` whose Jaccard similarity to the query set may reach ``percent``."""
        nodes = np.zeros(1, np.int64)
        for level in reversed(range(len(self._levels))):
            corners, min_sizes = self._levels[level]
            nodes = (FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if level == 0:
                nodes = nodes[mask[self._members[nodes]]]
            overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                100 * overlap
                >= percent * (size + np.maximum(min_sizes[nodes] - overlap, 0))
            ]
        return self._members[nodes]


class Tile:
    """A group of sets to self-join. Only shingles that occur in at least two documents are stored and counted."""

    def __init__(
        self,
        offsets: np.ndarray,
        shingles: np.ndarray,
        sizes: np.ndarray,
        indexed: np.ndarray,
        percent: int,
    ):
        self._offsets = offsets
        self._shingles = shingles
        self._sizes = sizes
        self._percent = percent
        groups = max(_MIN_GROUPS, len(shingles) // (_SHINGLES_PER_GROUP * len(sizes)))
        counts = np.bincount(
            offsets_to_run_ids(offsets) * groups + shingles % groups,
            minlength=len(sizes) * groups,
        )
        self._points = counts.astype(np.int32).reshape(-1, groups)
        self._tree = CountTree(np.flatnonzero(indexed), self._points, sizes)

    def candidates(self, member: int, mask: np.ndarray) -> np.ndarray:
        return self._tree.search(
            self._points[member], self._sizes[member], self._percent, mask
        )

    def verify(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold, along with their exact Jaccard similarities."""
        query = np.sort(
            self._shingles[self._offsets[member] : self._offsets[member + 1]]
        )
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        other = self._shingles[concat_ranges(self._offsets[candidates], lengths)]
        overlap = run_sums(
            query.take(np.searchsorted(query, other), mode="clip") == other,
            lengths_to_offsets(lengths),
        )
        union = self._sizes[member] + self._sizes[candidates] - overlap
        is_match = 100 * overlap >= self._percent * union
        return candidates[is_match], overlap[is_match] / union[is_match]


def all_links(percent: int, members: pa.Table) -> pa.Table:
    """Return all similar pairs of a ``probing`` member and a smaller ``indexed`` one in its tile, larger id first."""
    edges = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for tile, columns in _iter_tiles(members, percent):
        doc_ids = columns["doc_id"]
        sizes = columns["n_shingles"]
        for member in np.flatnonzero(columns["probing"]):
            doc_id, size = doc_ids[member], sizes[member]
            is_smaller = (sizes < size) | (sizes == size) & (doc_ids < doc_id)
            matches, similarities = tile.verify(
                member, tile.candidates(member, is_smaller)
            )
            edges.append(
                (
                    np.maximum(doc_ids[matches], doc_id),
                    np.minimum(doc_ids[matches], doc_id),
                    similarities,
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        ["doc_id", "other", "jaccard"],
    )


def merges(percent: int, members: pa.Table) -> pa.Table:
    """Return a forest of edges that gives the same connected components as all similar pairs within each tile.

    Members that start with the same ``label`` or are already connected aren't compared. Members connected to
    their cell's ``pivot`` point to it.
    """
    edges = [(np.empty(0, np.int64),) * 3]
    for tile, columns in _iter_tiles(members, percent):
        labels = columns["label"].copy()
        pivot = columns["pivot"][0]
        for member in np.flatnonzero(columns["probing"]):
            in_other_component = labels != labels[member]
            if not in_other_component.any():
                break
            candidates = tile.candidates(member, in_other_component)
            while len(candidates):
                matches, _ = tile.verify(member, candidates[:_VERIFY_BATCH_SIZE])
                candidates = candidates[_VERIFY_BATCH_SIZE:]
                if len(matches):
                    to_merge = labels[np.append(matches, member)]
                    labels[(labels[:, None] == to_merge).any(axis=1)] = (
                        pivot if pivot in to_merge else to_merge.min()
                    )
                    candidates = candidates[labels[candidates] != labels[member]]
        relabeled = np.flatnonzero(labels != columns["label"])
        edges.append(
            (
                columns["cell"][relabeled],
                columns["doc_id"][relabeled],
                labels[relabeled],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)], ["cell", "doc_id", "other"]
    )


def _iter_tiles(
    members: pa.Table, percent: int
) -> Iterator[tuple[Tile, dict[str, np.ndarray]]]:
    members = members.sort_by(
        [(name, "ascending") for name in ("cell", "tile", "doc_id")]
    )
    offsets, shingles = unpack_list_column(members["shared"])
    shingles = shingles.to_numpy()
    columns = {
        name: members[name].to_numpy()
        for name in members.column_names
        if name != "shared"
    }
    for start, end in pairwise(
        [*run_starts(columns["cell"], columns["tile"]), len(members)]
    ):
        tile_cols = {name: values[start:end] for name, values in columns.items()}
        if end - start > 1 and tile_cols["indexed"].any():
            bounds = offsets[start : end + 1]
            hashes = shingles[bounds[0] : bounds[-1]]
            yield Tile(
                bounds - bounds[0],
                hashes,
                tile_cols["n_shingles"],
                tile_cols["indexed"],
                percent,
            ), tile_cols


def _bulk_load_order(members: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """Order members for top-down bulk loading by recursively splitting into full subtrees along the widest axis."""
    if len(members) <= FAN_OUT:
        return members
    split_axis = np.ptp(coordinates[members], axis=0).argmax()
    members = members[np.argsort(coordinates[members, split_axis], kind="stable")]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(members):
        subtree_size *= FAN_OUT
    partitions = np.split(members, range(subtree_size, len(members), subtree_size))
    return np.concatenate(
        [_bulk_load_order(partition, coordinates) for partition in partitions]
    )
