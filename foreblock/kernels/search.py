"""Top-k dot product search over a bounded tile of victim and subnet vectors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.kernels.systems import to_matrix

_SCORE_BATCH_SIZE = 1 << 15
_ENTRY_BATCH_SIZE = 1 << 17
_MIN_VICTIMS_TO_SPLIT = 8
_ROUND_OFF_TOLERANCE = 1e-12


def best_in_tile(
    victims: pa.Table,
    subnets: pa.Table,
    keys: Sequence[str],
    k: int,
    decimals: int | None,
) -> pa.Table:
    """Return one row per victim with its top ``k`` subnets by dot product as ``entries``.

    Subnets in a victim's ``skip`` list and scores below its ``floor`` are excluded. Scores are compared after
    rounding to ``decimals`` places, if given, and ties go to the smaller subnet. An entry's ``sort_key`` is that
    score negated, so entries are in ascending ``sort_key`` order.
    """
    return pa.concat_tables(Tile(victims, subnets, k, decimals).lists(keys))


def contenders_in_tile(
    victims: pa.Table,
    subnets: pa.Table,
    model_keys: Sequence[str],
    k: int,
    decimals: int | None,
) -> pa.Table:
    """Return the distinct candidate subnets for each victim ``group``, followed by the victim rows.

    Candidates are selected as in :func:`best_in_tile`. A victim with ``k`` entries gets its k-th score as its new
    ``floor``.
    """
    tile = Tile(victims, subnets, k, decimals)
    min_scores = victims["floor"].to_numpy().copy()
    groups, victim_group_indices = np.unique(
        victims["group"].to_numpy(), return_inverse=True
    )
    is_candidate = np.zeros((len(groups), len(subnets)), dtype=bool)
    for victim_idx, top_indices, _, sort_keys in tile.winners():
        is_candidate[victim_group_indices[victim_idx], top_indices] = True
        if len(top_indices) == k:
            min_scores[victim_idx] = -sort_keys.max()
    group_indices, subnet_indices = np.nonzero(is_candidate)
    candidates = tile.subnets.select([*model_keys, "subnet", "features"]).take(
        subnet_indices
    )
    updated_victims = victims.drop_columns(["block", "shard", "floor"]).append_column(
        "floor", pa.array(min_scores)
    )
    tables = [
        candidates.append_column("group", pa.array(groups[group_indices])),
        updated_victims,
    ]
    return pa.concat_tables(tables, promote_options="default")


def build_tiles(
    batches: Iterable[pa.RecordBatch], k: int, decimals: int | None, prune_interval: int
) -> list["Tile"]:
    """Build one tile per ``search`` from a group's rows. Victim rows (non-null ``floor``) must come first.

    To bound memory, subnets outside every victim's current top ``k`` are pruned after every ``prune_interval``
    rows. A group without subnets produces no tiles.
    """

    def split_by_search(table: pa.Table) -> list[Tile]:
        searches = (
            table.filter(pc.equal(table["search"], search))
            for search in table["search"].unique().sort()
        )
        is_victim = pc.field("floor").is_valid()
        inputs = (
            (rows.filter(is_victim).sort_by("position"), rows.filter(~is_victim))
            for rows in searches
        )
        return [
            Tile(victims, subnets, k, decimals)
            for victims, subnets in inputs
            if len(victims)
        ]

    buffer, rows_since_prune = [], 0
    for batch in batches:
        buffer.append(pa.Table.from_batches([batch]))
        rows_since_prune += len(batch)
        if rows_since_prune > prune_interval:
            buffer = [
                rows
                for tile in split_by_search(pa.concat_tables(buffer))
                for rows in (tile.victims, tile.listed_subnets())
            ]
            rows_since_prune = 0
    tiles = split_by_search(pa.concat_tables(buffer))
    return tiles if any(len(tile.subnets) for tile in tiles) else []


class Tile:
    """A block of victims and their candidate subnets. Subnet indices refer to the subnets sorted by name."""

    def __init__(
        self, victims: pa.Table, subnets: pa.Table, k: int, decimals: int | None
    ):
        self.victims = victims
        self.subnets = subnets.sort_by("subnet")
        self.names = self.subnets["subnet"].combine_chunks()
        self._k, self._decimals = k, decimals
        rank = len(victims["features"][0])
        self._vectors = to_matrix(victims["features"], rank)
        self._floors = victims["floor"].to_numpy()
        self._components = np.ascontiguousarray(
            to_matrix(self.subnets["features"], rank).T
        )
        skips = (
            victims["skip"]
            if "skip" in victims.column_names
            else pa.nulls(len(victims), pa.list_(pa.string()))
        )
        self._skipped = (
            pc.index_in(pc.list_flatten(skips), self.names).fill_null(-1).to_numpy()
        )
        self._skip_counts = (
            pc.list_value_length(skips).fill_null(0).to_numpy().astype(np.intp)
        )
        self._skip_starts = np.append(0, np.cumsum(self._skip_counts))

    def lists(self, keys: Sequence[str]) -> Iterator[pa.Table]:
        """Yield batches of victim keys with their ranked ``entries``, preserving the input order."""
        rankings = self.ranked()
        batch_size = max(1, _ENTRY_BATCH_SIZE // self._k)
        for start in range(0, len(rankings), batch_size):
            subnet_indices, scores = zip(*rankings[start : start + batch_size])
            offsets = np.cumsum([0, *map(len, subnet_indices)], dtype=np.int32)
            scores = np.concatenate(scores)
            names = self.names.take(np.concatenate(subnet_indices))
            fields = [self._sort_keys(scores), names, scores]
            entries = pa.StructArray.from_arrays(
                fields, ["sort_key", "subnet", "score"]
            )
            victim_keys = self.victims.select(keys).slice(start, batch_size)
            yield victim_keys.append_column(
                "entries", pa.ListArray.from_arrays(offsets, entries)
            )

    def ranked(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each victim's top-k subnet indices and scores in rank order."""
        rankings = [None] * len(self.victims)
        for victim_idx, subnet_indices, scores, sort_keys in self.winners():
            order = sort_keys.argsort(kind="stable")
            rankings[victim_idx] = subnet_indices[order].astype(np.int32), scores[order]
        return rankings

    def listed_subnets(self) -> pa.Table:
        in_top_k = np.zeros(len(self.subnets), dtype=bool)
        for _, subnet_indices, _, _ in self.winners():
            in_top_k[subnet_indices] = True
        return self.subnets.filter(in_top_k)

    def winners(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each victim's index with its top-k subnet indices, scores and sort keys, in subnet name order."""
        for victim_indices, candidates in self._shortlists():
            components, batch_size = self._components.take(candidates, axis=1), max(
                1, _SCORE_BATCH_SIZE // max(1, len(candidates))
            )
            for start in range(0, len(victim_indices), batch_size):
                batch = victim_indices[start : start + batch_size]
                # Sum term by term for reproducibility: matmul's summation order can vary with the tile shape.
                scores = sum(
                    weights[:, None] * row
                    for weights, row in zip(self._vectors[batch].T, components)
                )
                sort_keys = self._sort_keys(scores)
                eligible = (sort_keys < np.inf) & ~(
                    sort_keys > -self._floors[batch, None]
                )
                for victim_idx, row_scores, row_keys, row_eligible in zip(
                    batch, scores, sort_keys, eligible
                ):
                    if self._skip_counts[victim_idx] and len(candidates):
                        skipped = self._skipped[
                            self._skip_starts[victim_idx] : self._skip_starts[
                                victim_idx + 1
                            ]
                        ]
                        positions = candidates.searchsorted(skipped) % len(candidates)
                        row_eligible[positions[candidates[positions] == skipped]] = (
                            False
                        )
                    top_k = _top_k_indices(row_keys, row_eligible, self._k)
                    yield victim_idx, candidates[top_k], row_scores[top_k], row_keys[
                        top_k
                    ]

    def _shortlists(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield victim indices grouped by vector direction, with each group's candidate subnet indices.

        The bounding box of a group's directions gives lower and upper bounds on each subnet's score. A subnet is
        pruned if its upper bound is below the lower bounds of ``k`` others, or below every victim's minimum score.
        Splitting the group in half tightens the bounds.
        """
        norms = np.linalg.norm(self._vectors, axis=1)
        norms[(norms == 0) | np.isinf(norms)] = 1
        directions = self._vectors / norms[:, None]
        min_scores = self._floors / norms
        # Scores within this tolerance may tie after rounding or underflow.
        tolerance = (
            1e-300 if self._decimals is None else 1.001 * 10.0**-self._decimals
        ) / norms
        initial_candidates = _limit_duplicate_vectors(
            self._components, self._k + self._skip_counts.max()
        )
        stack = [(np.arange(len(norms)), initial_candidates)]
        while stack:
            victim_indices, candidates = stack.pop()
            points = directions[victim_indices]
            components = self._components.take(candidates, axis=1)
            low, high = points.min(axis=0), points.max(axis=0)
            midpoint = (low + high) / 2 @ components
            margin = ((high - low) / 2 + _ROUND_OFF_TOLERANCE) @ np.abs(components)
            effective_k = self._k + self._skip_counts[victim_indices].max()
            kth_lower_bound = (
                -np.partition(margin - midpoint, effective_k - 1)[effective_k - 1]
                if len(candidates) > effective_k
                else -np.inf
            )
            candidates = candidates[
                ~(
                    midpoint + margin
                    < (
                        np.maximum(min_scores[victim_indices], kth_lower_bound)
                        - tolerance[victim_indices]
                    ).min()
                )
            ]
            if (
                len(victim_indices) < _MIN_VICTIMS_TO_SPLIT
                or len(victim_indices) * (len(candidates) - 2 * self._k)
                < _SCORE_BATCH_SIZE
            ):
                yield victim_indices, candidates
            else:
                half = len(victim_indices) // 2
                victim_indices = victim_indices[
                    points[:, (high - low).argmax()].argpartition(half)
                ]
                stack += [
                    (victim_indices[:half], candidates),
                    (victim_indices[half:], candidates),
                ]

    def _sort_keys(self, scores: np.ndarray) -> np.ndarray:
        return 0.0 - (
            scores if self._decimals is None else np.round(scores, self._decimals)
        )


def overlap_of_tiles(
    first: Tile, second: Tile, keys: Sequence[str], head: int
) -> Iterator[pa.Table]:
    """Compute the per-victim top-k overlap between two tiles with the same victims.

    ``entries`` is the length of the second ranking, ``shared`` counts the subnets in both rankings, and
    ``shared_in_head`` counts those in the top ``head`` of both.
    """
    second_to_first = (
        pc.index_in(second.names, first.names).fill_null(len(first.names)).to_numpy()
    )
    mask = np.zeros(len(first.names) + 1, dtype=bool)

    def count_overlap(left: np.ndarray, right: np.ndarray) -> int:
        mask[left] = True
        count = np.count_nonzero(mask[second_to_first[right]])
        mask[left] = False
        return count

    ranking_pairs = zip(
        [indices for indices, _ in first.ranked()],
        [indices for indices, _ in second.ranked()],
    )
    counts = np.array(
        [
            (
                len(right),
                count_overlap(left, right),
                count_overlap(left[:head], right[:head]),
            )
            for left, right in ranking_pairs
        ]
    )
    yield pa.table(
        [*first.victims.select(keys).columns, *counts.T],
        [*keys, "entries", "shared", "shared_in_head"],
    )


def _limit_duplicate_vectors(components: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted indices of each vector's first ``max_copies`` occurrences. Later ones lose every tie-break."""
    order = np.lexsort(components)
    sorted_components = components.take(order, axis=1)
    keep_mask = np.ones(len(order), dtype=bool)
    keep_mask[order[max_copies:]] = (
        sorted_components[:, max_copies:] != sorted_components[:, :-max_copies]
    ).any(axis=0)
    return keep_mask.nonzero()[0]


def _top_k_indices(keys: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest eligible keys, breaking ties by lowest index."""
    indices = eligible.nonzero()[0]
    if len(indices) <= k:
        return indices
    keys = keys[indices] if len(indices) < len(keys) else keys
    kth_key = np.partition(keys, k - 1)[k - 1]
    selected = keys < kth_key
    selected[(keys == kth_key).nonzero()[0][: k - np.count_nonzero(selected)]] = True
    return indices[selected]
