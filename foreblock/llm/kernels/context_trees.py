"""Prediction by partial matching (PPM) with static counts: escape method C, with exclusion (Moffat, 1990).

A *gram* is a byte and its context, packed at nine bits per symbol with the byte in the lowest bits. Each text is
left-padded with a start symbol outside the byte range.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import (
    distinct,
    build_list_column,
    unpack_list_column,
    run_starts,
    run_sums,
)
from foreblock.llm.kernels.texts import Texts

GRAM_COUNTS_SCHEMA = "lang string, gram bigint, count bigint"
SYMBOL_BITS = 9
SYMBOLS = 257
MAX_ORDER = 6
# Code lengths are fixed-point integers at this scale, so that totals don't depend on summation order.
UNITS_PER_BIT = 1 << 24

_START_SYMBOL = 256
_GRAM_BATCH_SIZE = 1 << 20


class ContextLevel(NamedTuple):
    """Statistics for contexts of one length. ``inherited`` sums the parent's counts for each context's bytes."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    inherited: np.ndarray


class ContextTree:
    """One language's root context and the descendants whose most recent symbol is in ``branches``.

    All contexts of a byte lie on one branch, so trees with disjoint branches encode different bytes of a text, and
    their code lengths sum to that of the full tree.
    """

    def __init__(self, table: pa.Table, branches: range):
        self._branches, self._levels = branches, []
        table = table.sort_by([("depth", "ascending"), ("gram", "ascending")])
        boundaries = run_starts(table["depth"].to_numpy())[1:]
        for grams, counts in zip(
            *(
                np.split(table[name].to_numpy(), boundaries)
                for name in ("gram", "count")
            )
        ):
            runs = np.append(run_starts(grams >> SYMBOL_BITS), len(grams))
            inherited = counts
            if self._levels:
                parent = self._levels[-1]
                inherited = parent.counts[
                    np.searchsorted(
                        parent.grams, grams & gram_mask(len(self._levels) - 1)
                    )
                ]
            contexts = grams[runs[:-1]] >> SYMBOL_BITS
            totals = run_sums(counts, runs)
            self._levels.append(
                ContextLevel(
                    grams,
                    counts,
                    contexts,
                    totals,
                    np.diff(runs),
                    run_sums(inherited, runs),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's byte, including escapes, or 0 for grams on other branches."""
        branch = grams >> SYMBOL_BITS & gram_mask(0)
        in_range = (branch >= self._branches.start) & (branch < self._branches.stop)
        pending = np.flatnonzero(in_range & (grams & gram_mask(0) != _START_SYMBOL))
        bits = np.zeros(len(grams))
        excluded_total = 0
        excluded_symbols = 0
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] & gram_mask(depth)
            node, has_context = _search_sorted(level.contexts, suffixes >> SYMBOL_BITS)
            idx, has_gram = _search_sorted(level.grams, suffixes)
            escapes = level.kinds[node] - excluded_symbols
            total = level.totals[node] - excluded_total + escapes
            count = np.where(has_gram, level.counts[idx], escapes)
            coded = has_context & (escapes > 0)
            bits[pending[coded]] += np.log2(total[coded] / count[coded])
            pending = pending[~has_gram]
            node = node[~has_gram]
            has_context = has_context[~has_gram]
            excluded_total = level.inherited[node] * has_context
            excluded_symbols = level.kinds[node] * has_context
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


def gram_mask(depth: int) -> int:
    """Return a bitmask that selects a gram's byte and the ``depth`` symbols before it."""
    return (1 << SYMBOL_BITS * (depth + 1)) - 1


def count_grams(order: int, docs: pa.RecordBatch) -> pa.Table:
    tables = []
    for lang in docs["lang"].unique():
        for _, grams in _iter_gram_batches(
            Texts.of(docs["text"].filter(pc.equal(docs["lang"], lang))), order
        ):
            values, counts = pc.value_counts(grams).flatten()
            tables.append(
                pa.table(
                    {
                        "lang": pa.repeat(lang, len(values)),
                        "gram": values,
                        "count": counts,
                    }
                )
            )
    gram_counts = pa.concat_tables(tables)
    return gram_counts.filter(
        gram_counts["gram"].to_numpy() & gram_mask(0) != _START_SYMBOL
    )


def add_code_lengths(
    order: int, trees: dict[int, ContextTree], text: pa.Array, lengths: pa.Array
) -> tuple[pa.Array]:
    """Add each tree's code length to each text's list of running totals. ``trees`` is keyed by list index."""
    list_offsets, previous_totals = unpack_list_column(lengths)
    totals = previous_totals.to_numpy().reshape(len(text), -1).copy()
    for offsets, grams in _iter_gram_batches(Texts.of(text), order):
        codes, first_idx = distinct(grams)
        for lang_idx, tree in trees.items():
            units = np.rint(tree.code_lengths(grams[first_idx]) * UNITS_PER_BIT).astype(
                np.int64
            )
            totals[:, lang_idx] += run_sums(units.take(codes), offsets)
    return (build_list_column(list_offsets, totals.ravel()),)


def _iter_gram_batches(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grams at all positions in bounded batches, along with each text's offsets in the batch."""
    symbols = np.insert(
        texts.translated().astype(np.int16),
        np.repeat(texts.offsets, order),
        _START_SYMBOL,
    )
    offsets = texts.offsets + order * np.arange(len(texts.offsets))
    for pos in range(0, offsets[-1], _GRAM_BATCH_SIZE):
        batch = symbols[pos : pos + _GRAM_BATCH_SIZE + order]
        grams = batch[:-order].astype(np.int64)
        for step in range(1, order + 1):
            grams <<= SYMBOL_BITS
            grams |= batch[step : step + len(grams)]
        yield np.clip(offsets - pos, 0, len(grams)), grams


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return positions, sorted_values[positions] == values
