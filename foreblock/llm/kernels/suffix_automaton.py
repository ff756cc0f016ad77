"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import distinct, lengths_to_offsets, concat_ranges
from foreblock.llm.kernels.texts import (
    ALPHANUMERIC,
    Texts,
    byte_table,
    build_interval_column,
    read_intervals,
)

_ROOT = 0
_SEPARATOR = -1
_NONZERO = byte_table(bool)


class ItemAutomaton:
    """Accepts every word n-gram that occurs in an item. Each state represents n-grams with the same end positions.

    A *window* is ``width`` consecutive words of an item, or the whole item if it is shorter. Each window has its
    own state, which maps to the ids of the items containing it.
    """

    def __init__(self, items: pa.Table, width: int):
        words = Texts.of(items["text"]).lowered().words(ALPHANUMERIC)
        codes, first_indices = distinct(words.values())
        sequences = [
            codes[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._vocabulary = words.values().take(first_indices)
        self._width = width
        self._shortest = min(
            [width, *(len(sequence) for sequence in sequences if sequence)]
        )
        self._moves = [{}]
        self._links = [_ROOT]
        self._longest = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        self._holders = {}
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            for state in self._window_states(sequence):
                self._holders.setdefault(state, set()).add(item_id)
        self._nearest_window = [_ROOT] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._longest.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._holders
                else self._nearest_window[self._links[state]]
            )

    def scan(
        self,
        text: pa.Array,
        hits: pa.Array,
        item_ids: pa.Array,
        longest_match: pa.Array,
    ) -> tuple:
        """Match each text against this automaton's items and merge the results with those of previous scans.

        Returns the word count, matched word count, merged hit intervals, matched item ids, longest match length,
        and each interval's byte range, from its first word up to the start of the word after it.
        """
        texts = Texts.of(text).lowered()
        words = texts.words(ALPHANUMERIC)
        positions, tokens = self._known_runs(words.values(), words.offsets)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        ends = positions + 1 - words.offsets[rows]
        intervals = hits.to_pylist()
        longest_match = longest_match.to_pylist()
        windows = [set() for _ in range(len(text))]
        for index, match_length, window in self._stream(tokens.tolist()):
            row = rows[index]
            start = ends[index] - min(self._longest[window], self._width)
            end = ends[index]
            if (
                intervals[row]
                and intervals[row][-1]["start"]
                <= start
                <= intervals[row][-1]["end"]
                <= end
            ):
                intervals[row][-1]["end"] = end
            else:
                intervals[row].append({"start": start, "end": end})
            longest_match[row] = max(longest_match[row], match_length)
            windows[row].add(window)
        matched_item_ids = [
            sorted(
                set(previous_ids).union(
                    *(self._holders[window] for window in row_windows)
                )
                - {None}
            )
            for previous_ids, row_windows in zip(item_ids.to_pylist(), windows)
        ]
        rows, starts, ends = read_intervals(
            pa.array(intervals, hits.type), words.offsets
        )
        n_matched_words = np.bincount(rows, ends - starts, len(text)).astype(np.int64)
        byte_ends = np.minimum(
            np.append(words.starts, len(texts.data))[ends], texts.offsets[rows + 1]
        )
        byte_intervals = build_interval_column(
            rows, words.starts[starts], byte_ends, texts.offsets
        )
        return (
            words.counts(),
            n_matched_words,
            build_interval_column(rows, starts, ends, words.offsets),
            matched_item_ids,
            longest_match,
            byte_intervals,
        )

    def _known_runs(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens of in-vocabulary runs long enough to match, each ending in a separator.

        An out-of-vocabulary word resets the automaton, so shorter runs can be skipped.
        """
        tokens = pc.index_in(words, self._vocabulary).fill_null(_SEPARATOR).to_numpy()
        runs = Texts((tokens != _SEPARATOR).tobytes(), offsets).words(_NONZERO)
        meets_min_length = runs.ends - runs.starts >= self._shortest
        lengths = (runs.ends - runs.starts + 1)[meets_min_length]
        positions = concat_ranges(runs.starts[meets_min_length], lengths)
        stream = np.append(tokens, _SEPARATOR)[positions]
        stream[lengths_to_offsets(lengths)[1:] - 1] = _SEPARATOR
        return positions, stream

    def _stream(self, tokens: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (last token index, longest match length at that token, window state) for each matching window."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state, match_length = _ROOT, 0
        for index, token in enumerate(tokens):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= self._shortest:
                window = self._nearest_window[state]
                while window:
                    if match_length >= min(max_lengths[window], self._width):
                        yield index, match_length, window
                    window = self._nearest_window[suffix_links[window]]

    def _window_states(self, tokens: list[int]) -> Iterator[int]:
        state = _ROOT
        width = min(self._width, len(tokens))
        for length, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._links[state]] >= width:
                state = self._links[state]
            if length >= width:
                yield state

    def _extend(self, last_state: int, token: int) -> int:
        """Append a token to the item prefix ending in ``last_state`` and return the extended prefix's state."""
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while token not in self._moves[state]:
            self._moves[state][token] = new_state
            if state == _ROOT:
                return new_state
            state = self._links[state]
        self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._links) - 1
