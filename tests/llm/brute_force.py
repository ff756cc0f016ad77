"""Brute-force reference implementations of the corpus operators, over dicts mapping ``doc_id`` to text."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Corpus = dict[int, str | None]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def intervals(positions: set[int]) -> list[tuple[int, int]]:
    runs = [
        [position for _, position in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def repeated_word_positions(corpus: Corpus, width: int) -> dict[int, set[int]]:
    seen = set()
    removed = {doc_id: set() for doc_id in corpus}
    for doc_id in sorted(corpus):
        for start, window in enumerate(
            windows(split_on_whitespace(corpus[doc_id]), width)
        ):
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def repeated_byte_positions(corpus: Corpus, width: int) -> dict[int, set[int]]:
    first_doc_ids = {}
    removed = {doc_id: set() for doc_id in corpus}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        for start in range(len(data) - width + 1):
            if first_doc_ids.setdefault(data[start : start + width], doc_id) < doc_id:
                removed[doc_id].update(range(start, start + width))
    return removed


def shingle_sets(corpus: Corpus, width: int) -> dict[int, frozenset]:
    tokenized = {
        doc_id: split_on_whitespace(lowered(text)) for doc_id, text in corpus.items()
    }
    return {
        doc_id: frozenset(windows(words, min(width, len(words))) if words else ())
        for doc_id, words in tokenized.items()
    }


def jaccard_pairs(
    sets: dict[int, frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (larger ID, smaller ID)."""
    similarities = {}
    for smaller_id, larger_id in combinations(sorted(sets), 2):
        intersection_size = len(sets[smaller_id] & sets[larger_id])
        union_size = len(sets[smaller_id]) + len(sets[larger_id]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            similarities[larger_id, smaller_id] = intersection_size / union_size
    return similarities


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def benchmark_hits(
    corpus: Corpus, items: list[tuple], width: int
) -> dict[int, tuple[set[int], set]]:
    """Return the matched word positions and the matching benchmark item IDs for each document."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := normalized_words(text):
            for window in windows(words, min(width, len(words))):
                item_ids_by_window[window].add(item_id)
    hits = {doc_id: (set(), set()) for doc_id in corpus}
    for length in {len(window) for window in item_ids_by_window}:
        for doc_id, text in corpus.items():
            for start, window in enumerate(windows(normalized_words(text), length)):
                if window in item_ids_by_window:
                    hits[doc_id][0].update(range(start, start + length))
                    hits[doc_id][1].update(item_ids_by_window[window] - {None})
    return hits


def base_counts(text: str | None) -> tuple[int, ...]:
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for a text."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


class PpmModel:
    """Byte-level prediction by partial matching (PPM) with escape method C and exclusion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, byte in self._positions(text):
                for length in range(order + 1):
                    self.counts[context[order - length :]][byte] += 1

    def bits(self, text: str) -> float:
        return -sum(
            math.log2(self.probability(context, byte))
            for context, byte in self._positions(text)
        )

    def probability(self, context: tuple, byte: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                key: count
                for key, count in self.counts.get(context[start:], {}).items()
                if key not in excluded
            }
            if byte in counts:
                return probability * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return probability / (256 - len(excluded))

    def _positions(self, text: str):
        padded = (None,) * self.order + tuple(text.encode())
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]
