"""Text statistics used by the quality rules: repetition, character class and common word counts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import (
    distinct,
    build_list_column,
    offsets_to_run_ids,
    run_sums,
)
from foreblock.llm.kernels.texts import (
    ALPHANUMERIC,
    Spans,
    Texts,
    byte_table,
    sliding_uint64,
    rolling_hashes,
)

WORD_COUNTS_SCHEMA = "lang string, word binary, count bigint"
PROFILES_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    classes array<int>, language int, common array<int>"""

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
# Markup and decoration characters that get a separate count.
MARKUP_SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_NOT_NEWLINE = byte_table(lambda byte: byte != ord("\n"))
# Byte histograms have one bin per character class, plus these three.
_SEPARATOR, _MARKUP, _CONTINUATION = range(
    len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 3
)


def character_class(character: str) -> str:
    if character in MARKUP_SYMBOLS:
        return "symbol"
    if character.isspace():
        return "space"
    if character.isupper():
        return "capital"
    return _CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], "other")


def count_words(docs: pa.RecordBatch) -> pa.Table:
    tables = []
    for lang in docs["lang"].unique():
        texts = Texts.of(docs["text"].filter(pc.equal(docs["lang"], lang)))
        words, counts = pc.value_counts(_tokenize_words(texts).values()).flatten()
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words.cast("binary"),
                    "count": counts,
                }
            )
        )
    return pa.concat_tables(tables)


class Profiler:
    """Profiles each text against the common-word list that matches the most words. Ties go to the first list."""

    def __init__(self, common_words: list[list[bytes]], length: int):
        word_to_id = {
            word: word_id
            for word_id, word in enumerate(sorted(set().union(*common_words)))
        }
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._bins = np.full(
            (max(len(common_words), 1), len(word_to_id) + 1), length, np.int16
        )
        self._other = length
        for language, words in enumerate(common_words):
            self._bins[language, [word_to_id[word] for word in words]] = range(
                len(words)
            )

    def __call__(self, text: pa.Array) -> tuple:
        texts = Texts.of(text)
        words = texts.words()
        class_counts = _count_character_classes(texts)
        word_chars = (
            texts.lengths()
            - class_counts[:, _SEPARATOR]
            - class_counts[:, _CONTINUATION]
        )
        base_stats = (
            words.counts(),
            word_chars,
            class_counts[:, _MARKUP],
            _count_duplicate_lines(texts, words),
            _count_repeated_words(words),
        )
        class_counts[:, CHARACTER_CLASSES.index("space")] += class_counts[:, _SEPARATOR]
        class_counts[:, CHARACTER_CLASSES.index("symbol")] += class_counts[:, _MARKUP]
        language, common_word_counts = self._common_words(_tokenize_words(texts))
        return (
            *base_stats,
            _matrix_to_lists(class_counts[:, : len(CHARACTER_CLASSES)]),
            language,
            _matrix_to_lists(common_word_counts),
        )

    def _common_words(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and histogram of each text's best-matching word list. The last bin counts unlisted words."""
        word_ids = (
            pc.index_in(words.values(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        language = np.argmax(
            [
                run_sums((bins != self._other)[word_ids], words.offsets)
                for bins in self._bins
            ],
            axis=0,
        )
        bins = self._bins[np.repeat(language, words.counts()), word_ids]
        return language, _build_histograms(bins, words.offsets, self._other + 1)


def _tokenize_words(texts: Texts) -> Spans:
    return texts.lowered().words(ALPHANUMERIC)


def _byte_bin(byte: int) -> int:
    if byte >= 0x80:
        return _CONTINUATION
    if bytes([byte]).isspace():
        return _SEPARATOR
    return (
        _MARKUP
        if chr(byte) in MARKUP_SYMBOLS
        else CHARACTER_CLASSES.index(character_class(chr(byte)))
    )


def _count_character_classes(texts: Texts) -> np.ndarray:
    """Return a character class histogram for each text.

    Multi-byte characters are counted at their lead byte, and each distinct one is classified only once.
    """
    data = texts.translated()
    bins = texts.translated(byte_table(_byte_bin)).copy()
    lead_positions = np.flatnonzero(data >= 0xC0)
    byte_lengths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.uint64)
        + (data[lead_positions] >= 0xF0)
    )
    encodings = sliding_uint64(texts.data)[lead_positions] & (1 << 8 * byte_lengths) - 1
    codes, first_indices = distinct(encodings)
    characters = (
        encoding.tobytes().decode(errors="replace")[0]
        for encoding in encodings[first_indices]
    )
    bins[lead_positions] = np.array(
        [
            CHARACTER_CLASSES.index(character_class(character))
            for character in characters
        ],
        np.uint8,
    )[codes]
    return _build_histograms(bins, texts.offsets, _CONTINUATION + 1)


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.words(_NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    rows = offsets_to_run_ids(lines.offsets)[has_words]
    _, first_indices = distinct(
        rows * len(has_words) + distinct(lines.values())[0][has_words]
    )
    return np.bincount(np.delete(rows, first_indices), minlength=len(texts))


def _count_repeated_words(words: Spans) -> np.ndarray:
    rows, starts = words.windows(REPEAT_NGRAM_SIZE)
    codes, _ = distinct(
        rolling_hashes(words.hashes(), REPEAT_NGRAM_SIZE)[starts]
        + rows.astype(np.uint64)
    )
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[
        starts[(np.bincount(codes) > 1)[codes], None] + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return run_sums(in_repeated_ngram, words.offsets)


def _build_histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(n_bins * np.arange(len(offsets) - 1), np.diff(offsets))
    flat_indices += bins
    return np.bincount(flat_indices, minlength=n_bins * (len(offsets) - 1)).reshape(
        -1, n_bins
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return build_list_column(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )
