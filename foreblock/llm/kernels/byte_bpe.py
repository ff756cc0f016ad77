"""BPE encoding with the ``tokenizers`` library, which is called only for chunks missing from the task's cache."""

import json
import re
import struct
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foreblock.llm.kernels.chunks import ChunkEncoder
from foreblock.llm.kernels.texts import Spans, Texts, byte_table

_VISIBLE_ASCII = byte_table(lambda byte: 0x20 < byte < 0x7F)
_ASCII_LETTER = byte_table(lambda byte: bytes([byte]).isalpha())
# One pre-token under the byte-level split pattern: Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁ]+")
# A byte-level vocabulary maps bytes that aren't printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class BpeEncoder:
    """Produces the same token ids as ``Tokenizer.encode`` on whole texts, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._divisible = _supports_chunking(json.loads(tokenizer_json))
        self._chunks = ChunkEncoder(
            partial(_encode_all, Tokenizer.from_str(tokenizer_json), self._divisible)
        )

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        texts = Texts.of(text)
        return self._chunks(
            _chunks(texts)
            if self._divisible
            else texts.split(np.zeros(len(texts.data), bool))
        )


def _encode_all(
    tokenizer: Tokenizer, byte_level: bool, chunks: list[bytes]
) -> list[bytes]:
    """Encode chunks as packed token ids. Single words skip pre-tokenization, which halves their encoding time."""
    packed, tokenize = [], tokenizer.model.tokenize
    for chunk in chunks:
        text = chunk.decode(errors="replace")
        if byte_level and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in tokenize(
                    chunk.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed.append(struct.pack(f"<{len(ids)}i", *ids))
    return packed


def _chunks(texts: Texts) -> Spans:
    """Split texts at byte-level pre-token boundaries that don't depend on the wider context.

    These occur before a space or line break that follows non-whitespace, after such a line break if a visible
    character comes next, and between a letter and a comma or period.
    """
    data = texts.translated()
    visible = texts.translated(_VISIBLE_ASCII).view(bool)
    # In UTF-8, no two-byte whitespace has a lead byte >= 0xC3, and no three-byte whitespace has one >= 0xE4.
    after_nonspace = (
        np.roll(visible, 1) | (np.roll(data, 2) >= 0xC3) | (np.roll(data, 3) >= 0xE4)
    )
    line_break = after_nonspace & (data == ord("\n"))
    punct = np.roll(texts.translated(_ASCII_LETTER).view(bool), 1) & (
        (data == ord(",")) | (data == ord("."))
    )
    return texts.split(
        after_nonspace & (data == ord(" "))
        | line_break
        | np.roll(line_break, 1) & visible
        | punct
    )


def _supports_chunking(config: dict) -> bool:
    """Check for a plain byte-level tokenizer with no added token that can span chunks or occur inside a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            token["content"].isalpha() or set(token["content"]) & set(" \n,.")
            for token in added_tokens
        )
    )
