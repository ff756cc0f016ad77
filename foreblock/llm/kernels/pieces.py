"""Viterbi segmentation of text into scored subword pieces, using an Aho-Corasick automaton."""

import math
import struct
from collections import deque
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreblock.llm.kernels.arrays import (
    build_list_column,
    unpack_list_column,
    lengths_to_offsets,
)
from foreblock.llm.kernels.chunks import ChunkEncoder
from foreblock.llm.kernels.merges import MergeOrder
from foreblock.llm.kernels.texts import Spans, Texts

UNKNOWN_ID = -1

# Linked list of pieces ending at the same position: (text, score, id, next shorter match).
Match = tuple[str, float, int, "Match | None"]
# Best segmentation of a prefix: (score, last piece text, last piece id, resulting automaton state).
Step = tuple[float, str, int, int]

START_STEP: Step = (0.0, "", UNKNOWN_ID, 0)
_UNREACHED_STEP: Step = (-math.inf, "", UNKNOWN_ID, 0)


class PieceModel(NamedTuple):
    """A vocabulary of subword pieces with their probabilities.

    Attributes:
        pieces: Maps each regular piece to its id and log probability. Spaces are stored unescaped.
        surfaces: Decoded bytes, indexed by id.
        byte_ids: Byte-fallback ids for out-of-vocabulary characters, indexed by byte value.
        unknown_id: The id substituted for out-of-vocabulary ids when decoding.
        leading_space: Whether to prepend a space to each text so its first word is tokenized like the others.
        merge_ranks: For a BPE model, the merge rank of each piece. When set, two pieces may be adjacent only if
            BPE would leave them as that pair.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    leading_space: bool
    merge_ranks: dict[str, float] | None = None

    def as_unigram(self) -> "PieceModel":
        """Return a model with the same pieces and probabilities but no BPE merge constraints."""
        return self._replace(merge_ranks=None)

    def unknown_score(self) -> float:
        return min(score for _, score in self.pieces.values()) - 10


class PieceAutomaton:
    """An Aho-Corasick automaton: a trie of all pieces with failure links and output links."""

    def __init__(self, model: PieceModel):
        self._leading_space = model.leading_space
        self._merges = MergeOrder(model.merge_ranks) if model.merge_ranks else None
        self._moves, terminals = [{}], {}
        for piece, (piece_id, score) in model.pieces.items():
            state = 0
            for character in piece:
                state = self._moves[state].setdefault(character, len(self._moves))
                if state == len(self._moves):
                    self._moves.append({})
            terminals[state] = (piece, score, piece_id)

        self._failures = [0] * len(self._moves)
        self._outputs: list[Match] = [
            ("", model.unknown_score(), UNKNOWN_ID, None)
        ] * len(self._moves)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for character, child in self._moves[state].items():
                failure = self._failures[child] = (
                    self._follow(self._failures[state], character) if state else 0
                )
                suffix_match = self._outputs[failure]
                self._outputs[child] = (
                    (*terminals[child], suffix_match if state else None)
                    if child in terminals
                    else suffix_match
                )
                queue.append(child)

        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for first, second in {
            pair
            for data in map(str.encode, model.pieces)
            for pair in zip(data, data[1:])
        }:
            self._never_joined[first, second] = False

    def pre_tokens(self, text: pa.Array) -> Spans:
        """Split texts at character boundaries whose byte pair occurs in no piece, so no piece can span a split."""
        texts = Texts.of(text)
        data = texts.translated()
        if self._leading_space:
            non_empty = texts.lengths() > 0
            data = np.insert(data, texts.offsets[:-1][non_empty], ord(" "))
            texts = Texts(
                data.tobytes(), lengths_to_offsets(texts.lengths() + non_empty)
            )
        return texts.split(
            self._never_joined.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]
        )

    def advance(self, steps: Sequence[Step], character: str) -> Step:
        """Return the Viterbi step for the next character, given the steps for the preceding prefixes.

        Ties go to the longer piece. BPE merges allow exactly one piece at each position, so for BPE the first
        valid match is final and the last match in the chain needs no check.
        """
        state = steps[-1][3]
        state = self._moves[state].get(character) or self._follow(state, character)
        best = _UNREACHED_STEP
        match = self._outputs[state]
        merges = self._merges
        while match:
            piece, score, piece_id, match = match
            piece = piece or character
            prefix_score, previous_piece, _, _ = steps[-len(piece)]
            if merges and match and not merges.keeps_apart(previous_piece, piece):
                continue
            if prefix_score + score > best[0]:
                best = prefix_score + score, piece, piece_id, state
            if merges:
                break
        return best

    def _follow(self, state: int, character: str) -> int:
        while state and character not in self._moves[state]:
            state = self._failures[state]
        return self._moves[state].get(character, 0)


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self._automaton = PieceAutomaton(model)
        self._byte_ids = model.byte_ids
        self._chunks = ChunkEncoder(self._encode_all)

    def __call__(self, text: pa.Array) -> tuple[pa.Array]:
        return (build_list_column(*self._chunks(self._automaton.pre_tokens(text))),)

    def _viterbi(self, text: str, steps: list[Step]) -> list[int]:
        """Return the piece ids of the best segmentation, using a forward pass followed by backtracking.

        The forward pass resumes from ``steps``, which covers a prefix of the text and is extended in place.
        """
        for character in text[len(steps) - 1 :]:
            steps.append(self._automaton.advance(steps, character))
        reversed_ids, end = [], len(text)
        while end:
            _, piece, piece_id, _ = steps[end]
            end -= len(piece)
            if piece_id == UNKNOWN_ID:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(to_bytes(piece))
                )
            else:
                reversed_ids.append(piece_id)
        return reversed_ids[::-1]

    def _encode_all(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks, processing them in sorted order to reuse the Viterbi steps of common prefixes."""
        encoded, steps, text = {}, [START_STEP], ""
        for chunk in sorted(chunks):
            previous_text, text = text, to_characters(chunk)
            del steps[1 + len(commonprefix([previous_text, text])) :]
            ids = self._viterbi(text, steps)
            encoded[chunk] = struct.pack(f"<{len(ids)}i", *ids)
        return [encoded[chunk] for chunk in chunks]


class PieceDecoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._prefix = " " if model.leading_space else ""

    def __call__(self, piece_ids: pa.Array) -> tuple[pa.Array]:
        offsets, ids = unpack_list_column(piece_ids)
        ids = ids.fill_null(UNKNOWN_ID).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = Texts.of(
            self._surfaces.take(np.where(in_vocabulary, ids, self._unknown_id))
        )
        texts = Texts(surfaces.data, surfaces.offsets[offsets]).values().to_pylist()
        return (
            pa.array(
                [
                    text.decode(errors="replace").removeprefix(self._prefix)
                    for text in texts
                ],
                pa.string(),
            ),
        )


def round_trip(
    encoder: PieceEncoder, decoder: PieceDecoder, text: pa.Array
) -> tuple[pa.Array, ...]:
    """Return each text's piece ids, its piece count, and whether decoding reproduces the text."""
    (piece_ids,) = encoder(text)
    (decoded,) = decoder(piece_ids)
    return (
        piece_ids,
        pc.list_value_length(piece_ids),
        pc.equal(decoded, text.fill_null("")),
    )


def to_characters(data: bytes) -> str:
    """Decode UTF-8, escaping invalid bytes as surrogates that :func:`to_bytes` restores."""
    return data.decode(errors="surrogateescape")


def to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
