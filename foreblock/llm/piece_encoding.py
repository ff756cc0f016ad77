"""SentencePiece encoding (via Viterbi search) and decoding.

An Aho-Corasick automaton scans each text once. At each character, its output links list the pieces that end there,
and each piece relaxes the best score for that position. For BPE models, a piece is a candidate only if the merge rules
would leave it adjacent to the previous piece, so the search reproduces the model's ids. Texts are first split at
boundaries that no piece can cross, so a task searches each distinct segment only once. No shuffle is required.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from foreblock.llm.kernels.pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    round_trip,
)
from foreblock.llm.mapping import map_columns


def encode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize the full ``text`` of each row and return the ``keep`` columns plus ``piece_ids``.

    Out-of-vocabulary characters use byte fallback, as does U+2581, which SentencePiece would otherwise treat as a
    space. This lets :func:`decode` restore every text exactly. Null or empty text produces no ids. Rows are encoded
    independently, so null and duplicate document ids are allowed.
    """
    return map_columns(
        docs, PieceEncoder(model), ["text"], "piece_ids array<int>", keep
    )


def decode(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``piece_ids`` of each row and return the ``keep`` columns plus ``text``.

    Null lists and control ids produce no text. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    return map_columns(
        encoded_df, PieceDecoder(model), ["piece_ids"], "text string", keep
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like :func:`encode`, but add ``n_tokens`` and ``round_trip`` (whether decoding restores the text) in one pass."""
    kernel = partial(round_trip, PieceEncoder(model), PieceDecoder(model))
    return map_columns(
        docs,
        kernel,
        ["text"],
        "piece_ids array<int>, n_tokens bigint, round_trip boolean",
        keep,
    )
