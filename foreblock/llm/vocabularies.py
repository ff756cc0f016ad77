"""Tokenizer loading. Files are read on the driver and serialized with the tasks."""

import math
import os
from pathlib import Path

import sentencepiece

from foreblock.llm.kernels.pieces import PieceModel

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"

_SPACE_MARK = "▁"
_SCORE_STEP = 2**-10


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model with byte fallback. Normalisation rules and user-defined symbols aren't applied.

    A unigram model stores log probabilities, which are used unchanged. A BPE model stores merge ranks, which
    determine its token ids. To support :meth:`PieceModel.as_unigram`, BPE pieces are also assigned Zipf
    probabilities, inversely proportional to their position in the vocabulary.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    piece_ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it can't encode every text")
    texts = [
        processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in piece_ids
    ]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [processor.get_score(piece_id) for piece_id in normal_ids]
    merge_ranks = None
    if all(score.is_integer() for score in scores):
        merge_ranks = {
            texts[piece_id]: -score for piece_id, score in zip(normal_ids, scores)
        }
        scores = _zipf_scores(len(normal_ids))

    piece_bytes = [
        b"" if processor.is_control(piece_id) else texts[piece_id].encode()
        for piece_id in piece_ids
    ]
    piece_bytes[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    pieces = {
        texts[piece_id]: (piece_id, score)
        for piece_id, score in zip(normal_ids, scores)
    }
    add_prefix_space = processor.normalize("a").startswith(_SPACE_MARK)
    return PieceModel(
        pieces, piece_bytes, byte_ids, processor.unk_id(), add_prefix_space, merge_ranks
    )


def _zipf_scores(num_pieces: int) -> list[float]:
    """Return Zipf log probabilities, quantized to binary fractions.

    These sum exactly, so ties don't depend on floating-point error.
    """
    normalizer = sum(1 / rank for rank in range(1, num_pieces + 1))
    return [
        -round(math.log(rank * normalizer) / _SCORE_STEP) * _SCORE_STEP
        for rank in range(1, num_pieces + 1)
    ]
