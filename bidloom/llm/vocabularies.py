"""Loaders for pretrained tokenizer vocabularies. Files are read once and shipped with the job."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

CONTINUATION_PREFIX = "##"
_SPACE_MARK = "▁"
# Zipf-Mandelbrot rank offset, which flattens the head of the distribution.
_RANK_SHIFT = 10


def default_model_path() -> str:
    """Return the default SentencePiece model path, using the TOKENIZER_DIR environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Pass the path of a tokenizer file, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    `surfaces` and `log_probs` hold the bytes and score for each id. `text_ids` lists the regular
    text pieces, and `byte_ids` the byte-fallback pieces (0 to 255) for out-of-vocabulary characters.
    """

    surfaces: list[bytes]
    log_probs: np.ndarray
    text_ids: list[int]
    byte_ids: np.ndarray


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are
    converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path or default_model_path())
    surfaces, text_ids, byte_ids = [], [], {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            byte = int(piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        elif processor.is_unknown(piece_id):
            surfaces.append("\N{REPLACEMENT CHARACTER}".encode())
        elif processor.is_control(piece_id) or processor.is_unused(piece_id):
            surfaces.append(b"")
        else:
            text_ids.append(piece_id)
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())

    scores = np.array(processor.get_score(text_ids))
    if (scores == scores.round()).all():
        weights = 1 / (np.arange(len(text_ids)) + _RANK_SHIFT)
        scores = np.log(weights / weights.sum())
    log_probs = np.full(len(surfaces), scores.min())
    log_probs[text_ids] = scores
    return PieceModel(
        surfaces, log_probs, text_ids, np.array([byte_ids[b] for b in sorted(byte_ids)])
    )


def read_word_pieces(path: str | None = None) -> set[str]:
    """Read a WordPiece vocabulary, where "##" marks continuation pieces.

    A text file has one piece per line. For a SentencePiece `.model`, pieces with a leading space
    are word-initial, the others are continuations, and single characters are both.
    """
    path = path or default_model_path()
    if not path.endswith(".model"):
        return set(Path(path).read_text("utf-8").split())
    model = read_piece_model(path)
    pieces = {model.surfaces[piece_id].decode() for piece_id in model.text_ids}
    initial_pieces = {
        piece.strip() for piece in pieces if piece.startswith(" ") or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith(" ")
    }
    return (initial_pieces | continuation_pieces) - {""}
