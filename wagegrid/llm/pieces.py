"""The vocabulary of a SentencePiece model file, for encoders that run inside Spark tasks.

Only the machine that plans the job reads the file; tasks get the vocabulary, whose size
the model fixes, as a broadcast.  The word marker U+2581 of the pieces is a plain
space here.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import sentencepiece

MARK = "▁"
# A marked word: its spaces and what follows up to the next one.  No piece crosses such a border.
MARKED_WORD = re.compile(r" +[^ ]*|[^ ]+")


@dataclass(frozen=True)
class Pieces:
    """Ids and scores of the pieces that text can match, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_pieces(model_file: str) -> Pieces:
    """Read a model with byte fallback; control, unknown and byte pieces never match text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece.replace(MARK, " ")] = i
            scores[piece.replace(MARK, " ")] = model.get_score(i)
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("a piece of this model spans two words")
    return Pieces(ids, scores, tuple(byte_ids))
