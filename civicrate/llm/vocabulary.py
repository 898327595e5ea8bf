"""The word pieces of a published tokenizer, as bytes.

Pieces that open a word begin with ``WORD_START``, a byte that no word holds. Every single byte is a piece
too, so each text can be cut into pieces. The files hold a fixed, small
inventory (tens of thousands of pieces), which bounds what jobs broadcast.
"""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

WORD_START = b" "
WORD_START_IN_FILE = "▁"
DEFAULT_FILE = "piece_bpe_32k.model"


def default_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_pieces(path: str | None = None) -> dict[bytes, float]:
    """Each piece with its published score; single bytes that have no piece of their own get the lowest."""
    model = SentencePieceProcessor(model_file=path or default_path())
    pieces = {
        model.id_to_piece(i).replace(WORD_START_IN_FILE, " ").encode(): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    lowest = min(pieces.values(), default=0.0)
    for value in range(256):
        pieces.setdefault(bytes([value]), lowest)
    return pieces
