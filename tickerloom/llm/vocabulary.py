"""Tokenizer file loading. Contents are serialized with tasks, so executors need no local copy."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes, resolving relative paths against ``$TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def adds_leading_space(processor: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space to every text."""
    return processor.normalize("a").startswith(SPACE_MARK)


def splits_on_whitespace(processor: SentencePieceProcessor) -> bool:
    """Return True if no vocabulary piece spans a word and the space after it."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
