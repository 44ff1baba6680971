"""A tokenizer's vocabulary as subword pieces with unigram scores."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str | None = None) -> dict[bytes, float]:
    """UTF-8 pieces with natural-log probabilities; a leading blank marks the start of a word.

    The file's scores rank the pieces (0, -1, -2 and so on), so a piece's
    probability is taken as inversely proportional to its rank.  Each single
    byte is a piece too, so that every word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(path))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = {model.id_to_piece(i).replace("▁", " ").encode(): 2.0 - model.get_score(i) for i in ids}
    ranks = {p: r for p, r in ranks.items() if p.rfind(b" ") <= 0}
    lowest = max(ranks.values(), default=1.0)
    for byte in range(256):
        ranks.setdefault(bytes([byte]), lowest + 256)
    total = np.log(sum(1 / r for r in ranks.values()))
    return {p: float(-np.log(r) - total) for p, r in ranks.items()}
