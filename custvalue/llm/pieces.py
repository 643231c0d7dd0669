"""SentencePiece BPE models: their vocabulary as arrays, and where texts may be cut.

In these models white space becomes the symbol U+2581, which stands only at the start of a piece, and
line feeds occur in no piece. A merge can therefore never reach across the start of a run of white space
or across a line feed, and the segments between them can be encoded on their own. ``load`` checks this
for every piece of the model that it is given.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

SPACE = "▁"
UNKNOWN = 2**31
SEGMENT = re.compile(rb"\n| *[^ \n]+| +")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segments(text: bytes) -> list[bytes]:
    """Cut a text, with the space that the model puts before it, where no merge can reach across."""
    if not text:
        return []
    return SEGMENT.findall(b" " + text.replace(SPACE.encode(), b" "))


@lru_cache(maxsize=2)
def load(path: str):
    """The library's processor for a model, after checking that its texts can be cut into segments."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [model.id_to_piece(i) for i in range(model.get_piece_size()) if is_normal(model, i)]
    if any(SPACE in piece.lstrip(SPACE) or ("\n" in piece and piece != "\n") for piece in normal):
        raise ValueError(f"{path}: pieces reach across white space, so texts cannot be cut into segments")
    if model.encode(f" a{SPACE}  ﬁ", out_type=str)[0] != SPACE * 2 and model.decode(
        model.encode(" a   ﬁ")
    ) != " a   ﬁ":
        raise ValueError(f"{path}: the model rewrites texts before it encodes them")
    return model


def is_normal(model, piece: int) -> bool:
    """Whether merges can produce this piece; control, unknown, unused and byte pieces they cannot."""
    return not (
        model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece) or model.is_byte(piece)
    )


class Merges:
    """The merge table of a model: for two adjacent symbols, what they merge into and how early."""

    def __init__(self, path: str) -> None:
        model = load(path)
        size = model.get_piece_size()
        self.ids = {model.id_to_piece(i): i for i in range(size) if is_normal(model, i)}
        self.bytes = np.array([model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
        scores = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        #: Characters that are no pieces themselves still take part in merges.
        self.symbols = dict(self.ids)
        for piece in self.ids:
            for character in piece:
                self.symbols.setdefault(character, size + len(self.symbols))
        #: By code point; a character outside all pieces is its own symbol from UNKNOWN on.
        self.characters = np.arange(0x110000) + UNKNOWN
        for character, symbol in self.symbols.items():
            if len(character) == 1:
                self.characters[ord(character)] = symbol
        found = [
            (self.symbols[piece[:cut]] << 32 | self.symbols[piece[cut:]], scores[piece], i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.symbols and piece[cut:] in self.symbols
        ]
        found.sort()
        self.pairs = np.array([pair for pair, _, _ in found], np.int64)
        self.scores = np.array([score for _, score, _ in found])
        self.merged = np.array([i for _, _, i in found], np.int64)
        #: By id: whether every merge that takes part in this piece's growth ranks after the piece's own.
        earliest = np.full(size, np.inf)
        for side in (self.pairs >> 32, self.pairs & (2**32 - 1)):
            known = side < size
            np.minimum.at(earliest, side[known], self.scores[known])
        self.last = earliest > np.array([scores.get(model.id_to_piece(i), np.inf) for i in range(size)])


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)
