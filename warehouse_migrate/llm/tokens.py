"""Token ids of whole texts with a tokenizer that never joins characters across a blank.

Such a tokenizer gives a text the ids of its blank-separated pieces, one after the other. Each
distinct piece is therefore encoded once per worker and looked up afterwards, which is several
times faster than encoding every text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

MOST_PIECES = 1_000_000
#: A stop or comma between a letter and a blank is a piece of its own, so fewer pieces differ.
STOP = re.compile(r"(?<=[A-Za-z])([.,])(?=[ \n])")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceIds(dict):
    """Piece -> its ids as little-endian 32-bit integers; holds the first ``MOST_PIECES`` that differ."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        # Words of Latin letters may go straight to the tokenizer's model if that gives what the tokenizer gives.
        latin = [chr(c) for c in range(0x41, 0x130) if chr(c).isalpha()]
        words = latin + [a + b + c for a in latin for b, c in ("ng", "ée", "SS")]
        self.direct = all(self.by_model(word) == self.by_tokenizer(word) for word in words)

    def by_tokenizer(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def by_model(self, word: str) -> list[int]:
        spelled = word.lower()
        if not spelled.isascii():
            spelled = "".join([self.letters[b] for b in spelled.encode()])
        return [token.id for token in self.tokenizer.model.tokenize(spelled)]

    def __missing__(self, piece: str) -> bytes:
        encoded = self.by_model(piece) if self.direct and piece.isalpha() and max(piece) < "\u0130" else self.by_tokenizer(piece)
        ids = array("I", encoded).tobytes()
        if len(self) < MOST_PIECES:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def encode(text: str | None, path: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
    pieces = STOP.sub(r" \1", text or "").replace("\n", " ").replace("\t", " ").split(" ")
    return b"".join(map(piece_ids(path).__getitem__, pieces))
