"""Token ids of many texts, equal to the tokenizer's own but encoded piece by piece.

Both kinds of vocabulary used here split a text before they merge bytes, and
never join what stands before a white-space run to the run itself. A text can
therefore be cut there, each distinct piece encoded once by the tokenizer, and
the ids put together. Running text repeats its words, so most pieces are looked
up instead of encoded again.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")

# Byte-level vocabularies write each byte as one visible character: printable
# Latin-1 as itself, the others from U+0100 on in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in set(_VISIBLE)]
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_SPACE_CHAR = chr(_BYTE_CHARS[32])


def cut(text: str) -> list[str]:
    """Pieces that begin with the space in front of them; joined they are the text."""
    # The quick way is for single spaces and line feeds between words, and no other white space.
    if "\0" in text or text.split() != text.replace("\n", " ").split(" "):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts with a tokenizer file, remembering about ``remember`` pieces.

    Marker strings such as ``<|endoftext|>`` inside a text are ordinary text.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.remember = remember
        self.stops = {c: self._plain(c) for c in ".,"}
        # Whether words reach the merges as they are, or in lower case without
        # their space; for any other vocabulary they take the tokenizer's full way.
        probe = self._plain(" Ab")
        self.as_is, self.lowered = probe == self._merged(" Ab"), probe == self._merged("ab")
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        if word.isascii():
            shown = word.replace(" ", _SPACE_CHAR)
        else:
            shown = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return [t.id for t in self.model.tokenize(shown)]

    def _piece(self, piece: str) -> list[int]:
        """A word of letters, perhaps with a stop, goes straight to the merges."""
        stop = self.stops.get(piece[-1:], [])
        word = piece[:-1] if stop else piece
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha():
            if self.as_is:
                return self._merged(word) + stop
            if self.lowered and letters.isascii():
                return self._merged(letters.lower()) + stop
        return self._plain(piece)

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        found = list(map(self._piece, new))
        length = np.fromiter(map(len, found), np.int64, len(found))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(found)), np.int32)])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The int32 ids of each text."""
        if not texts:
            return []
        if len(self.numbers) > self.remember:
            self._forget()
        cuts = [cut(t) for t in texts]
        sizes = list(map(len, cuts))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cuts)), np.int64, sum(sizes))
        if self.numbers.new:
            self._learn()
        length = self.length[at]
        total = np.cumsum(length)
        flat = self.ids[np.arange(total[-1]) + np.repeat(self.first[at] - total + length, length)]
        return np.split(flat, total[np.cumsum(sizes)[:-1] - 1])


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file that this Python worker keeps between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
